"""Jobs over the game tables for modeling: summaries, splits, folds, encoding, scaling, correlations,
and the training, tuning, evaluation and scoring of game-outcome classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.models import prep, splits
from courtside.models import training as tr
from courtside.operators import form
from courtside.operators import games as g
from courtside.plans import matchups as mjobs
from courtside.session import materialize, work_folder
from courtside.operators.summaries import one_row
from courtside.sources.sinks import write_table
from courtside.sources.tables import read_scoreboards


def results(spark: SparkSession, folder: str) -> DataFrame:
    return g.game_results_full(read_scoreboards(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview of played games."""
    r = results(spark, folder)
    teams = r.select(F.inline(F.array(F.struct(F.col("home_team_id").alias("t")),
                                      F.struct(F.col("away_team_id").alias("t"))))).agg(
        F.count_distinct("t").alias("teams"))
    s = r.agg(F.count(F.lit(1)).alias("games"), F.min("event_time").alias("first_game"),
              F.max("event_time").alias("last_game"),
              F.sort_array(F.collect_set(F.col("season_year").cast("string"))).alias("seasons"),
              F.avg("home_win").alias("home_win_rate"))
    return one_row(s, teams).select("games", "first_game", "last_game", "seasons", "teams", "home_win_rate")


def sentiment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of played games with non-zero sentiment on either side."""
    a = mjobs.sentiment_asof(spark, folder)
    covered = (F.col("home_sentiment") != 0) | (F.col("away_sentiment") != 0)
    return a.agg(F.count(F.lit(1)).alias("games"), F.count_if(covered).alias("covered")).select(
        "games", "covered", F.try_divide(F.col("covered"), F.col("games").cast("double")).alias("share"))


def time_split(spark: SparkSession, folder: str, train_end: str = splits.DEFAULT_TRAIN_END,
               val_end: str = splits.DEFAULT_VAL_END) -> DataFrame:
    """train / validation / test label of every played game by cut-off times."""
    return splits.time_split(results(spark, folder), "event_time", train_end, val_end).select("game_id", "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share, date range and home win rate of each time split."""
    r = splits.time_split(results(spark, folder))
    s = r.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("first_game"),
                               F.max("event_time").alias("last_game"), F.avg("home_win").alias("home_win_rate"))
    # At most three rows: the share is taken over this tiny table.
    from pyspark.sql import Window
    return s.select("split", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
                    "first_game", "last_game", "home_win_rate")


def stratified_split(spark: SparkSession, folder: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 hold-out keeping the home-win share in both parts."""
    r = results(spark, folder).select("game_id", F.col("home_win").cast("int").alias("home_win"))
    return splits.stratified_split(r, "home_win", "game_id", test, seed).select("game_id", "home_win", "split")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five folds keeping class shares."""
    r = results(spark, folder).select("game_id", F.col("home_win").cast("int").alias("home_win"))
    return splits.stratified_folds(r, "home_win", "game_id", k, seed).select("game_id", "home_win", "fold")


def expanding_folds(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Time-ordered expanding training and test folds over played games."""
    r = results(spark, folder).select("game_id", "event_time")
    return splits.expanding_folds(r, ["event_time", "game_id"], k).select("fold", "game_id", "role")


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetical codes of home abbreviations learned on training games, applied to all."""
    r = splits.time_split(results(spark, folder)).select("game_id", "split", "home_team_abbrev")
    train = r.where(F.col("split") == "train")
    return prep.label_encode(train, r, ["home_team_abbrev"]).select(
        "game_id", F.col("home_team_abbrev_encoded").alias("home_abbrev_encoded"))


def pregame_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Game results with each side's pre-game form."""
    return mjobs.with_form(results(spark, folder))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of win share and mean score of both sides with training mean and population deviation."""
    cols = ["home_win_pct", "away_win_pct", "home_avg_score", "away_avg_score"]
    x = splits.time_split(pregame_sides(spark, folder)).select("game_id", "split", *cols)
    z = prep.standardize(x.where(F.col("split") == "train"), x, cols)
    return z.select("game_id", *[c + "_z" for c in cols])


CORRELATION_COLUMNS = [
    "home_win", "point_spread", "total_points",
    "home_games_played", "away_games_played", "home_wins_before", "away_wins_before", "home_win_pct", "away_win_pct",
    "home_avg_score", "away_avg_score", "home_avg_allowed", "away_avg_allowed", "home_avg_margin", "away_avg_margin",
]


# ---- model training over the pre-game table -------------------------------------------------------

def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The pre-game table with ``label`` and ``split``, features imputed, materialised once."""
    d = mjobs.ml_dataset(spark, folder)
    d = splits.time_split(d, "date")
    d = prep.impute_by_type(d.withColumn("label", F.col("home_win").cast("double")),
                            exclude=("game_id", "date", "season", "split", "home_team_abbrev", "away_team_abbrev"))
    return materialize(d)


def _fit_family(spark: SparkSession, folder: str, family: str, grid: list[dict] | None) -> DataFrame:
    """Validation accuracy of every setting, and the ROC area of the best (the first of equals)."""
    d = training_table(spark, folder)
    train, val = d.where(F.col("split") == "train"), d.where(F.col("split") == "validation")
    grid = grid or tr.GRIDS[family]
    held_out = train.withColumn("role", F.lit("train")).union(val.withColumn("role", F.lit("test"))).withColumn("fold", F.lit(0))
    found = tr.fold_accuracies(held_out, mjobs.ML_FEATURES, family, grid)
    best = max(range(len(grid)), key=lambda i: (found[i] is not None, found[i], -i))
    n = train.count()
    area = tr.evaluate([tr.fit_model(train, mjobs.ML_FEATURES, family, grid[best], n)], val)["auc"]
    rows = [(family, i, tr.params_text(params), n, found[i], i == best, area if i == best else None)
            for i, params in enumerate(grid)]
    return spark.createDataFrame(rows, "family string, candidate int, params string, train_rows long, "
                                       "validation_accuracy double, chosen boolean, validation_auc double")


def fit_logistic(spark: SparkSession, folder: str, grid: list[dict] | None = None) -> DataFrame:
    """Regularised logistic regression of home win on scaled pre-game features, per grid point."""
    return _fit_family(spark, folder, "logistic", grid)


def fit_random_forest(spark: SparkSession, folder: str, grid: list[dict] | None = None) -> DataFrame:
    """Random forests over trees, depth, and the least rows of a split and of a leaf."""
    return _fit_family(spark, folder, "random_forest", grid)


def fit_gradient_boosting(spark: SparkSession, folder: str, grid: list[dict] | None = None) -> DataFrame:
    """Gradient-boosted trees over rounds, rate, depth and row share."""
    return _fit_family(spark, folder, "gradient_boosting", grid)


def fit_sampled_boosting(spark: SparkSession, folder: str, grid: list[dict] | None = None) -> DataFrame:
    """Boosted trees sampling rows and columns for each tree."""
    return _fit_family(spark, folder, "sampled_boosting", grid)


def cross_validate(spark: SparkSession, folder: str, family: str = "logistic", params: dict | None = None) -> DataFrame:
    """Accuracy per stratified fold of training games, with mean and population spread."""
    d = training_table(spark, folder).where(F.col("split") == "train")
    d = materialize(splits.stratified_folds(d, "label", "game_id", 5))
    res = tr.cross_validate(d, mjobs.ML_FEATURES, family, params or tr.PLAIN_SETTINGS[family])
    summ = tr.fold_summary(res)
    return spark.createDataFrame([(family, r["fold"], r["accuracy"], summ["mean_accuracy"], summ["std_accuracy"])
                                  for r in res],
                                 "family string, fold int, accuracy double, mean_accuracy double, std_accuracy double")


def _search_all(spark: SparkSession, d: DataFrame, grids: dict, features: list[str]) -> list[dict]:
    train = d.where(F.col("split") == "train")
    val = d.where(F.col("split") == "validation")
    folds = materialize(splits.expanding_folds(train, ["date", "game_id"], 3))
    out = []
    for fam in tr.FAMILY_ORDER:
        if fam in grids:
            out.append(tr.grid_search(folds, train, val, features, fam, grids[fam]))
    return out


RESULT_SCHEMA = ("family string, declared int, params string, cv_accuracy double, validation_accuracy double, "
                 "validation_auc double, error string")


def _result_rows(res: list[dict]):
    return [(r["family"], i, tr.params_text(r["params"]), r["cv_accuracy"], r["validation_accuracy"],
             r["validation_auc"], r["error"]) for i, r in enumerate(res)]


def grid_search(spark: SparkSession, folder: str, grids: dict | None = None) -> DataFrame:
    """Each family tuned over expanding time folds, refit on all training games, scored on validation."""
    d = training_table(spark, folder)
    res = _search_all(spark, d, grids or tr.GRIDS, mjobs.ML_FEATURES)
    return spark.createDataFrame(_result_rows(res), RESULT_SCHEMA)


def _choose(d: DataFrame, res: list[dict]) -> tuple[dict, list, dict]:
    """The best single result, the models to use, and both accuracies on validation.

    The top three models vote together only if that is strictly more accurate than the best one alone.
    """
    fitted = [r for r in res if r["model"] is not None]
    if not fitted:
        raise RuntimeError(f"no model could be fitted: {[r['error'] for r in res]}")
    ranked = sorted(fitted, key=lambda r: -(r["validation_accuracy"] or 0.0))
    best, top = ranked[0], [r["model"] for r in ranked[:3]]
    alone = best["validation_accuracy"]
    together = tr.accuracy(top, d.where(F.col("split") == "validation")) if len(top) > 1 else None
    wins = together is not None and together > (alone or 0.0)
    return best, top if wins else [best["model"]], {"single": alone, "vote": together}


def select_models(spark: SparkSession, folder: str, metric: str = "accuracy", k: int = 1) -> DataFrame:
    """The ``k`` families that do best on the validation games with their plain settings, equals in declared order."""
    d = training_table(spark, folder).where(F.col("split") != "test")
    d = materialize(d.withColumns({"role": F.when(F.col("split") == "train", "train").otherwise("test"), "fold": F.lit(0)}))
    rows = [(f, i, tr.fold_accuracies(d, mjobs.ML_FEATURES, f, [tr.PLAIN_SETTINGS[f]])[0]) for i, f in enumerate(tr.FAMILY_ORDER)]
    return tr.select_models(spark.createDataFrame(rows, "family string, declared int, accuracy double"), metric, k)


def soft_vote(spark: SparkSession, folder: str, grids: dict | None = None) -> DataFrame:
    """Mean probability of the top three models; kept only if strictly more accurate on validation."""
    d = training_table(spark, folder)
    best, models, found = _choose(d, _search_all(spark, d, grids or tr.GRIDS, mjobs.ML_FEATURES))
    rows = [(best["family"], found["single"], len(models) == 1), ("soft_vote", found["vote"], len(models) > 1)]
    return spark.createDataFrame(rows, "model string, validation_accuracy double, chosen boolean")


def feature_importance(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Top features of a fitted forest by importance and of a logistic model by coefficient size."""
    d = training_table(spark, folder).where(F.col("split") == "train")
    rf = tr.fit_model(d, mjobs.ML_FEATURES, "random_forest", tr.PLAIN_SETTINGS["random_forest"])
    lr = tr.fit_model(d, mjobs.ML_FEATURES, "logistic", tr.PLAIN_SETTINGS["logistic"])
    a = tr.feature_importance(rf, spark, k).withColumn("model", F.lit("random_forest"))
    b = tr.feature_importance(lr, spark, k).withColumn("model", F.lit("logistic"))
    return a.unionByName(b).select("model", "kind", "feature", "value")


def persist_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save a fitted pipeline (feature list, scaler, classifier), reload it and compare predictions."""
    d = training_table(spark, folder)
    train, val = d.where(F.col("split") == "train"), d.where(F.col("split") == "validation")
    model = tr.fit_model(train, mjobs.ML_FEATURES, "logistic", tr.PLAIN_SETTINGS["logistic"])
    path = tr.save_model(model, work_folder(spark, "model"))
    again = tr.load_model(path)
    a = tr.score(model, val, "p1").select("game_id", "p1")
    b = tr.score(again, val, "p2").select("game_id", "p2")
    cmp = a.join(b, "game_id").agg(F.count(F.lit(1)).alias("rows_compared"),
                                   F.max(F.abs(F.col("p1") - F.col("p2"))).alias("max_probability_difference"))
    return cmp.select(F.lit(path).alias("path"), F.lit(len(again.stages)).alias("stages"),
                      F.lit(len(again.stages[1].getInputCols())).alias("features"), "rows_compared",
                      "max_probability_difference")


def train_tuned(spark: SparkSession, folder: str, grids: dict | None = None) -> DataFrame:
    """Time split, scale, tune all families, choose on validation, ensemble, save the choice and test it as saved."""
    d = training_table(spark, folder)
    res = _search_all(spark, d, grids or tr.GRIDS, mjobs.ML_FEATURES)
    best, models, found = _choose(d, res)
    path = tr.save_voters(models, work_folder(spark, "tuned-model"))
    t = tr.evaluate(tr.load_voters(path), d.where(F.col("split") == "test"))
    chosen, kind = (best["family"], "single") if len(models) == 1 else ("soft_vote", "vote")
    rows = [(r[0], r[2], r[3], r[4], r[5], None, None, r[6]) for r in _result_rows(res)]
    rows.append((chosen, None, None, found[kind], None, t["accuracy"], t["auc"], f"saved to {path}"))
    return spark.createDataFrame(rows, "model string, params string, cv_accuracy double, validation_accuracy double, "
                                       "validation_auc double, test_accuracy double, test_auc double, note string")


# ---- the two simpler training paths ---------------------------------------------------------------

BASELINE_FEATURES = ["home_advantage", "home_team_id_num", "away_team_id_num", "team_strength_diff", "month",
                     "day_of_week", "day_of_year", "home_team_abbrev_encoded", "away_team_abbrev_encoded"]


def baseline_table(spark: SparkSession, folder: str) -> DataFrame:
    """Final games with the nine simple features and an 80/20 stratified split."""
    r = results(spark, folder).where(F.col("status") == "Final")
    from courtside.functions.calendar import calendar_columns
    cal = calendar_columns(F.col("event_time"))
    x = r.select("game_id", "home_team_abbrev", "away_team_abbrev", F.col("home_win").cast("double").alias("label"),
                 F.lit(1).alias("home_advantage"),
                 F.col("home_team_id").try_cast("long").alias("home_team_id_num"),
                 F.col("away_team_id").try_cast("long").alias("away_team_id_num"),
                 cal["month"].alias("month"), cal["day_of_week"].alias("day_of_week"),
                 cal["day_of_year"].alias("day_of_year"))
    x = x.withColumn("team_strength_diff", F.coalesce(F.col("home_team_id_num") - F.col("away_team_id_num"), F.lit(0)))
    x = x.fillna(0, subset=["home_team_id_num", "away_team_id_num"])
    x = splits.stratified_split(x, "label", "game_id", 0.2, 42)
    x = prep.label_encode(x.where(F.col("split") == "train"), x, ["home_team_abbrev", "away_team_abbrev"])
    return materialize(x)


def _compare_by_cv(spark: SparkSession, x: DataFrame, features: list[str], candidates: dict[str, dict]) -> DataFrame:
    """Families with one setting each by five-fold accuracy; the best is refit and scored on the hold-out."""
    train = materialize(splits.stratified_folds(x.where(F.col("split") == "train"), "label", "game_id", 5))
    test = x.where(F.col("split") == "test")
    found = {f: tr.fold_summary(tr.cross_validate(train, features, f, p)) for f, p in candidates.items()}
    best = max(candidates, key=lambda f: found[f]["mean_accuracy"] or 0.0)
    ev = tr.evaluate([tr.fit_model(train, features, best, candidates[best])], test)
    out = [(f, s["mean_accuracy"], s["std_accuracy"], f == best, *([ev["accuracy"], ev["auc"]] if f == best else [None] * 2))
           for f, s in found.items()]
    return spark.createDataFrame(out, "model string, cv_accuracy double, cv_std double, chosen boolean, "
                                      "test_accuracy double, test_auc double")


def train_baseline(spark: SparkSession, folder: str, trees: int = 100) -> DataFrame:
    """Final games, nine simple features, 80/20 split: logistic regression against a forest of fully grown trees by
    five-fold accuracy; the better one is refit and scored on the hold-out."""
    return _compare_by_cv(spark, baseline_table(spark, folder), BASELINE_FEATURES, {
        "logistic": tr.PLAIN_SETTINGS["logistic"],
        "random_forest": tr.PLAIN_SETTINGS["random_forest"] | {"trees": trees},
    })


# ---- what the predictions are worth ----------------------------------------------------------------

SENTIMENT_FEATURES = {"home_sentiment", "away_sentiment", "sentiment_diff", "home_news_volume", "away_news_volume",
                      "home_confidence_score", "away_confidence_score"}


def scored_games(spark: SparkSession, folder: str) -> DataFrame:
    """The pre-game table of finished games with a time and two scores, without gaps, as ``label`` and features."""
    final = results(spark, folder).where("status = 'Final'").select("game_id")
    d = mjobs.ml_dataset(spark, folder).where("date is not null and home_score > 0 and away_score > 0")
    d = mjobs.with_defaults(d.join(final, "game_id", "left_semi"), mjobs.ML_FEATURES)
    return materialize(d.withColumn("label", F.col("home_win").cast("double")))


FORECASTS = {"home_win_probability": "label", "predicted_spread": "point_spread", "predicted_total": "total_points"}


def season_forecasts(spark: SparkSession, folder: str, out: str | None = None, penalty: float = 1.0) -> DataFrame:
    """Forecasts of every season's games by models of all earlier seasons, written below ``out`` with their errors.

    A team's history grows from season to season, so a feature beyond anything in the past counts as its nearest value
    there. ``errors`` has the mean squared error of each forecast and season, beside that of the earlier games' mean.
    """
    path = out or work_folder(spark, "forecasts")
    d = materialize(scored_games(spark, folder).drop("features"))
    seasons = [r[0] for r in d.select("season").distinct().orderBy("season").collect()]
    for season in seasons[1:]:
        past, games = d.where(F.col("season") < season), d.where(F.col("season") == season)
        means = past.agg(*[F.avg(c) for c in FORECASTS.values()]).first()
        ends = past.agg(*[f(c) for c in mjobs.ML_FEATURES for f in (F.min, F.max)]).first()
        made = games.withColumns({c: F.greatest(F.lit(ends[2 * i]), F.least(F.lit(ends[2 * i + 1]), F.col(c)))
                                  for i, c in enumerate(mjobs.ML_FEATURES)})
        for name, target in FORECASTS.items():
            made = tr.forecast(past, made, mjobs.ML_FEATURES, target, name, penalty)
        made = made.select("game_id", "season", *FORECASTS, F.col("label").cast("int").alias("home_win"),
                           F.col("point_spread").alias("point_differential"), "total_points",
                           *[F.lit(m).cast("double").alias(f"mean_{t}") for t, m in zip(FORECASTS.values(), means, strict=True)])
        write_table(made, f"{path}/games/season={season}")
    kept = ("game_id string, season string, home_win_probability double, predicted_spread double, predicted_total double, "
            "home_win int, point_differential int, total_points int")
    if len(seasons) < 2:
        return spark.createDataFrame([], kept)
    made = spark.read.option("basePath", f"{path}/games").parquet(f"{path}/games")
    actual = dict(zip(FORECASTS, ("home_win", "point_differential", "total_points"), strict=True))
    error = lambda c, a: F.avg((F.col(c) - F.col(a)) ** 2)
    write_table(made.groupBy("season").agg(
        F.count("*").alias("games"), *[error(c, a).alias(f"{c}_error") for c, a in actual.items()],
        *[error(f"mean_{FORECASTS[c]}", a).alias(f"{c}_error_of_mean") for c, a in actual.items()]), f"{path}/errors")
    return made.select("game_id", F.col("season").cast("string").alias("season"), *FORECASTS, *actual.values())
