"""Jobs that assemble game and matchup features: as-of sentiment, the pre-game feature tables,
team cards, matchup comparisons and the matchup dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.calendar import calendar_columns, season_label, season_progress_fixed, \
    season_progress_monthly, season_start_year
from courtside.operators import form
from courtside.operators import games as g
from courtside.operators import matchups as mu
from courtside.operators import news
from courtside.functions.parse import file_date, iso_utc
from courtside.plans import news as news_jobs
from courtside.plans import teams as team_jobs
from courtside.plans.form import with_season_context
from courtside.models import prep
from courtside.session import materialize, work_folder
from courtside.sources.sinks import write_table
from courtside.sources.tables import read_scoreboards, read_table

# Weight of team sentiment in the confidence score: win share + weight x sentiment.
CONFIDENCE_WEIGHT = 0.05

# Pre-game measures carried to the game row for each side.
FORM_COLUMNS = ["games_played", "win_pct", "avg_score", "avg_allowed", "avg_margin", "recent_wins",
                "recent_5_wins", "recent_5_games", "home_record", "away_record", "days_rest"]

# Column order of the flagship table: keys, 34 features in model order, then targets and scores.
ML_COLUMNS = [
    "game_id", "date", "season", "home_team_abbrev", "away_team_abbrev",
    "home_games_played", "away_games_played", "home_win_pct", "away_win_pct", "win_pct_diff",
    "home_avg_score", "away_avg_score", "avg_score_diff", "home_avg_allowed", "away_avg_allowed",
    "home_avg_margin", "away_avg_margin", "home_recent_wins", "away_recent_wins",
    "home_recent_5_wins", "away_recent_5_wins", "home_home_record", "away_away_record",
    "home_days_rest", "away_days_rest", "rest_advantage", "month", "day_of_week", "is_weekend",
    "season_progress", "is_christmas_period", "is_new_year",
    "home_sentiment", "away_sentiment", "sentiment_diff", "home_news_volume", "away_news_volume",
    "home_confidence_score", "away_confidence_score",
    "home_win", "point_spread", "total_points", "home_score", "away_score",
]
ML_FEATURES = ML_COLUMNS[5:39]


def results(spark: SparkSession, folder: str) -> DataFrame:
    return g.game_results_full(read_scoreboards(spark, folder))


def with_form(games: DataFrame, partition=form.TEAM_KEYS) -> DataFrame:
    """Games with each side's pre-game form (``home_*``/``away_*``).

    The game row rides along on its home team row as one struct (NULL on the away row), so the two
    team rows fold back into one game row with the game's own columns by the same aggregation that
    attaches the sides: the games are read once, with no join back to them."""
    g = games.where(F.col("game_id").isNotNull()).withColumn("_game", F.struct(*games.columns))
    tg = form.team_games(g, carry=("_game",)).withColumn("_game", F.when(F.col("is_home"), F.col("_game")))
    pf = form.pregame_features(tg, partition)
    sides = mu.attach_sides(pf, FORM_COLUMNS, carry=("_game",))
    return sides.select("_game.*", *[c for c in sides.columns if c not in ("game_id", "_game")])


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    return mu.sentiment_candidates(news_jobs.daily(spark, folder))


def sentiment_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's recent team sentiment on every played game, by a backward lookup of up to 7 days."""
    r = results(spark, folder)
    return mu.sentiment_asof(r, candidates(spark, folder)).select(
        "game_id", "home_sentiment", "away_sentiment", "home_news_volume", "away_news_volume")


def model_features(x: DataFrame, weight: float = CONFIDENCE_WEIGHT) -> list[Column]:
    """The 34 features, in model order, of rows with both sides' form and sentiment and an ``event_time``."""
    cal = calendar_columns(F.col("event_time"))
    made = {
        "win_pct_diff": F.col("home_win_pct") - F.col("away_win_pct"),
        "avg_score_diff": F.col("home_avg_score") - F.col("away_avg_score"),
        "rest_advantage": F.col("home_days_rest") - F.col("away_days_rest"),
        "season_progress": season_progress_fixed(F.col("event_time")),
        "sentiment_diff": F.col("home_sentiment") - F.col("away_sentiment"),
        "home_confidence_score": F.col("home_win_pct") + F.lit(weight) * F.col("home_sentiment"),
        "away_confidence_score": F.col("away_win_pct") + F.lit(weight) * F.col("away_sentiment"),
        **{c: cal[c] for c in ("month", "day_of_week", "is_weekend", "is_christmas_period", "is_new_year")},
    }
    return [(made[c] if c in made else F.col(c)).alias(c) for c in ML_FEATURES]


def ml_frame(games: DataFrame, cands: DataFrame, weight: float = CONFIDENCE_WEIGHT) -> DataFrame:
    """The 44-column pre-game table from game results and sentiment candidates."""
    x = mu.sentiment_asof(with_form(games), cands)
    return x.select(
        "game_id", F.col("event_time").alias("date"),
        season_label(season_start_year(F.col("event_time"))).alias("season"),
        "home_team_abbrev", "away_team_abbrev", *model_features(x, weight),
        F.col("home_win").cast("int").alias("home_win"), F.col("point_differential").alias("point_spread"),
        "total_points", "home_score", "away_score",
    )


def ml_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: the 44-column pre-game feature table with form, rest, calendar, as-of sentiment, targets."""
    return ml_frame(results(spark, folder), candidates(spark, folder))


def select_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The features of a model in their order, with the label, from the written pre-game table.

    The table and the list of feature names are written below ``out``; a missing feature is 0.
    """
    path = out or work_folder(spark, "features")
    table = spark.read.parquet(write_table(ml_dataset(spark, folder), f"{path}/games"))
    features = prep.select_features(table, include=ML_FEATURES)
    names = spark.createDataFrame(list(enumerate(features)), "place int, feature string")
    write_table(names.coalesce(1), f"{path}/names")
    return with_defaults(table, features).select("game_id", *features, "home_win")


def with_defaults(table: DataFrame, features: list[str]) -> DataFrame:
    """Features as numbers without gaps: a missing one is 0, and counts are whole."""
    whole = {c for c in features if c.endswith(("games_played", "_wins", "days_rest")) or c == "rest_advantage"}
    known = {c: F.nanvl(F.col(c), F.lit(None)) if table.schema[c].dataType.typeName() == "double" else F.col(c) for c in features}
    filled = {c: F.coalesce(x, F.lit(0)) for c, x in known.items()}
    return table.withColumns({c: x.cast("bigint") if c in whole else x for c, x in filled.items()})


PROCESSED_COLUMNS = [
    "game_id", "date", "season", "home_team_abbr", "away_team_abbr", "home_score", "away_score", "home_win",
    "point_differential", "total_points", "home_games_played", "away_games_played", "home_win_pct",
    "away_win_pct", "home_avg_points", "away_avg_points", "home_avg_allowed", "away_avg_allowed",
    "home_home_win_pct", "away_away_win_pct", "home_recent_wins", "away_recent_wins", "home_recent_form",
    "away_recent_form", "home_days_rest", "away_days_rest", "days_into_season", "season_progress", "month",
    "day_of_week", "is_weekend", "attendance",
]


def processed_games(spark: SparkSession, folder: str) -> DataFrame:
    """The 32-column pre-game table straight from scoreboards, with season context and strict statistics.

    Games whose box statistics are not all numeric are left out before any history is computed.
    """
    strict_ids = g.box_stats_strict(read_scoreboards(spark, folder, "statistics")).select("game_id")
    r = results(spark, folder).join(strict_ids, "game_id", "left_semi")
    x = with_season_context(with_form(r), read_table(spark, folder, "season_calendar"))
    cal = calendar_columns(F.col("event_time"))
    return x.select(
        "game_id", F.col("event_time").alias("date"), "season",
        F.col("home_team_abbrev").alias("home_team_abbr"), F.col("away_team_abbrev").alias("away_team_abbr"),
        "home_score", "away_score", "home_win", "point_differential", "total_points",
        "home_games_played", "away_games_played", "home_win_pct", "away_win_pct",
        F.col("home_avg_score").alias("home_avg_points"), F.col("away_avg_score").alias("away_avg_points"),
        "home_avg_allowed", "away_avg_allowed",
        F.col("home_home_record").alias("home_home_win_pct"), F.col("away_away_record").alias("away_away_win_pct"),
        F.col("home_recent_5_wins").alias("home_recent_wins"), F.col("away_recent_5_wins").alias("away_recent_wins"),
        F.col("home_recent_5_games").alias("home_recent_form"), F.col("away_recent_5_games").alias("away_recent_form"),
        "home_days_rest", "away_days_rest", "days_into_season", "season_progress",
        cal["month"].alias("month"), cal["day_of_week"].alias("day_of_week"), cal["is_weekend"].alias("is_weekend"),
        "attendance",
    )


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matchup requests (exact duplicate rows once)."""
    return read_table(spark, folder, "matchup_requests").distinct()


def matchup_profiles(spark: SparkSession, folder: str, as_of: str = news_jobs.DEFAULT_AS_OF) -> DataFrame:
    """Both teams' profiles on each requested matchup, with conference, division and sentiment comparisons."""
    feats = team_jobs.features(spark, folder, as_of).select(
        "team_id", "conference", "division", "news_sentiment")
    m = mu.join_sides(requests(spark, folder).select("game_id", "home_team_id", "away_team_id"),
                      feats)
    return m.select(
        "game_id", "home_team_id", "away_team_id", "home_conference", "away_conference",
        mu.same(F.col("home_conference"), F.col("away_conference")).alias("same_conference"),
        mu.same(F.col("home_division"), F.col("away_division")).alias("same_division"),
        (F.coalesce(F.col("home_news_sentiment"), F.lit(0.0)) - F.coalesce(F.col("away_news_sentiment"), F.lit(0.0)))
        .alias("sentiment_differential"),
    )


DIFF_COLUMNS = ["win_pct_differential", "offensive_differential", "defensive_differential", "pace_differential",
                "recent_form_differential", "streak_differential", "conference_matchup", "inter_conference"]


def matchup_history(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-history win share and average points for and against of both teams of each matchup."""
    tg = form.team_games(results(spark, folder))
    hist = tg.groupBy("team_id").agg(F.avg("win").alias("hist_win_pct"), F.avg("score").alias("hist_avg_for"),
                                     F.avg("allowed").alias("hist_avg_against"))
    m = mu.join_sides(requests(spark, folder).select("game_id", "home_team_id", "away_team_id"),
                      hist)
    return m.select("game_id", "home_hist_win_pct", "home_hist_avg_for", "home_hist_avg_against",
                    "away_hist_win_pct", "away_hist_avg_for", "away_hist_avg_against")


def sided_games(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per scored game between two listed teams, with box scores and both kinds of wins."""
    r = g.game_results_full(read_scoreboards(spark, folder, "statistics"), box=True)
    ids = team_jobs.listed_ids(spark, folder)
    r = r.where("event_time is not null and home_score > 0 and away_score > 0 and home_team_id <> away_team_id")
    for side in ("home", "away"):
        r = r.join(ids.withColumnRenamed("team_id", f"{side}_team_id"), f"{side}_team_id", "left_semi")
    rows = r.withColumn("home_win", F.col("home_win").cast("int"))
    rows = form.team_games(rows, carry=("conference_game", "home_box", "away_box"))
    box = F.when(F.col("is_home"), F.col("home_box")).otherwise(F.col("away_box"))
    return rows.withColumn("box", box).select(
        "game_id", "team_id", "event_time", "is_home", "score", "allowed", "conference_game",
        (F.col("score") > F.col("allowed")).cast("int").alias("win"), F.col("win").alias("streak_win"), "box.*")


PREGAME_CARD = ["win_percentage", "home_win_percentage", "away_win_percentage", "avg_points_for", "avg_points_against",
                "point_differential", "avg_rebounds", "avg_assists", "avg_fg_percentage", "avg_three_point_percentage",
                "avg_ft_percentage", "consistency", "conference_win_pct", "last_5_wins", "current_streak",
                "longest_streak", "news_volume", "news_sentiment", "recent_news_sentiment", "injury_impact"]


# Card measures carried onto a matchup for each side.
CARD_FEATURES = ["games_played", "home_court_advantage", *[c for c in PREGAME_CARD if c != "recent_news_sentiment"]]


def requested_games(spark: SparkSession, folder: str) -> DataFrame:
    """Requested matchups by game id, with their date as a time."""
    r = requests(spark, folder).select("game_id", "home_team_id", "away_team_id", iso_utc(F.col("date")).alias("event_time"))
    return r.dropDuplicates(["game_id"])


SQL_PARAMS = {"matchup_profiles": {"as_of": news_jobs.DEFAULT_AS_OF}}
