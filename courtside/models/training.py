"""Training, tuning, ensembling and persistence of game-outcome classifiers.

A logistic model is a ``PipelineModel`` of three stages: an ``SQLTransformer`` holding the training means and
population deviations, a ``VectorAssembler`` fixing the ordered feature list, and the classifier. Forests and boosted
trees are ``TreeModel``s, which hold their features and trees. Saving a model saves all of its parts together, and
loading fails if any is missing.

Inputs are checkpointed before a search, so that no fit computes features from raw documents again. Settings and folds
of tree families are fitted together; for logistic models the driver submits up to ``parallelism`` fits at once.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.models.metrics import roc_auc
from courtside.models.trees import Training, TreeModel

LABEL = "label"

# Candidate settings of each model family. A search tries all of them unless it is given others.
GRIDS = {
    "logistic": [{"C": c, "penalty": p} for c in (0.1, 1.0, 10.0) for p in ("l1", "l2")],
    "random_forest": [{"trees": t, "depth": d, "min_split": s, "min_leaf": m} for t in (100, 200, 300)
                      for d in (10, 15, 20, None) for s in (2, 5, 10) for m in (1, 2, 4)],
    "gradient_boosting": [{"rounds": r, "rate": lr, "depth": d, "subsample": s} for r in (100, 200)
                          for lr in (0.05, 0.1, 0.15) for d in (3, 5, 7) for s in (0.8, 0.9, 1.0)],
    "sampled_boosting": [{"rounds": r, "rate": lr, "depth": d, "subsample": s, "colsample": c}
                         for r in (100, 200) for lr in (0.05, 0.1, 0.15) for d in (3, 5, 7)
                         for s in (0.8, 0.9) for c in (0.8, 0.9, 1.0)],
}
# Settings for a single fit where nothing is tuned.
PLAIN_SETTINGS = {
    "logistic": {"C": 1.0, "penalty": "l2"},
    "random_forest": {"trees": 100, "depth": None, "min_leaf": 1},
    "gradient_boosting": {"rounds": 100, "rate": 0.1, "depth": 3, "subsample": 1.0},
    "sampled_boosting": {"rounds": 100, "rate": 0.1, "depth": 3, "subsample": 0.8, "colsample": 0.8},
}
FAMILY_ORDER = ("logistic", "random_forest", "gradient_boosting", "sampled_boosting")
Model = PipelineModel | TreeModel


def make_logistic(params: dict, n_train: int) -> LogisticRegression:
    # C is the inverse strength of a penalty summed over rows; MLlib's penalty is per row.
    return LogisticRegression(regParam=1.0 / (params["C"] * max(1, n_train)),
                              elasticNetParam=1.0 if params["penalty"] == "l1" else 0.0,
                              standardization=False, maxIter=1000, featuresCol="features", labelCol=LABEL)


def scaler_stage(train: DataFrame, features: list[str]) -> SQLTransformer:
    """A frozen scaler adding ``{c}__z`` = (x - training mean) / training population deviation (0 becomes 1).

    Only the one-row aggregate of means and deviations reaches the driver.
    """
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{len(aggs)}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"m{len(aggs) + 1}")]
    row = train.agg(*aggs).first()
    parts = []
    for i, c in enumerate(features):
        mean = row[2 * i] if row[2 * i] is not None else 0.0
        std = row[2 * i + 1] if row[2 * i + 1] else 1.0
        parts.append(f"(CAST(`{c}` AS DOUBLE) - ({mean!r}D)) / ({std!r}D) AS `{c}__z`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def fit_model(train: DataFrame, features: list[str], family: str, params: dict, n_train: int | None = None) -> Model:
    """A model of one family; logistic regression scales the features, trees take them as they are."""
    if family != "logistic":
        return Training(train, features, LABEL).fit(family, params)
    stages = [scaler_stage(train, features),
              VectorAssembler(inputCols=[c + "__z" for c in features], outputCol="features", handleInvalid="keep"),
              make_logistic(params, n_train if n_train is not None else train.count())]
    return Pipeline(stages=stages).fit(train)


def score(model: Model, df: DataFrame, name: str = "p") -> DataFrame:
    """Add the home-win probability ``{name}``."""
    if isinstance(model, TreeModel):
        return model.score(df, name)
    out = model.transform(df)
    out = out.withColumn(name, vector_to_array(F.col("probability"))[1])
    return out.drop("features", "rawPrediction", "probability", "prediction",
                    *[c for c in out.columns if c.endswith("__z")])


def forecast(past: DataFrame, games: DataFrame, features: list[str], target: str, name: str, penalty: float = 0.1) -> DataFrame:
    """Add to ``games`` the value ``name`` that a linear model of ``past`` expects of ``target``.

    A target named ``label`` is a yes or no, whose probability a logistic model gives. ``penalty`` draws both towards
    the mean of the past.
    """
    stages = [scaler_stage(past, features), VectorAssembler(inputCols=[c + "__z" for c in features], outputCol="features")]
    if target == LABEL:
        fitted = LogisticRegression(labelCol=target, regParam=penalty, standardization=False)
        return score(Pipeline(stages=[*stages, fitted]).fit(past), games, name)
    fitted = LinearRegression(labelCol=target, predictionCol=name, regParam=penalty, standardization=False)
    out = Pipeline(stages=[*stages, fitted]).fit(past).transform(games)
    return out.drop("features", *[c for c in out.columns if c.endswith("__z")])


def vote(models: list[Model], df: DataFrame, name: str = "p") -> DataFrame:
    """Add the mean home-win probability of one or more fitted models, each with the same weight."""
    out = df
    for i, model in enumerate(models):
        out = score(model, out, f"_p{i}")
    votes = [F.col(f"_p{i}") for i in range(len(models))]
    return out.withColumn(name, sum(votes) / len(votes)).drop(*[f"_p{i}" for i in range(len(models))])


def soft_vote(models: list[Model], df: DataFrame) -> DataFrame:
    """Equal-weight mean home-win probability of several fitted models, as ``p``."""
    if len(models) < 2:
        raise ValueError("soft voting needs at least two models")
    return vote(models, df)


def _judged(models: list[Model], df: DataFrame) -> DataFrame:
    return vote(models, df).select(LABEL, F.col("p").alias("score"), (F.col("p") >= 0.5).cast("int").alias("prediction"))


def accuracy(models: list[Model], df: DataFrame) -> float | None:
    """Share of labelled rows that the models call right."""
    return _judged(models, df).agg(F.avg((F.col(LABEL) == F.col("prediction")).cast("double"))).first()[0]


def evaluate(models: list[Model], df: DataFrame) -> dict:
    """Accuracy and exact ROC area on labelled rows. The area sorts all scores, so ask for it once, of final models."""
    return {"accuracy": accuracy(models, df), "auc": roc_auc(_judged(models, df), LABEL, "score").first()[0]}


def _pool(parallelism: int):
    return ThreadPoolExecutor(max_workers=max(1, parallelism))


def cross_validate(df: DataFrame, features: list[str], family: str, params: dict, fold_col: str = "fold",
                   parallelism: int = 4) -> list[dict]:
    """Accuracy of one setting on each fold, training on the other folds."""
    folds = sorted(r[0] for r in df.select(fold_col).distinct().collect())
    if family != "logistic":
        found = Training(df.drop("role").withColumnRenamed(fold_col, "fold"), features, LABEL).search(family, [params]).collect()
        return sorted(({"fold": r.fold, "accuracy": r.accuracy} for r in found), key=lambda r: r["fold"])

    def run(k):
        model = fit_model(df.where(F.col(fold_col) != k), features, family, params)
        return {"fold": int(k), "accuracy": accuracy([model], df.where(F.col(fold_col) == k))}
    with _pool(parallelism) as pool:
        return list(pool.map(run, folds))


def fold_summary(results: list[dict]) -> dict:
    accs = [r["accuracy"] for r in results if r["accuracy"] is not None]
    mean = sum(accs) / len(accs) if accs else None
    std = (sum((a - mean) ** 2 for a in accs) / len(accs)) ** 0.5 if accs else None
    return {"mean_accuracy": mean, "std_accuracy": std}


def fold_accuracies(folds: DataFrame, features: list[str], family: str, grid: list[dict],
                    parallelism: int = 4) -> list[float | None]:
    """Mean accuracy of each setting over folds (``fold``, ``role`` rows); None where no fold has test rows."""
    if family != "logistic":
        found = Training(folds, features, LABEL).search(family, grid).groupBy("candidate").agg(F.avg("accuracy")).collect()
        return [mean for _, mean in sorted(found)]
    fold_ids = sorted(r[0] for r in folds.select("fold").distinct().collect())

    def run(task):
        f = folds.where(F.col("fold") == task[1])
        return accuracy([fit_model(f.where(F.col("role") == "train"), features, family, task[0])],
                        f.where(F.col("role") == "test"))
    with _pool(parallelism) as pool:
        out = iter(list(pool.map(run, [(params, k) for params in grid for k in fold_ids])))
    return [fold_summary([{"accuracy": next(out)} for _ in fold_ids])["mean_accuracy"] for _ in grid]


def grid_search(folds: DataFrame, train: DataFrame, validation: DataFrame, features: list[str], family: str,
                grid: list[dict], parallelism: int = 4) -> dict:
    """The setting with the best mean accuracy over time-ordered folds (``fold``, ``role`` rows), the first of equals,
    refit on all training rows, with its validation accuracy and AUC. A family whose fits fail is reported with its error."""
    try:
        means = fold_accuracies(folds, features, family, grid, parallelism)
        best = max(range(len(grid)), key=lambda i: (means[i] is not None, means[i], -i))
        model = fit_model(train, features, family, grid[best])
        ev = evaluate([model], validation)
        return {"family": family, "params": grid[best], "cv_accuracy": means[best],
                "validation_accuracy": ev["accuracy"], "validation_auc": ev["auc"], "model": model, "error": None}
    except Exception as e:
        return {"family": family, "params": None, "cv_accuracy": None, "validation_accuracy": None,
                "validation_auc": None, "model": None, "error": f"{type(e).__name__}: {e}"[:300]}


def select_models(results: DataFrame, metric: str = "accuracy", k: int = 1) -> DataFrame:
    """The k results with the highest ``metric``; ties go to the smaller ``declared`` position."""
    return results.orderBy(F.col(metric).desc_nulls_last(), F.col("declared")).limit(k)


def feature_importance(model: Model, spark: SparkSession, k: int = 15) -> DataFrame:
    """Tree importances (descending) or signed coefficients (by absolute size) of a fitted model."""
    if isinstance(model, TreeModel):
        features, values, kind = model.features, model.importances(), "importance"
    else:
        features = [c.removesuffix("__z") for c in model.stages[1].getInputCols()]
        values, kind = model.stages[-1].coefficients.toArray().tolist(), "coefficient"
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(features, values, strict=True)], "feature string, value double")
    return df.orderBy(F.abs("value").desc(), "feature").limit(k).withColumn("kind", F.lit(kind))


def save_model(model: Model, path: str) -> str:
    if isinstance(model, TreeModel):
        model.save(path)
    else:
        model.write().overwrite().save(path)
    return path


def load_model(path: str) -> Model:
    """Load a saved model; fails when the feature list, scaler, classifier or a tree is missing."""
    try:
        return TreeModel.load(path)
    except AnalysisException:  # there are no trees at this path
        model = PipelineModel.load(path)
    if len(model.stages) != 3 or not isinstance(model.stages[1], VectorAssembler):
        raise ValueError(f"incomplete model at {path}: expected scaler, feature list and classifier")
    return model


def save_voters(models: list[Model], path: str) -> str:
    """Save models that vote together; the list of members is written last, so a broken save cannot be loaded."""
    members = [(i, save_model(model, f"{path}/member-{i}").rsplit("/", 1)[-1]) for i, model in enumerate(models)]
    spark = SparkSession.active()
    spark.createDataFrame(members, "place int, name string").coalesce(1).write.mode("overwrite").json(f"{path}/members")
    return path


def load_voters(path: str) -> list[Model]:
    members = SparkSession.active().read.schema("place int, name string").json(f"{path}/members").orderBy("place")
    return [load_model(f"{path}/{row.name}") for row in members.collect()]


def params_text(params: dict | None) -> str | None:
    return None if params is None else json.dumps(params, sort_keys=True)
