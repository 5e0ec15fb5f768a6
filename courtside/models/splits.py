"""Train/validation/test splits and cross-validation folds of a game table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.models.positions import global_positions

DEFAULT_TRAIN_END = "2023-04-15 00:00:00"
DEFAULT_VAL_END = "2024-04-15 00:00:00"


def time_split(df: DataFrame, ts: str = "event_time", train_end: str = DEFAULT_TRAIN_END,
               val_end: str = DEFAULT_VAL_END) -> DataFrame:
    """Add ``split``: 'train' up to and including ``train_end``, 'validation' up to ``val_end``, else 'test'."""
    t = F.col(ts)
    return df.withColumn("split", F.when(t <= F.lit(train_end).cast("timestamp_ntz"), "train")
                         .when(t <= F.lit(val_end).cast("timestamp_ntz"), "validation").otherwise("test"))


def _class_positions(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Position of each row within its class, in a seeded pseudo-random order (hash of seed and key)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    x = df.withColumn("_h", h)
    x = global_positions(x, [label, "_h", key], "_gpos")
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    # One row per class: the class offsets are the counts of the smaller classes.
    from pyspark.sql import Window
    w = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(label, "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    x = x.join(F.broadcast(counts), label)
    return x.withColumn("_cpos", F.col("_gpos") - F.col("_off")).drop("_h", "_gpos", "_off")


def stratified_split(df: DataFrame, label: str = "home_win", key: str = "game_id", test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split``: exactly round(test x n) rows of each class of n rows are 'test', chosen by the seed."""
    x = _class_positions(df, label, key, seed)
    cut = F.round(F.col("_n") * F.lit(test))
    return x.withColumn("split", F.when(F.col("_cpos") < cut, "test").otherwise("train")).drop("_cpos", "_n")


def stratified_folds(df: DataFrame, label: str = "home_win", key: str = "game_id", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    x = _class_positions(df, label, key, seed)
    return x.withColumn("fold", (F.col("_cpos") % k).cast("int")).drop("_cpos", "_n")


def expanding_folds(df: DataFrame, order: list[str] = ("event_time", "game_id"), k: int = 3) -> DataFrame:
    """Time-ordered expanding folds: with t = n // (k + 1), fold i tests the t rows from position
    n - (k - i) t and trains on all earlier rows. One row per fold and row used, with ``role``."""
    x = global_positions(df, list(order), "_pos")
    n = df.count()
    t = n // (k + 1)
    x = x.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.lit(n) - (F.lit(k) - F.col("fold")) * F.lit(t)
    role = F.when(F.col("_pos") < start, "train").when(F.col("_pos") < start + F.lit(t), "test")
    return x.withColumn("role", role).where(F.col("role").isNotNull()).drop("_pos")
