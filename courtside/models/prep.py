"""Feature preparation: selection, type-based imputation, label encoding and standardisation.

Everything learned (codes, means, deviations) is learned on training rows only and applied to all rows.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
           T.BooleanType)


def select_features(df: DataFrame, include: list[str] | None = None, exclude: list[str] | None = None) -> list[str]:
    """An ordered allow list (absent columns skipped) or every column not on a deny list."""
    if include is not None:
        return [c for c in include if c in df.columns]
    deny = set(exclude or [])
    return [c for c in df.columns if c not in deny]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def impute_by_type(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Missing strings become 'Unknown'; other columns become double with missing (or NaN) as 0."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in exclude:
            out.append(c)
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit("Unknown")).alias(f.name))
        elif isinstance(f.dataType, NUMERIC):
            d = c.cast("double")
            out.append(F.coalesce(F.nanvl(d, F.lit(None).cast("double")), F.lit(0.0)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def label_encode(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """``{col}_encoded``: alphabetical codes from 0 learned on ``train``; unseen or NULL values get 0."""
    out = df
    for c in cols:
        model = StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc",
                              handleInvalid="keep").fit(train.select(c).where(F.col(c).isNotNull()))
        n = len(model.labels)
        out = model.transform(out)
        out = out.withColumn(f"{c}_encoded", F.when(F.col(f"{c}_idx") >= n, 0)
                             .otherwise(F.col(f"{c}_idx")).cast("int")).drop(f"{c}_idx")
    return out


def fit_scaler(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation of each column (a zero or undefined deviation becomes 1).

    One aggregate row of two numbers per column comes back to the driver; the rows stay on the cluster."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    row = train.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        mean, std = row[2 * i], row[2 * i + 1]
        out[c] = (mean if mean is not None else 0.0, std if std else 1.0)
    return out


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], cols: list[str], suffix: str = "_z") -> DataFrame:
    """(x - mean) / deviation with the training statistics as literals in the projection."""
    return df.select(*df.columns, *[((F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c + suffix)
                                   for c in cols])


def standardize(train: DataFrame, df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    return apply_scaler(df, fit_scaler(train, cols), cols, suffix)
