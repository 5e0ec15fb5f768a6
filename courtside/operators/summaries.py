"""Helpers for one-row overview tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*parts: DataFrame) -> DataFrame:
    """Place the columns of several one-row aggregates side by side in one row.

    The parts are stacked by name (each fills only its own columns) and folded with ``first`` ignoring
    NULLs, an aggregate over as many rows as there are parts; no join is involved. Column names must not
    repeat across parts."""
    cols = [c for p in parts for c in p.columns]
    if len(set(cols)) != len(cols):
        raise ValueError("column names repeat across parts")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
