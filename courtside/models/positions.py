"""Global row positions and running totals over an ordered table, without a single-partition window.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves the whole table into one
task. Here the table is range-partitioned on the ordering (Spark samples the keys, so partitions are
balanced), each partition numbers its own rows, the per-partition counts (one row per partition) are
summed into offsets, and each row adds its partition's offset. Every step is partition-sized.

The range bounds come from a sample, and the order of rows arriving from an earlier shuffle is not
fixed, so two evaluations could split the rows differently. The partitioned table, with its partition
id, is therefore checkpointed once, and both the numbering and the sizes read that one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize


def running_totals(df: DataFrame, order: list[str], values: dict[str, str], partitions: int | None = None,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``{prefix}{name}`` = sum of column ``values[name]`` over all rows up to and including this one
    in ``order`` (which must be a strict total order on the rows)."""
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parted = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = parted.select("*", *[F.sum(F.col(c)).over(local_w).alias(f"_loc_{k}") for k, c in values.items()])
    sizes = parted.groupBy("_pid").agg(*[F.sum(F.col(c)).alias(f"_tot_{k}") for k, c in values.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: this window is over a table of at most ``n`` rows.
    offsets = sizes.select("_pid", *[F.coalesce(F.sum(f"_tot_{k}").over(before), F.lit(0)).alias(f"_off_{k}")
                                     for k in values])
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, *[(F.col(f"_off_{k}") + F.col(f"_loc_{k}")).alias(f"{prefix}{k}")
                                     for k in values])


def global_positions(df: DataFrame, order: list[str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in ``order`` (a strict total order)."""
    x = running_totals(df.withColumn("_one", F.lit(1)), order, {"n": "_one"}, partitions)
    return x.select(*df.columns, (F.col("cum_n") - 1).cast("long").alias(name))
