"""Session helpers: a sensible local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "courtside", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    The library reads timestamps as UTC wall time, so the session time zone is pinned to UTC.
    Adaptive execution is on so shuffle partition counts and skewed joins are re-planned at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read from the session and never
    replaced. Only when it is unset is ``fallback`` installed; without a fallback a local session gets a
    fresh local folder and a cluster session raises rather than silently using a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if fallback is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A local session keeps everything on one machine, so a fresh local folder is shared enough.
        fallback = tempfile.mkdtemp(prefix="courtside-checkpoints-")
    if "://" not in fallback:
        os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's written tables, under the shared checkpoint folder."""
    import uuid
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used before iterative work (model fitting rescans its input many times) so a lost executor
    recomputes from the checkpoint instead of from the raw documents.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df):
    """Cut the lineage of ``df`` by writing it as a table in the shared checkpoint folder and reading it back.

    Unlike a checkpoint, a table has its true size, where estimates over repeated joins would multiply without end, and
    only the columns in use are read. The order of rows is lost.
    """
    path = work_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
