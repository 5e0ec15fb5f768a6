"""A state table rewritten as numbered versions, one per streaming micro-batch.

Micro-batch ``k`` reads the newest complete version below ``k``, merges its rows and writes version
``k``. A batch that runs again after a failure (Structured Streaming replays the same input for the
same batch id) rewrites the same version from the same predecessor, so nothing is lost or counted
twice. A version is complete once Spark's job commit has written its ``_SUCCESS`` marker.

A ``Writer`` keeps the table from growing with the number of batches: after writing version ``k`` it
removes the versions below ``k - 1`` that it wrote itself in this run (a replay of batch ``k`` needs only
version ``k - 1``). Versions left by earlier runs are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, ascending."""
    fs, jvm = _fs(spark, root)
    rp = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(rp):
        return []
    out = []
    for st in fs.listStatus(rp):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{number:012d}"


def read_latest(spark: SparkSession, root: str, below: int | None = None, schema: str | None = None) -> DataFrame | None:
    """The newest complete version (below ``below`` if given), or None."""
    vs = [v for v in versions(spark, root) if below is None or v < below]
    if not vs:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, vs[-1]))


def write_version(df: DataFrame, root: str, number: int) -> str:
    path = version_path(root, number)
    df.write.mode("overwrite").parquet(path)
    return path


def remove_version(spark: SparkSession, root: str, number: int) -> None:
    fs, jvm = _fs(spark, root)
    fs.delete(jvm.org.apache.hadoop.fs.Path(version_path(root, number)), True)


class Writer:
    """Writes the versions of one run and keeps only the newest two of them."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark, self.root, self.keep = spark, root, max(2, keep)
        self.written: list[int] = []

    def write(self, df: DataFrame, number: int) -> str:
        path = write_version(df, self.root, number)
        if number not in self.written:
            self.written.append(number)
        newest = max(self.written)
        for old in [v for v in self.written if v <= newest - self.keep]:
            remove_version(self.spark, self.root, old)
            self.written.remove(old)
        return path
