"""Landed tables: one Parquet file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table. Parquet keeps the nested document shape, so no schema inference runs."""
    return spark.read.parquet(table_path(folder, name))


#: Details of a competitor that most jobs do not need, and that make up most of a scoreboard document.
SCOREBOARD_DETAILS = ("statistics", "linescores", "leaders")


def _without(kind: T.DataType, names: set[str]) -> T.DataType:
    """The type without fields of these names at any depth."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_without(kind.elementType, names), kind.containsNull)
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _without(f.dataType, names), f.nullable)
                             for f in kind.fields if f.name not in names])
    return kind


def read_scoreboards(spark: SparkSession, folder: str, *details: str) -> DataFrame:
    """Read the scoreboard documents with only the named ``SCOREBOARD_DETAILS`` of each competitor.

    Spark cannot prune inside an exploded array by itself, so the narrow schema is declared for the scan:
    the columns of other details are never read.
    """
    schema = _without(read_table(spark, folder, "scoreboard_files").schema, set(SCOREBOARD_DETAILS) - set(details))
    return spark.read.schema(schema).parquet(table_path(folder, "scoreboard_files"))


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where to stream a table from, and the file name to keep there.

    A table stored as a folder of part files is its own source. Streams accept no single file as a path; a
    table that is one file is streamed from the folder around it, with all other files filtered out.
    """
    file = f"{name}.parquet"
    single = any(path.rstrip("/").endswith(f"/{file}") for path in read_table(spark, folder, name).inputFiles()[:1])
    return (folder, file) if single else (table_path(folder, name), None)
