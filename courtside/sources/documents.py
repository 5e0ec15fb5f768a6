"""Readers of raw landed documents: scoreboard, news snapshot, team directory and team JSON files, and
the flat CSV tables written by earlier runs.

Each JSON reader declares the document schema (no inference pass over the files), reads whole files as
one record each (``multiLine``), keeps the text of a broken file in ``corrupt_record`` instead of failing,
and takes the file's path and modification time from Spark's ``_metadata`` column. The result has the
same shape as the matching landed table, so every job runs on a crawled folder tree unchanged.

Folder layout under ``root``: ``{league}/games/scoreboard_YYYYMMDD.json``, ``{league}/news/news_*.json``,
``{league}/teams/all_teams.json`` and ``{league}/teams/team_ABBR.json``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of the events of a scoreboard document (the fields the jobs read).
EVENTS_TYPE = (
    "array<struct<id:string,date:string,name:string,season:struct<year:int,slug:string>,"
    "status:struct<type:struct<description:string>>,competitions:array<struct<attendance:bigint,"
    "neutralSite:boolean,conferenceCompetition:boolean,venue:struct<id:string,fullName:string,indoor:boolean,"
    "address:struct<city:string,state:string>>,competitors:array<struct<homeAway:string,score:string,"
    "winner:boolean,team:struct<id:string,displayName:string,abbreviation:string>,"
    "statistics:array<struct<name:string,displayValue:string>>,linescores:array<struct<period:int,value:double>>,"
    "leaders:array<struct<name:string,leaders:array<struct<value:double,athlete:struct<displayName:string,"
    "position:struct<abbreviation:string>>>>>>>>>>>>"
)
# Shape of the articles of a news snapshot document.
ARTICLES_TYPE = ("array<struct<id:bigint,type:string,headline:string,description:string,published:string,"
                 "lastModified:string>>")
# Shape of a league team directory document.
SPORTS_TYPE = ("array<struct<slug:string,leagues:array<struct<slug:string,teams:array<struct<team:struct<"
               "id:string,abbreviation:string,displayName:string,location:string,name:string>>>>>>>")
# Shape of one team document.
TEAM_TYPE = ("struct<id:string,abbreviation:string,displayName:string,location:string,name:string,isActive:boolean,"
             "standingSummary:string,groups:struct<id:string,parent:struct<id:string>>,nextEvent:array<struct<"
             "date:string,seasonType:struct<name:string>,competitions:array<struct<competitors:array<struct<"
             "homeAway:string,team:struct<id:string>>>>>>>>")

CORRUPT = "corrupt_record"


def _read_documents(spark: SparkSession, root: str, pattern: str, fields: str) -> DataFrame:
    schema = T._parse_datatype_string(f"struct<{fields},{CORRUPT}:string>")
    return (spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(f"{root.rstrip('/')}/{pattern}"))


def relative_name(path: Column, folder: str) -> Column:
    """``{league}/{folder}/{file}`` taken from the end of a full path."""
    return F.regexp_extract(path, rf"([^/]+/{folder}/[^/]+)$", 1)


def _fetched_at() -> Column:
    # The session zone is UTC, so the local wall time of the modification time is UTC wall time.
    return F.col("_metadata.file_modification_time").cast("timestamp_ntz")


def read_scoreboard_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per scoreboard file: file_name, league_slug, request_date, fetched_at, corrupt_record, events.

    A broken file gives NULL events and its text in ``corrupt_record``; a document without events gives
    NULL events and no text."""
    d = _read_documents(spark, root, "*/games/scoreboard_*.json", f"events:{EVENTS_TYPE}")
    name = relative_name(F.col("_metadata.file_path"), "games")
    return d.select(
        name.alias("file_name"),
        F.regexp_extract(name, r"^([^/]+)/", 1).alias("league_slug"),
        F.to_date(F.regexp_extract(name, r"scoreboard_(\d{8})", 1), "yyyyMMdd").alias("request_date"),
        _fetched_at().alias("fetched_at"),
        F.col(CORRUPT).alias("corrupt_record"),
        F.when(F.col(CORRUPT).isNull(), F.col("events")).alias("events"),
    )


def read_news_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per article entry of every news snapshot: snapshot_file, position (from 0), article_id,
    type, headline, description, published, last_modified. Broken snapshots give no rows."""
    d = _read_documents(spark, root, "*/news/news_*.json", f"articles:{ARTICLES_TYPE}")
    x = d.where(F.col(CORRUPT).isNull()).select(
        relative_name(F.col("_metadata.file_path"), "news").alias("snapshot_file"),
        F.posexplode("articles").alias("position", "a"))
    return x.select("snapshot_file", F.col("position").cast("int").alias("position"),
                    F.col("a.id").alias("article_id"), F.col("a.type").alias("type"),
                    F.col("a.headline").alias("headline"), F.col("a.description").alias("description"),
                    F.col("a.published").alias("published"), F.col("a.lastModified").alias("last_modified"))


def read_team_directory_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per league directory file: file_name, sports. Broken files give no rows."""
    d = _read_documents(spark, root, "*/teams/all_teams.json", f"sports:{SPORTS_TYPE}")
    return d.where(F.col(CORRUPT).isNull()).select(
        relative_name(F.col("_metadata.file_path"), "teams").alias("file_name"), "sports")


def read_team_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per team file: file_name, fetched_at, team. Broken files give no rows."""
    d = _read_documents(spark, root, "*/teams/team_*.json", f"team:{TEAM_TYPE}")
    return d.where(F.col(CORRUPT).isNull() & F.col("team").isNotNull()).select(
        relative_name(F.col("_metadata.file_path"), "teams").alias("file_name"), _fetched_at().alias("fetched_at"),
        "team")


def read_csv_table(spark: SparkSession, path: str, schema: str | T.StructType, required: bool = True) -> DataFrame:
    """Read a CSV table with a header as text, then cast each declared column by name.

    Columns are matched by header name, not position; declared columns missing from the file are NULL.
    Array and struct columns are read from JSON text. When ``required`` is false and nothing is found at
    ``path``, an empty table of the declared schema is returned instead of an error."""
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    try:
        raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
        raw.schema  # resolves the path now, so a missing file is reported here
    except Exception as e:
        if required or "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], st)
    cols = []
    for f in st.fields:
        if f.name not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union all by column name (per-season tables into one); a column missing on one side is NULL and
    duplicates stay."""
    if not tables:
        raise ValueError("no tables to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
