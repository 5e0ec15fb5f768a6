"""Parse whole files held as text: one row per file with its path, modification time and content.

The rows come from a landed table or, by ``read_files``, from a folder tree. Parsing stays in Spark's own
functions, so a folder with a broken file costs no failed job: a file that cannot be read gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.parse import iso_utc

# The fields of a scoreboard event that a games table needs. All leaves are text, so none can be of a wrong type.
EVENT_LIST = ("array<struct<id:string,date:string,name:string,status:struct<type:struct<description:string>>,competitions:"
              "array<struct<competitors:array<struct<homeAway:string,score:string,team:struct<id:string>>>>>>>")
ARTICLE_LIST = ("array<struct<id:string,type:string,headline:string,description:string,published:string,"
                "lastModified:string>>")

SEASON_TEXTS = ("game_id", "date", "status", "home_team_id", "home_team_name", "home_team_abbrev", "away_team_id",
                "away_team_name", "away_team_abbrev", "venue", "season")
SEASON_NUMBERS = {"home_score": "int", "away_score": "int", "attendance": "bigint"}
SEASON_COLUMNS = ("game_id", "date", "status", "home_team_id", "home_team_name", "home_team_abbrev", "home_score",
                  "away_team_id", "away_team_name", "away_team_abbrev", "away_score", "venue", "attendance", "season")

# A field that starts with a quotation mark runs to the closing one; any other runs to the next comma.
QUOTED = r'"(?:[^"]++|"")*+"'
RECORD = rf"(?:{QUOTED}|)[^,\r\n]*+(?:,(?:{QUOTED}|)[^,\r\n]*+)*+"
FIELD = rf",((?:{QUOTED}|)[^,]*+)"


def text_reader(reader, name: str = "*"):
    """``reader`` set to take whole files of any folder depth whose name matches."""
    return reader.format("text").option("wholetext", True).option("recursiveFileLookup", True).option("pathGlobFilter", name)


def as_files(texts: DataFrame, root: str) -> DataFrame:
    """Whole files as ``file_name`` (path below ``root``), ``modified_at`` and ``content``."""
    # Paths come encoded as in a URL, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return texts.select(F.substring_index(path, base, -1).alias("file_name"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                        F.col("value").alias("content"))


def read_files(spark: SparkSession, root: str, name: str = "*") -> DataFrame:
    """Every file below ``root`` whose name matches."""
    return as_files(text_reader(spark.read, name).load(root), root)


def named(files: DataFrame, pattern: str) -> DataFrame:
    """Files whose last path part matches the whole of ``pattern``."""
    return files.where(F.substring_index("file_name", "/", -1).rlike(f"^(?:{pattern})$"))


def parse_documents(files: DataFrame, field: str, kind: str) -> DataFrame:
    """Add ``items``, the list ``field`` of each JSON document, and ``readable``.

    The document is read inside an outer object: text behind its end makes it unreadable, like a missing end.
    """
    parsed = F.from_json(F.concat(F.lit('{"document":'), F.col("content"), F.lit("}")),
                         f"document struct<{field}:{kind}>, broken string", {"columnNameOfCorruptRecord": "broken"})
    out = files.withColumn("_d", parsed)
    readable = F.coalesce(F.col("_d.broken").isNull() & F.col("_d.document").isNotNull(), F.lit(False))
    return out.select(*files.columns, readable.alias("readable"),
                      F.when(readable, F.col(f"_d.document.{field}")).alias("items"))


def news_articles(documents: DataFrame) -> DataFrame:
    """One row per article of parsed news snapshots, repeats included, with its file and place."""
    rows = documents.select(F.col("file_name").alias("snapshot_file"), F.posexplode("items").alias("position", "a"))
    return rows.select("snapshot_file", "position", F.col("a.id").try_cast("bigint").alias("article_id"), "a.type",
                       "a.headline", "a.description", "a.published", F.col("a.lastModified").alias("last_modified"))


def _whole(text: Column, kind: str) -> Column:
    """A whole number, also one written with zeros behind the point; NULL for other text."""
    return F.when(text.rlike(r"^[+-]?[0-9]+([.]0+)?$"), F.substring_index(text, ".", 1).try_cast(kind))


def _fields(record: Column) -> Column:
    """The fields of a CSV record, without quotation marks around them; empty ones are NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)
    bare = lambda x: F.when(x.rlike(r'(?s)^".*"$'),
                            F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
    return F.transform(raw, lambda x: F.nullif(bare(x), F.lit("")))


def season_games(files: DataFrame) -> DataFrame:
    """One row per data line of CSV files with a header, columns matched by name, with ``file_name`` and ``line``."""
    records = F.filter(F.regexp_extract_all(F.ltrim(F.col("content"), F.lit("﻿")), F.lit(RECORD), 0),
                       lambda r: r != "")
    lines = (files.select("file_name", records.alias("records"))
             .select("file_name", _fields(F.get("records", F.lit(0))).alias("names"),
                     F.posexplode("records").alias("line", "record"))
             .where("line > 0").select("file_name", "line", "names", _fields(F.col("record")).alias("values")))
    # Place 0 means that the file lacks the column; no field has the index -1.
    value = lambda name: F.get("values", (F.array_position("names", F.lit(name)) - 1).cast("int"))
    columns = {name: value(name) for name in SEASON_TEXTS} | {
        name: _whole(value(name), kind) for name, kind in SEASON_NUMBERS.items()}
    return lines.select("file_name", "line", *[columns[name].alias(name) for name in SEASON_COLUMNS])


def newest_games(events: DataFrame, season_rows: DataFrame) -> DataFrame:
    """One row per game id from its newest version.

    ``events`` are event fields with a ``source``; the latest fetch wins, and any event is newer than a season row.
    Of season rows the latest game time wins. Each version is reduced before the shuffle, so repeats stay cheap.
    """
    values = ["event_time", "status", "home_team_id", "away_team_id", "home_score", "away_score", "source"]
    rank = lambda newer, time, place: F.struct(F.lit(newer).alias("newer"), F.col(time).alias("time"), "file_name",
                                               F.col(place).alias("place"), "source").alias("rank")
    timed = lambda df: df.withColumn("event_time", iso_utc("date"))
    versions = timed(events).select("game_id", rank(1, "fetched_at", "position"), *values).unionByName(
        timed(season_rows.withColumn("source", F.lit("season_file"))).select(
            "game_id", rank(0, "event_time", "line"), *values))
    newest = versions.where("game_id is not null").groupBy("game_id").agg(F.max_by(F.struct(*values), "rank").alias("v"))
    return newest.select("game_id", "v.*")
