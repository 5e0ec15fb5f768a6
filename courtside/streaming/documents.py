"""Scoreboard documents turned into event rows as their files arrive, each file once.

Spark's checkpoint remembers which files a stream has read, and its file sink commits the rows of each batch as a whole.
So a later run reads only new files, and a run that was stopped goes on without losing or repeating any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.parse import iso_utc
from courtside.operators.games import event_fields
from courtside.sources import landed_files as lf

NAME = r"scoreboard_.*\.json"
EVENTS = ("file_name string, position int, fetched_at timestamp_ntz, event_id string, name string, status string, "
          "event_time timestamp_ntz, home_team_id string, away_team_id string, home_score int, away_score int")


def document_events(files: DataFrame) -> DataFrame:
    """Event rows of scoreboard files held as text; an unreadable file gives one row without a position."""
    parsed = lf.parse_documents(lf.named(files, NAME), "events", lf.EVENT_LIST)
    broken = F.when(~F.col("readable"), F.array(F.lit(None).cast(lf.EVENT_LIST[len("array<"):-1])))
    events = event_fields(parsed.select(
        "file_name", F.col("modified_at").cast("timestamp_ntz").alias("fetched_at"), F.coalesce(broken, "items").alias("events"),
        F.lit(None).alias("league_slug"), "readable", F.lit(None).alias("request_date")), carry=("readable",), fields=("name",))
    return events.select(
        "file_name", F.when(F.col("readable"), F.col("position")).alias("position"), "fetched_at",
        F.col("game_id").alias("event_id"), "name", "status", iso_utc("date").alias("event_time"), "home_team_id",
        "away_team_id", "home_score", "away_score")


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """A stream of the scoreboard files below ``root``."""
    return lf.as_files(lf.text_reader(spark.readStream, "scoreboard_*.json").load(root), root)


def run(files: DataFrame, out: str) -> DataFrame:
    """Append the events of all files that ``files`` has not brought before to the table ``out``/events; return it whole."""
    query = (document_events(files).writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start(f"{out}/events"))
    query.awaitTermination()
    return events(files.sparkSession, out).where("position is not null")


def events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(EVENTS).parquet(f"{out}/events")


def unreadable(spark: SparkSession, out: str) -> DataFrame:
    """The files read so far that hold no complete document."""
    return events(spark, out).where("position is null").select("file_name", "fetched_at")
