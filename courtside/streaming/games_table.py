"""Keep a games table current as scoreboard fetches land: one row per game id, the latest fetch wins.

The merge is a commutative, associative reduction per game id (latest event by fetch order, earliest
and latest fetch time, number of events), so applying fetches in batches, in any order, or all at
once gives the same table. Each micro-batch reduces its own fetches first (a map-side partial
aggregate), then merges the small result with the previous version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.games import event_fields
from courtside.streaming import versioned

TABLE_COLUMNS = ["game_id", "status", "date", "home_team_id", "away_team_id", "home_score", "away_score",
                 "first_seen", "last_seen", "fetch_count"]
STATE_SCHEMA = ("game_id string, status string, date string, home_team_id string, away_team_id string, "
                "home_score int, away_score int, first_seen timestamp_ntz, last_seen timestamp_ntz, "
                "fetch_count bigint, fetched_at timestamp_ntz, file_name string, position int")


def reduce_fetches(files: DataFrame) -> DataFrame:
    """Per game id over the given fetches: the latest event's fields and the fetch counters.

    Malformed events count and can be the latest; their teams and scores are NULL.
    """
    s = event_fields(files).where(F.col("game_id").isNotNull())
    payload = F.struct("status", "date", "home_team_id", "away_team_id", "home_score", "away_score",
                       "fetched_at", "file_name", "position")
    order = F.struct("fetched_at", "file_name", "position")
    agg = s.groupBy("game_id").agg(F.max_by(payload, order).alias("r"), F.min("fetched_at").alias("first_seen"),
                                   F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("fetch_count"))
    return agg.select("game_id", "r.status", "r.date", "r.home_team_id", "r.away_team_id", "r.home_score",
                      "r.away_score", "first_seen", "last_seen", "fetch_count", "r.fetched_at", "r.file_name",
                      "r.position")


def merge(state: DataFrame | None, update: DataFrame) -> DataFrame:
    """Merge reduced fetches into the table state (both with the state columns)."""
    if state is None:
        return update
    both = state.unionByName(update)
    payload = F.struct("status", "date", "home_team_id", "away_team_id", "home_score", "away_score",
                       "fetched_at", "file_name", "position")
    order = F.struct("fetched_at", "file_name", "position")
    agg = both.groupBy("game_id").agg(F.max_by(payload, order).alias("r"), F.min("first_seen").alias("first_seen"),
                                      F.max("last_seen").alias("last_seen"),
                                      F.sum("fetch_count").cast("bigint").alias("fetch_count"))
    return agg.select("game_id", "r.status", "r.date", "r.home_team_id", "r.away_team_id", "r.home_score",
                      "r.away_score", "first_seen", "last_seen", "fetch_count", "r.fetched_at", "r.file_name",
                      "r.position")


def run(spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
        glob: str | None = None, schema=None) -> DataFrame:
    """Stream the Parquet fetches under ``source`` into the versioned games table until no input is left,
    and return the current table. Rerunning with the same checkpoint resumes where it stopped."""
    reader = spark.readStream.schema(schema or spark.read.parquet(source).schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    writer = versioned.Writer(spark, table_root)

    def apply(batch: DataFrame, batch_id: int):
        state = versioned.read_latest(spark, table_root, below=batch_id, schema=STATE_SCHEMA)
        writer.write(merge(state, reduce_fetches(batch)), batch_id)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current(spark, table_root)


def current(spark: SparkSession, table_root: str) -> DataFrame:
    latest = versioned.read_latest(spark, table_root, schema=STATE_SCHEMA)
    if latest is None:
        return spark.createDataFrame([], STATE_SCHEMA).select(*TABLE_COLUMNS)
    return latest.select(*TABLE_COLUMNS)
