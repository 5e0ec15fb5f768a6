"""Jobs that write tables: the season-partitioned games table, the news archive, and the two incremental
tables kept current by streaming (games by id, daily team sentiment).

Outputs go to a path given by the caller; without one, a new folder under the shared checkpoint folder
is used for the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as g
from courtside.plans import news as news_jobs
from courtside.session import work_folder
from courtside.sources import landed_files as lf
from courtside.sources import sinks
from courtside.sources.tables import read_scoreboards, read_table, stream_source
from courtside.streaming import daily_sentiment, documents, games_table

DEFAULT_START = "2023-01-02"
DEFAULT_END = "2023-12-25"


def games_by_season_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current games tagged with their season by request date, written partitioned by season; the rows
    returned are read back from the written table."""
    path = out or work_folder(spark, "games-by-season")
    cur = g.current_summaries(read_scoreboards(spark, folder))
    tagged = sinks.tag_seasons(cur.drop("season"), read_table(spark, folder, "season_calendar"))
    cols = ["game_id", "date", "status", "home_team_id", "away_team_id", "home_score", "away_score"]
    sinks.write_games_by_season(tagged.select(*cols, "season"), path)
    return sinks.read_games_by_season(spark, path).select("season", *cols)


def news_archive(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                 out: str | None = None) -> DataFrame:
    """Monday snapshots of a date range written as one JSON archive with a one-row manifest; the rows
    returned are read back from the archive."""
    path = out or work_folder(spark, "news-archive")
    sinks.consolidate_news(read_table(spark, folder, "news_articles"), start, end, path)
    return spark.read.schema(sinks.ARCHIVE_SCHEMA).json(f"{path}/articles").select(
        "snapshot_file", "position", "article_id", "headline", "description", "published")


def games_latest_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The games table kept current from the stream of scoreboard fetches (latest fetch per game id)."""
    root = out or work_folder(spark, "games-table")
    source, file = stream_source(spark, folder, "scoreboard_files")
    return games_table.run(spark, source, f"{root}/table", f"{root}/_checkpoint", glob=file,
                           schema=read_scoreboards(spark, folder).schema)


def daily_sentiment_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily team sentiment maintained from the stream of news rows."""
    root = out or work_folder(spark, "daily-sentiment")
    source, file = stream_source(spark, folder, "news_articles")
    table = daily_sentiment.run(
        spark, source, news_jobs.league_sets(spark, folder), news_jobs.lexicon(spark, folder), f"{root}/table",
        f"{root}/_checkpoint", glob=file, schema=read_table(spark, folder, "news_articles").schema)
    return table.select("league", "team_abbr", "date", "avg_sentiment", "news_count", "sentiment_std")


def _season_rows(spark: SparkSession, folder: str) -> DataFrame:
    return lf.season_games(lf.named(read_table(spark, folder, "season_game_files"), r"games_\d{4}_\d{2}\.csv"))


def union_seasons(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The season files of all leagues as one written table, columns matched by name and repeated lines kept."""
    path = sinks.write_table(_season_rows(spark, folder).select(*lf.SEASON_COLUMNS), out or work_folder(spark, "seasons"))
    return spark.read.parquet(path)


def games_master(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One written table of all games, each from its newest version: landed scoreboards, scoreboard documents that
    are not landed yet, or the files of old seasons."""
    files = lf.named(read_table(spark, folder, "raw_scoreboards"), documents.NAME)
    files = lf.parse_documents(files, "events", lf.EVENT_LIST).select(
        "file_name", F.col("modified_at").cast("timestamp_ntz").alias("fetched_at"), F.col("items").alias("events"),
        F.lit(None).alias("league_slug"), F.lit(None).alias("request_date"))
    landed = read_scoreboards(spark, folder)
    events = g.event_fields(landed).withColumn("source", F.lit("landed")).unionByName(
        g.event_fields(files).withColumn("source", F.lit("document")))
    path = sinks.write_table(lf.newest_games(events, _season_rows(spark, folder)), out or work_folder(spark, "games"))
    return spark.read.parquet(path)


def news_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Article rows of all news snapshots in the folder tree ``root``. The names of unreadable files are written
    to ``unreadable`` below ``out``."""
    files = lf.parse_documents(lf.read_files(spark, root, "news_*.json"), "articles", lf.ARTICLE_LIST)
    path = out or work_folder(spark, "news-documents")
    sinks.write_table(files.where("not readable").select("file_name", "modified_at"), f"{path}/unreadable")
    return lf.news_articles(files)


def scoreboard_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Events of the scoreboard documents that are not landed yet, read as a stream of files; see ``streaming.documents``
    for reading them from a folder tree."""
    source, file = stream_source(spark, folder, "raw_scoreboards")
    reader = spark.readStream.schema(read_table(spark, folder, "raw_scoreboards").schema)
    files = (reader.option("pathGlobFilter", file) if file else reader).parquet(source)
    return documents.run(files, out or work_folder(spark, "scoreboard-documents"))


SQL_PARAMS = {"news_archive": {"start": DEFAULT_START, "end": DEFAULT_END}}
