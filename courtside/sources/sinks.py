"""Table writers: the season-partitioned games table, the news archive and its manifest, flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> str:
    """Overwrite a table; CSV gets a header and array columns as JSON text."""
    out = df
    if fmt == "csv":
        out = df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType,
                                                                                             T.StructType))
                          else F.col(f.name) for f in df.schema.fields])
        out.write.mode("overwrite").option("header", str(header).lower()).csv(path)
    else:
        out.write.mode("overwrite").format(fmt).save(path)
    return path


def tag_seasons(games: DataFrame, seasons: DataFrame, day_col: str = "request_date") -> DataFrame:
    """Keep games whose ``day_col`` lies in a season's inclusive range and add its name.

    The range join becomes an equi-join: each season is expanded to its days (a few hundred rows per
    season), which is joined on the day after a size check.
    """
    days = seasons.select("season", F.explode(F.sequence("start_date", "end_date")).alias("_day"))
    return games.join(days, games[day_col] == days["_day"]).drop("_day")


def write_games_by_season(games: DataFrame, path: str) -> str:
    """Write games partitioned by ``season``; only the seasons present in ``games`` are replaced and the
    table root holds all seasons."""
    (games.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("season").parquet(path))
    return path


def read_games_by_season(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


ARCHIVE_SCHEMA = ("snapshot_file string, position int, article_id bigint, headline string, description string, "
                  "published string, type string, last_modified string")


def consolidate_news(articles: DataFrame, start: str, end: str, path: str) -> DataFrame:
    """Write the Monday snapshots with a file date in [start, end] as one JSON archive under
    ``path/articles`` and a one-row manifest under ``path/manifest``; return the manifest."""
    from courtside.functions.parse import file_date
    d = file_date(F.col("snapshot_file"), "news_")
    kept = articles.where(d.isNotNull() & (F.weekday(d) == 0)
                          & d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    kept.write.mode("overwrite").json(f"{path}/articles")
    manifest = articles.sparkSession.read.schema(ARCHIVE_SCHEMA).json(f"{path}/articles").agg(
        F.count(F.lit(1)).alias("total_articles")).select(
        "total_articles", F.lit(f"{start} to {end}").alias("date_range"))
    manifest.coalesce(1).write.mode("overwrite").json(f"{path}/manifest")
    return manifest
