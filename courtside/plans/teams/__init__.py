"""Jobs describing teams: directory rows, documents, profiles, whole-history aggregates and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as g
from courtside.operators import teams as tm
from courtside.plans.news import DEFAULT_AS_OF, news_by_team
from courtside.sources.tables import read_scoreboards, read_table


def directory(spark: SparkSession, folder: str) -> DataFrame:
    return tm.directory_teams(read_table(spark, folder, "team_directory"))


def latest_documents(spark: SparkSession, folder: str) -> DataFrame:
    return tm.team_details_latest(read_table(spark, folder, "team_documents"))


def team_directory_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per team entry of the directories (repeats kept)."""
    rows = tm.directory_rows(read_table(spark, folder, "team_directory"))
    return rows.select(F.col("league_slug").alias("league"), "team_id", "abbreviation", "display_name",
                       "location", "name")


def team_details_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest team document of every team id."""
    return tm.team_details(latest_documents(spark, folder))


def team_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Names, activity, standing, conference and division of every team."""
    return tm.team_profiles(latest_documents(spark, folder))


def next_games(spark: SparkSession, folder: str) -> DataFrame:
    """Next scheduled game of every team from its latest document."""
    return tm.next_games(latest_documents(spark, folder))


def team_features(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profile, next game and news sentiment at a cut-off, one row per team."""
    return features(spark, folder, as_of).select(
        "team_id", "abbreviation", "conference", "division", "next_game_date", "next_opponent",
        "news_sentiment", "news_count", "recent_news_sentiment")


def features(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    latest = latest_documents(spark, folder)
    prof = tm.team_profiles(latest)
    nxt = tm.next_games(latest)
    news = news_by_team(spark, folder, as_of)
    j = prof.join(nxt, "team_id", "left").join(news, "team_id", "left")
    return j.select(
        *[c for c in j.columns if c not in ("news_sentiment", "news_count", "recent_news_sentiment")],
        F.coalesce("news_sentiment", F.lit(0.0)).alias("news_sentiment"),
        F.coalesce("news_count", F.lit(0)).cast("bigint").alias("news_count"),
        F.coalesce("recent_news_sentiment", F.lit(0.0)).alias("recent_news_sentiment"),
    )


def listed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every team id in the directories, also those whose entry lacks an abbreviation."""
    entries = tm.directory_entries(read_table(spark, folder, "team_directory"))
    return entries.select(F.col("team.id").alias("team_id")).where("team_id is not null").distinct()


SQL_PARAMS = {"team_features": {"as_of": DEFAULT_AS_OF}}
