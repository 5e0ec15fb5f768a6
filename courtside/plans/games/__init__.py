"""Jobs over scoreboard fetches: event lists, quarantine and the flat game readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import events as ev
from courtside.operators import games as g
from courtside.operators.teams import directory_entries
from courtside.models.positions import global_positions
from courtside.sources.tables import read_scoreboards, read_table

DEFAULT_DAY = "2024-03-05"


def _files(spark: SparkSession, folder: str, *details: str) -> DataFrame:
    return read_scoreboards(spark, folder, *details)


def scoreboard_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event of every fetch with its source file; broken and empty documents give no rows."""
    return ev.scoreboard_events(_files(spark, folder))


def scoreboard_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and events that cannot yield a game, with the first reason that applies."""
    entries = directory_entries(read_table(spark, folder, "team_directory"))
    ids = entries.select("team.id").where("id is not null").distinct().withColumnRenamed("id", "team_id")
    return ev.quarantine(_files(spark, folder), ids)


def game_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-column game summary of every event of every fetch."""
    return g.game_summaries(_files(spark, folder)).select(*g.SUMMARY_COLUMNS)


def game_results(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per finished game with scores, winner flags, margin and total."""
    return g.game_results(_files(spark, folder))


def game_details(spark: SparkSession, folder: str) -> DataFrame:
    """Detailed current game rows with venue, flags and an absolute margin."""
    return g.game_details(_files(spark, folder))


def played_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every current game with a flag for each of the four readings of a played game."""
    return g.played_rules(_files(spark, folder))


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Every team that appears in a game, once for each id, abbreviation and name it appeared under."""
    return g.team_names(g.game_summaries(_files(spark, folder)))


def games_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Finished games of all leagues numbered from 1 by time and id; games without a time come last."""
    played = g.game_results(_files(spark, folder)).select(
        "game_id", "event_time", "home_team_id", "away_team_id", "home_score", "away_score",
        F.isnull("event_time").alias("undated"))
    return global_positions(played, ["undated", "event_time", "game_id"]).select(
        (F.col("pos") + 1).alias("game_number"), *played.columns[:-1])


def scheduled_games(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Games listed on one requested scoreboard day, with both teams."""
    return g.scheduled_games(_files(spark, folder), day)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Team box statistics of current events, one row per statistic, text values kept."""
    return g.box_stats(_files(spark, folder, "statistics"))


def box_stats_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Wide box statistics per game; a game with any non-numeric statistic is dropped."""
    return g.box_stats_strict(_files(spark, folder, "statistics"))


def period_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each side in each period of current events."""
    return g.period_scores(_files(spark, folder, "linescores"))


def game_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """First listed leader of each category for each side of current events."""
    return g.game_leaders(_files(spark, folder, "leaders")).drop("event_time", "league")


__all__ = [
    "scoreboard_events", "scoreboard_quarantine", "game_summaries", "game_results", "game_details",
    "scheduled_games", "box_stats", "box_stats_strict", "period_scores", "game_leaders"
]

# Default parameters filled into the reference SQL of parameterised jobs.
SQL_PARAMS = {"scheduled_games": {"day": DEFAULT_DAY}}
