"""Jobs over played games: team-game rows, pre-game form, streaks, outcomes and calendar context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.calendar import calendar_columns, clamp01, season_label, season_progress_fixed, season_start_year
from courtside.operators import form, schedule
from courtside.operators.games import game_results_full
from courtside.operators.teams import team_details_latest, team_profiles
from courtside.sources.tables import read_scoreboards, read_table


def results(spark: SparkSession, folder: str) -> DataFrame:
    return game_results_full(read_scoreboards(spark, folder))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return form.pregame_features(form.team_games(results(spark, folder)))


def team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per played game with score, points allowed, margin and win."""
    return form.team_games(results(spark, folder))


def pregame_record(spark: SparkSession, folder: str) -> DataFrame:
    """Games played, wins and win share of each team before each of its games."""
    return _features(spark, folder).select("game_id", "team_id", "games_played", "wins_before", "win_pct")


def pregame_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points scored, allowed and margin of each team over its earlier games."""
    return _features(spark, folder).select("game_id", "team_id", "avg_score", "avg_allowed", "avg_margin")


def pregame_venue_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Win share in earlier home games and in earlier away games."""
    return _features(spark, folder).select("game_id", "team_id", "home_record", "away_record")


def recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Wins and games over the previous ten and five games, and mean score over the previous five."""
    return _features(spark, folder).select("game_id", "team_id", "recent_wins", "recent_games", "recent_5_wins",
                                           "recent_5_games", "recent_5_avg_score")


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Whole 24-hour periods since the team's previous game (0 for its first)."""
    return _features(spark, folder).select("game_id", "team_id", "days_rest")


def win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Current and longest winning streak of every team."""
    return form.season_summaries(team_games(spark, folder)).select("team_id", "current_streak", "longest_streak")


def closing_form(spark: SparkSession, folder: str) -> DataFrame:
    """Wins in each team's final five games."""
    return form.season_summaries(team_games(spark, folder)).select("team_id", "last_5_wins")


def game_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Home win, spread, total and their buckets for each played game."""
    return form.game_outcomes(results(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar features of every played game by its UTC date."""
    r = results(spark, folder)
    cols = calendar_columns(F.col("event_time"))
    return r.select("game_id", *[c.alias(n) for n, c in cols.items()],
                    season_progress_fixed(F.col("event_time")).alias("season_progress"))


def with_season_context(games: DataFrame, seasons: DataFrame, ts: str = "event_time") -> DataFrame:
    """Add ``season``, ``days_into_season`` and ``season_progress`` from a season calendar.

    The calendar is a handful of rows per season; it is joined by season name after a size check.
    """
    cal = seasons.select(F.col("season").alias("_season"), "start_date", "end_date")
    g = games.withColumn("season", season_label(season_start_year(F.col(ts))))
    g = g.join(cal, g["season"] == cal["_season"], "left")
    days = F.datediff(F.to_date(F.col(ts)), F.col("start_date"))
    span = F.datediff(F.col("end_date"), F.col("start_date"))
    listed = F.col("_season").isNotNull()
    return g.select(
        *games.columns, "season",
        F.when(listed, F.greatest(F.lit(0), days)).otherwise(F.lit(0)).cast("int").alias("days_into_season"),
        F.when(listed, F.coalesce(clamp01(F.greatest(F.lit(0), days) / span), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("season_progress"),
    )


def season_context(spark: SparkSession, folder: str) -> DataFrame:
    """Season name, days into season and progress of every played game."""
    r = results(spark, folder).select("game_id", "event_time")
    seasons = read_table(spark, folder, "season_calendar")
    return with_season_context(r, seasons).select("game_id", "season", "days_into_season", "season_progress")


def power_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's rating in every season: its scoring margin, corrected for the strength of its opponents."""
    r = results(spark, folder)
    return schedule.power_ratings(r.withColumn("season", season_label(season_start_year(F.col("event_time")))))


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Standings of every season by league and conference."""
    profiles = team_profiles(team_details_latest(read_table(spark, folder, "team_documents")))
    table = schedule.season_standings(results(spark, folder), read_table(spark, folder, "season_calendar"), profiles)
    return table.select("season", "league", "conference", "team_id", "games", "wins", "losses", "win_pct",
                        "games_behind", "place")


def schedule_context(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier meetings, strength of schedule and back-to-back games before each game."""
    return schedule.schedule_context(results(spark, folder))
