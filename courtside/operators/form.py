"""Each team's form before each game: records, scoring, venue splits, recent form, rest and streaks.

The unit is ``team_games``: two rows per played game, one per side, built from one scan with ``inline``
(no union, no self-join). Every pre-game measure is a window over the team's games ordered by
(event_time, game_id) whose frame ends at the previous game, so a game's own result never leaks into
its features. All frames share one partitioning and ordering, so Spark plans a single exchange and
sort for the whole set. Team histories are bounded by the length of a schedule (hundreds of games), so
one team's partition always fits a task, while the number of teams spreads the work over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEAM_KEYS = ("team_id",)


def team_games(results: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per game from ``game_results`` rows. A tie is a loss for home and a win for away."""
    def side(is_home: bool):
        me, other = ("home", "away") if is_home else ("away", "home")
        win = F.col("home_win") if is_home else 1 - F.col("home_win")
        extra = [F.col(c).alias(c) for c in carry]
        return F.struct(
            F.col("game_id").alias("game_id"), F.col(f"{me}_team_id").alias("team_id"),
            F.col(f"{other}_team_id").alias("opponent_id"), F.col("event_time").alias("event_time"),
            F.lit(is_home).alias("is_home"), F.col(f"{me}_score").alias("score"),
            F.col(f"{other}_score").alias("allowed"),
            (F.col(f"{me}_score") - F.col(f"{other}_score")).alias("margin"),
            win.cast("int").alias("win"), *extra,
        )
    return results.select(F.inline(F.array(side(True), side(False))))


def team_order(partition: tuple[str, ...] = TEAM_KEYS):
    return Window.partitionBy(*partition).orderBy("event_time", "game_id")


def pregame_features(tg: DataFrame, partition: tuple[str, ...] = TEAM_KEYS) -> DataFrame:
    """All pre-game window measures of each team-game row.

    Pass ``partition=("team_id", "season")`` (with a season column) to reset the measures each season.
    """
    rest = F.timestamp_diff("DAY", F.lag("event_time").over(team_order(partition)), F.col("event_time"))
    return tg.select("*", *_measures(team_order(partition), -1), F.coalesce(rest, F.lit(0)).cast("bigint").alias("days_rest"))


def states(tg: DataFrame) -> DataFrame:
    """The same measures as each team has them after a game, in ``state``, with the time of that game."""
    return tg.select("team_id", "event_time", "game_id",
                     F.struct(*_measures(team_order(), 0), F.col("event_time").alias("last_game")).alias("state"))


def _measures(w, end: int) -> list:
    """Measures over the games up to the current one (``end`` 0) or the one before it (-1)."""
    prior, last10, last5 = (w.rowsBetween(first, end) for first in (Window.unboundedPreceding, end - 9, end - 4))
    home_win = F.when(F.col("is_home"), F.col("win"))
    away_win = F.when(~F.col("is_home"), F.col("win"))
    return [
        F.count(F.lit(1)).over(prior).alias("games_played"),
        F.coalesce(F.sum("win").over(prior), F.lit(0)).cast("bigint").alias("wins_before"),
        F.coalesce(F.avg("win").over(prior), F.lit(0.0)).alias("win_pct"),
        F.coalesce(F.avg("score").over(prior), F.lit(0.0)).alias("avg_score"),
        F.coalesce(F.avg("allowed").over(prior), F.lit(0.0)).alias("avg_allowed"),
        F.coalesce(F.avg("margin").over(prior), F.lit(0.0)).alias("avg_margin"),
        F.coalesce(F.avg(home_win).over(prior), F.lit(0.0)).alias("home_record"),
        F.coalesce(F.avg(away_win).over(prior), F.lit(0.0)).alias("away_record"),
        F.coalesce(F.sum("win").over(last10), F.lit(0)).cast("bigint").alias("recent_wins"),
        F.count(F.lit(1)).over(last10).alias("recent_games"),
        F.coalesce(F.sum("win").over(last5), F.lit(0)).cast("bigint").alias("recent_5_wins"),
        F.count(F.lit(1)).over(last5).alias("recent_5_games"),
        F.coalesce(F.avg("score").over(last5), F.lit(0.0)).alias("recent_5_avg_score"),
    ]


def season_summaries(tg: DataFrame) -> DataFrame:
    """Per team over all its games: current and longest winning streak, and wins in its last five.

    One window pass numbers the games and finds the latest loss at or before each game; the streak at a
    game is the distance to that loss. The aggregation that follows is on the same key as the window's
    partitioning, so it needs no further exchange.
    """
    w = team_order()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("team_id")
    rn = F.row_number().over(w)
    x = tg.select(
        "team_id", "event_time", "game_id", "win", rn.alias("rn"),
        F.count(F.lit(1)).over(whole).alias("n"),
    ).select(
        "*", F.max(F.when(F.col("win") == 0, F.col("rn"))).over(upto).alias("last_loss"),
    ).select("*", (F.col("rn") - F.coalesce(F.col("last_loss"), F.lit(0))).alias("streak"))
    return x.groupBy("team_id").agg(
        F.max_by("streak", "rn").cast("bigint").alias("current_streak"),
        F.max("streak").cast("bigint").alias("longest_streak"),
        F.sum(F.when(F.col("rn") > F.col("n") - 5, F.col("win")).otherwise(0)).cast("bigint").alias("last_5_wins"),
    )


def game_outcomes(results: DataFrame) -> DataFrame:
    """Targets and right-closed outcome buckets of each game (0 falls in no bucket)."""
    spread = F.col("home_score") - F.col("away_score")
    total = F.col("home_score") + F.col("away_score")
    a = F.abs(spread)
    margin_bucket = (F.when(a <= 0, None).when(a <= 3, "close").when(a <= 7, "narrow")
                     .when(a <= 15, "comfortable").otherwise("blowout"))
    total_bucket = (F.when(total <= 0, None).when(total <= 200, "low").when(total <= 220, "under")
                    .when(total <= 240, "over").otherwise("high"))
    return results.select(
        "game_id", F.when(F.col("home_score") > F.col("away_score"), 1).otherwise(0).alias("home_win"),
        spread.alias("point_spread"), total.alias("total_points"),
        margin_bucket.alias("margin_bucket"), total_bucket.alias("total_bucket"),
    )
