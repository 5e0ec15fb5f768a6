"""Standings of each season, and what a schedule says about a game before it starts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.form import team_games, team_order
from courtside.operators.matchups import attach_sides
from courtside.sources.sinks import tag_seasons


def season_standings(results: DataFrame, seasons: DataFrame, conferences: DataFrame) -> DataFrame:
    """Record, games behind the leader and place of each team by season, league and conference.

    Only final games count, in the season that their request day lies in. Equal win shares share a place.
    """
    final = tag_seasons(results.where("status = 'Final'"), seasons)
    record = (team_games(final, carry=("season", "league_slug")).where("team_id is not null")
              .groupBy("season", F.col("league_slug").alias("league"), "team_id")
              .agg(F.count(F.lit(1)).alias("games"), F.sum("win").cast("bigint").alias("wins")))
    table = record.join(conferences.select("team_id", "conference"), "team_id", "left").select(
        "season", "league", F.coalesce("conference", F.lit("Unknown")).alias("conference"), "team_id", "games", "wins",
        (F.col("games") - F.col("wins")).alias("losses"), (F.col("wins") / F.col("games")).alias("win_pct"))
    # A conference has a few dozen teams, so these windows are small.
    group = Window.partitionBy("season", "league", "conference")
    lead = F.col("wins") - F.col("losses")
    return table.select("*", ((F.max(lead).over(group) - lead) / 2).alias("games_behind"),
                        F.rank().over(group.orderBy(F.desc("win_pct"))).alias("place"))


def power_ratings(results: DataFrame) -> DataFrame:
    """Each team's scoring margin corrected for the strength of its opponents, by season and league.

    ``results`` has a ``season``. A rating is the mean margin plus the mean rating of the opponents, and the ratings of
    all teams that games connect have the mean 0. Games are reduced to one row for each pair of teams first; a league
    has a few dozen teams, so its equations are solved in one task.
    """
    games = results.where("status = 'Final' and event_time is not null and home_score > 0 and away_score > 0 "
                          "and home_team_id <> away_team_id").withColumnRenamed("league_slug", "league")
    pairs = team_games(games, carry=("season", "league")).groupBy("season", "league", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("margin").cast("double").alias("margin"))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        teams, own = np.unique(group["team_id"], return_inverse=True)
        met = np.zeros((len(teams), len(teams)))
        met[own, np.searchsorted(teams, group["opponent_id"])] = group["games"]
        games, margin = met.sum(1), np.bincount(own, group["margin"], len(teams))
        # The least solution is the one with a mean of 0 in every part of the league that plays among itself.
        rating = np.linalg.lstsq(np.diag(games) - met, margin, rcond=1e-9)[0]
        return pd.DataFrame({"season": group["season"].iloc[0], "league": group["league"].iloc[0], "team_id": teams,
                             "games": games.astype(int), "avg_margin": margin / games, "schedule_rating": met @ rating / games,
                             "rating": rating})

    return pairs.groupBy("season", "league").applyInPandas(
        solve, "season string, league string, team_id string, games long, avg_margin double, schedule_rating double, rating double")


def schedule_context(results: DataFrame) -> DataFrame:
    """Earlier meetings of both teams, the strength of their earlier opponents, and back-to-back games.

    Every measure looks only at earlier games, in order of time and id. The strength of a schedule is the mean
    win share that the opponents had when they were met.
    """
    games = results.where("event_time is not null and home_team_id != away_team_id")
    pair = (Window.partitionBy("_low", "_high").orderBy("event_time", "game_id")
            .rowsBetween(Window.unboundedPreceding, -1))
    low_wins = F.coalesce(F.sum("_low_win").over(pair), F.lit(0))
    met = games.select(
        "*", F.least("home_team_id", "away_team_id").alias("_low"), F.greatest("home_team_id", "away_team_id").alias("_high"),
        F.when(F.col("home_team_id") < F.col("away_team_id"), F.col("home_win")).otherwise(1 - F.col("home_win"))
        .alias("_low_win")).select("*", F.count(F.lit(1)).over(pair).alias("h2h_games"), low_wins.alias("_low_wins"))
    met = met.withColumn("_game", F.struct(
        "event_time", "home_team_id", "away_team_id", "h2h_games",
        F.when(F.col("home_team_id") == F.col("_low"), F.col("_low_wins"))
        .otherwise(F.col("h2h_games") - F.col("_low_wins")).cast("bigint").alias("h2h_home_wins")))

    order = team_order()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.datediff(F.to_date("event_time"), F.to_date(F.lag("event_time").over(order)))
    teams = team_games(met, carry=("_game",)).select(
        "game_id", "is_home", F.when(F.col("is_home"), F.col("_game")).alias("_game"),
        F.coalesce(F.avg("win").over(earlier), F.lit(0.0)).alias("share"),
        F.coalesce(gap <= 1, F.lit(False)).alias("back_to_back"))
    sides = attach_sides(teams, ["share", "back_to_back"], carry=("_game",)).select(
        "game_id", "_game.*", "home_share", "away_share", "home_back_to_back", "away_back_to_back")

    kept = ["h2h_games", "h2h_home_wins", "home_back_to_back", "away_back_to_back"]
    side = lambda home: F.struct(
        F.lit(home).alias("is_home"), F.col("home_team_id" if home else "away_team_id").alias("team_id"),
        F.col("away_share" if home else "home_share").alias("opponent_share"),
        F.when(F.lit(home), F.struct(*kept)).alias("_kept"))
    strength = sides.select("game_id", "event_time", F.inline(F.array(side(True), side(False)))).withColumn(
        "schedule_strength", F.coalesce(F.avg("opponent_share").over(earlier), F.lit(0.0)))
    out = attach_sides(strength, ["schedule_strength"], carry=("_kept",))
    return out.select(
        "game_id", "_kept.h2h_games", "_kept.h2h_home_wins", "home_schedule_strength", "away_schedule_strength",
        (F.col("home_schedule_strength") - F.col("away_schedule_strength")).alias("strength_of_schedule_diff"),
        "_kept.home_back_to_back", "_kept.away_back_to_back")
