"""Game-level feature assembly: as-of sentiment, side attachment and matchup comparisons.

* ``sentiment_asof`` is a backward as-of join rewritten as an equi-join: every daily row is copied to
  the (at most eight) game dates that find it as the newest one, with what earlier rows add, and games
  join on that exact key. No range or nested-loop join, and one ordered pass per team.
* ``attach_sides`` puts the two team rows of a game back on one row with one aggregation by game id
  instead of a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sentiment_candidates(daily: DataFrame, lookback: int = 7, min_lag_days: int = 0) -> DataFrame:
    """Per (league, team_abbr, lookup date): the newest row within ``lookback`` days with non-zero 3-day
    sentiment (its sentiment and volume), else sentiment 0 with the oldest candidate's volume.

    ``daily`` has one row per team and date. Each serves the dates up to the team's next row, so that no date comes twice
    and nothing has to be gathered for it."""
    w = Window.partitionBy("league", "team_abbr").orderBy("date")
    nonzero = F.when(F.col("sentiment_3day") != 0, F.struct("date", "sentiment_3day", "news_volume_3day"))
    d = daily.where(F.col("date").isNotNull()).select(
        "league", "team_abbr", "date", F.lead("date").over(w).alias("_next"),
        F.last(nonzero, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_nonzero"),
        F.collect_list(F.struct("date", "news_volume_3day")).over(w.rowsBetween(min_lag_days - lookback, 0)).alias("_near"))
    last = F.least(F.date_add("date", lookback), F.date_add("_next", min_lag_days - 1))
    d = d.select("league", "team_abbr", "_nonzero", "_near",
                 F.explode(F.sequence(F.date_add("date", min_lag_days), last)).alias("lookup_date"))
    first = F.date_sub("lookup_date", lookback)
    found = F.coalesce(F.col("_nonzero.date") >= first, F.lit(False))
    oldest = F.get(F.filter("_near", lambda row: row["date"] >= first), F.lit(0))
    return d.select(
        "league", "team_abbr", "lookup_date",
        F.when(found, F.col("_nonzero.sentiment_3day")).otherwise(F.lit(0.0)).alias("sentiment"),
        F.when(found, F.col("_nonzero.news_volume_3day")).otherwise(oldest["news_volume_3day"]).alias("news_volume"),
    )


def sentiment_asof(games: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``{side}_sentiment`` and ``{side}_news_volume`` to games (event_time, team abbreviations, and league_slug or
    a league for each side); 0 and 0 without any daily row in range.

    Both sides are looked up by one join: each game gives two narrow (game, side, league, team, day)
    rows, these join the candidates once, fold back to one row per game, and that row joins the games on
    game id (games coming from a per-game aggregation are already partitioned that way)."""
    day = F.to_date("event_time")
    league = lambda side: F.col(f"{side}_league" if f"{side}_league" in games.columns else "league_slug")
    keys = games.select("game_id", F.inline(F.array(*[
        F.struct(F.lit(side == "home").alias("_home"), league(side).alias("_l"),
                 F.col(f"{side}_team_abbrev").alias("_t"), day.alias("_d")) for side in ("home", "away")])))
    c = candidates.select(F.col("league").alias("_l"), F.col("team_abbr").alias("_t"), F.col("lookup_date").alias("_d"),
                          "sentiment", "news_volume")
    found = keys.join(c, ["_l", "_t", "_d"]).groupBy("game_id").agg(*[
        F.first(F.when(F.col("_home") == (side == "home"), F.col(col)), ignorenulls=True).alias(f"{side}_{col}")
        for side in ("home", "away") for col in ("sentiment", "news_volume")])
    out = games.join(found, "game_id", "left")
    return out.select(*games.columns, *[F.coalesce(F.col(f"{side}_{col}"), F.lit(0.0)).alias(f"{side}_{col}")
                                        for side in ("home", "away") for col in ("sentiment", "news_volume")])


def attach_sides(team_rows: DataFrame, columns: list[str], key: str = "game_id",
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per game with ``home_<c>`` and ``away_<c>`` for each team-row column, by one aggregation.
    ``carry`` names columns set on one of the two rows only (NULL on the other), kept as they are."""
    aggs = [F.first(c, ignorenulls=True).alias(c) for c in carry]
    for c in columns:
        aggs.append(F.first(F.when(F.col("is_home"), F.col(c)), ignorenulls=True).alias(f"home_{c}"))
        aggs.append(F.first(F.when(~F.col("is_home"), F.col(c)), ignorenulls=True).alias(f"away_{c}"))
    return team_rows.groupBy(key).agg(*aggs)


def prefixed(df: DataFrame, prefix: str, key: str = "team_id") -> DataFrame:
    return df.select(F.col(key).alias(f"{prefix}_{key}"),
                     *[F.col(c).alias(f"{prefix}_{c}") for c in df.columns if c != key])


def join_sides(matchups: DataFrame, per_team: DataFrame) -> DataFrame:
    """Left-join a per-team table twice, as ``home_*`` and ``away_*`` columns, by the two team ids."""
    out = matchups
    for side in ("home", "away"):
        p = prefixed(per_team, side)
        out = out.join(p, f"{side}_team_id", "left")
    return out


def differentials(m: DataFrame) -> DataFrame:
    """Matchup comparisons from joined home_/away_ card columns."""
    both = (F.coalesce(F.col("home_games_played"), F.lit(0)) > 0) & (F.coalesce(F.col("away_games_played"), F.lit(0)) > 0)
    hc = F.coalesce(F.col("home_conference"), F.lit("Unknown"))
    ac = F.coalesce(F.col("away_conference"), F.lit("Unknown"))
    return m.select(
        "*",
        F.when(both, F.col("home_win_percentage") - F.col("away_win_percentage")).alias("win_pct_differential"),
        F.when(both, F.col("home_avg_points_for") - F.col("away_avg_points_against")).alias("offensive_differential"),
        F.when(both, F.col("away_avg_points_for") - F.col("home_avg_points_against")).alias("defensive_differential"),
        F.when(both, (F.col("home_avg_points_for") + F.col("home_avg_points_against"))
               - (F.col("away_avg_points_for") + F.col("away_avg_points_against"))).alias("pace_differential"),
        (F.coalesce(F.col("home_last_5_wins"), F.lit(0)) - F.coalesce(F.col("away_last_5_wins"), F.lit(0)))
        .cast("bigint").alias("recent_form_differential"),
        (F.coalesce(F.col("home_current_streak"), F.lit(0)) - F.coalesce(F.col("away_current_streak"), F.lit(0)))
        .cast("bigint").alias("streak_differential"),
        F.concat(hc, F.lit("_vs_"), ac).alias("conference_matchup"),
        (hc != ac).alias("inter_conference"),
    )


def same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)
