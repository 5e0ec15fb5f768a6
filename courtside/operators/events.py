"""Scoreboard documents to event rows, the current event of each game, and the quarantine of bad input.

A scoreboard fetch is one row of ``scoreboard_files`` holding the ``events`` list of one league-day. The
same day can be fetched several times, so every downstream game reading starts from the *current* event
of each game id: the one from the latest fetch (then the larger file name, then the later position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import DIGITS_PATTERN, iso_utc

FETCH_ORDER = ("fetched_at", "file_name", "position")


def explode_events(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``events``: fetch columns (and those named in ``carry``), ``position`` (0-based) and the ``event`` struct.

    NULL and empty lists give no rows. This is a narrow transformation: no shuffle.
    """
    return files.select(
        *carry, "file_name", "league_slug", "request_date", "fetched_at",
        F.posexplode("events").alias("position", "event"),
    )


def scoreboard_events(files: DataFrame) -> DataFrame:
    """Event list of every fetch, repeats included, with the event time parsed as UTC wall time."""
    ev = explode_events(files)
    return ev.select(
        "file_name", "fetched_at", "request_date", F.col("position").cast("int").alias("position"),
        F.col("event.id").alias("event_id"),
        F.col("event.status.type.description").alias("status"),
        iso_utc(F.col("event.date")).alias("event_time"),
    )


def latest_per_key(df: DataFrame, key: str, order=FETCH_ORDER) -> DataFrame:
    """Keep, for each non-NULL ``key``, the row that is greatest in ``order``.

    Implemented as one aggregation with ``max_by`` over a struct of the row: partial aggregation runs
    before the shuffle, so a key repeated across many fetches (or many partitions) is reduced map-side
    and never gathers all its rows in one task.
    """
    payload = [c for c in df.columns if c != key]
    agg = (df.where(F.col(key).isNotNull())
           .groupBy(key)
           .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_row")))
    return agg.select(key, *[F.col("_row." + c).alias(c) for c in payload])


def current_events(files: DataFrame, **columns: Column) -> DataFrame:
    """``game_id``, the given columns and the fetch order of the current event of every game.

    The columns are worked out on each fetched event, before the current one is chosen, so that only they are
    shuffled and not the event's documents.
    """
    rows = explode_events(files).select(F.col("event.id").alias("game_id"), *FETCH_ORDER,
                                        *[column.alias(name) for name, column in columns.items()])
    return latest_per_key(rows, "game_id")


def first_competition(event: str = "event") -> Column:
    return F.get(F.col(event + ".competitions"), 0)


def competitors(event: str = "event") -> Column:
    return first_competition(event).getField("competitors")


def _is_home(x: Column) -> Column:
    return F.coalesce(x["homeAway"] == F.lit("home"), F.lit(False))


def quarantine(files: DataFrame, directory_team_ids: DataFrame) -> DataFrame:
    """Every document or event that cannot yield a game, with the first reason that applies.

    Document level (position NULL): ``corrupt`` or ``no_events``. Event level, in order:
    ``no_competition``, ``competitor_count``, ``home_side``, ``unknown_team``, ``bad_score``.
    ``directory_team_ids`` has one column ``team_id``; it is joined twice by equality, so the check
    stays a hash lookup however many teams there are.
    """
    docs = files.where(F.col("events").isNull()).select(
        "file_name", "fetched_at", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("event_id"),
        F.when(F.col("corrupt_record").isNotNull(), F.lit("corrupt")).otherwise(F.lit("no_events")).alias("reason"),
    )
    ev = explode_events(files).select(
        "file_name", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("event.id").alias("event_id"),
        F.col("event.status.type.description").alias("status"),
        F.col("event.competitions").alias("comps"),
    )
    comp = F.get(F.col("comps"), 0)
    cs = comp["competitors"]
    ev = ev.select(
        "*",
        F.coalesce(F.size("comps"), F.lit(-1)).alias("n_comps"),
        F.coalesce(F.size(cs), F.lit(-1)).alias("n_competitors"),
        F.size(F.filter(cs, _is_home)).alias("n_home"),
        F.get(cs, 0)["team"]["id"].alias("id0"),
        F.get(cs, 1)["team"]["id"].alias("id1"),
        F.exists(cs, lambda x: ~F.coalesce(x["score"].rlike(DIGITS_PATTERN), F.lit(False))).alias("any_bad_score"),
    ).drop("comps")
    ids = directory_team_ids.select(F.col("team_id").alias("_tid")).distinct()
    ids0 = ids.select(F.col("_tid").alias("_k0"), F.lit(True).alias("_known0"))
    ids1 = ids.select(F.col("_tid").alias("_k1"), F.lit(True).alias("_known1"))
    ev = (ev.join(ids0, ev["id0"] == ids0["_k0"], "left")
            .join(ids1, ev["id1"] == ids1["_k1"], "left"))
    reason = (
        F.when(F.col("n_comps") <= 0, F.lit("no_competition"))
        .when(F.col("n_competitors") != 2, F.lit("competitor_count"))
        .when(F.col("n_home") != 1, F.lit("home_side"))
        .when(F.col("_known0").isNull() | F.col("_known1").isNull(), F.lit("unknown_team"))
        .when(F.coalesce(F.col("status") == "Final", F.lit(False)) & F.col("any_bad_score"), F.lit("bad_score"))
    )
    bad = ev.select("file_name", "fetched_at", "position", "event_id", reason.alias("reason")).where(
        F.col("reason").isNotNull())
    return docs.unionByName(bad)
