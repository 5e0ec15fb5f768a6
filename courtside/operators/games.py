"""Flat readings of scoreboard events: summaries, results, details, schedules, box scores, periods, leaders.

All readings share one projection of the first competition of an event and differ in validity rules and
defaults. None of them explodes more than the competitors of one event, and wide forms are built with
higher-order functions on the event's own arrays, so the only shuffle is the choice of current events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import DECIMAL_PATTERN, decimal_text, file_date, int_text, iso_utc, score_or_zero
from courtside.operators.events import competitors, current_events, explode_events, first_competition, latest_per_key

UNPLAYED = ("Scheduled", "Postponed", "Canceled")
BOX_STATS = ("rebounds", "assists", "fieldgoalpct", "freethrowpct", "threepointfieldgoalpct", "threepointpct")


def _is_home(x: Column) -> Column:
    return F.coalesce(x["homeAway"] == F.lit("home"), F.lit(False))


def _two_sided(cs: Column) -> Column:
    """Exactly two competitors, one of them 'home' (case-sensitive) and the other not."""
    return (F.size(cs) == 2) & (F.size(F.filter(cs, _is_home)) == 1)


def _home(cs: Column) -> Column:
    return F.get(F.filter(cs, _is_home), 0)


def _away(cs: Column) -> Column:
    return F.get(F.filter(cs, lambda x: ~_is_home(x)), 0)


def _brief(c: Column) -> Column:
    """What games tell of a competitor."""
    return F.struct(c["team"]["id"].alias("team_id"), c["team"]["displayName"].alias("team_name"),
                    c["team"]["abbreviation"].alias("team_abbrev"), c["score"].alias("score"), c["winner"].alias("winner"))


def _with_box(c: Column) -> Column:
    """The same with the competitor's box score."""
    stats = c["statistics"]
    three = first_stat(stats, "threepointpct")
    return F.struct(_brief(c).alias("team"), F.struct(
        first_stat(stats, "rebounds").alias("rebounds"), first_stat(stats, "assists").alias("assists"),
        first_stat(stats, "fieldgoalpct").alias("fg"), first_stat(stats, "freethrowpct").alias("ft"),
        F.when(three != 0, three).otherwise(first_stat(stats, "threepointfieldgoalpct")).alias("three")).alias("box"))


def first_stat(stats: Column, name: str) -> Column:
    """First statistic named ``name``; text that is not a plain number, or an absent value, counts as 0."""
    hit = F.get(F.filter(stats, lambda s: stat_name(s["name"]) == F.lit(name)), 0)
    return F.coalesce(decimal_text(hit["displayValue"]), F.lit(0.0))


def _sides(cs: Column, which: int, box: bool) -> dict[str, Column]:
    """The home competitor ``h`` and the other one ``a`` (the first, 0, or the last, -1, of several)."""
    found = {"h": _is_home, "a": lambda x: ~_is_home(x)}
    pick = (lambda c: F.get(c, 0)) if which == 0 else (lambda c: F.try_element_at(c, F.lit(-1)))
    return {k: pick(F.transform(F.filter(cs, test), _with_box if box else _brief)) for k, test in found.items()}


def _unpacked(games: DataFrame, box: bool) -> DataFrame:
    """``h`` and ``a`` as plain sides, with the box scores as ``home_box`` and ``away_box``."""
    if not box:
        return games
    return games.withColumns({"home_box": F.col("h.box"), "away_box": F.col("a.box"), "h": F.col("h.team"), "a": F.col("a.team")})


def stat_name(c: Column) -> Column:
    """Statistic name as used in feature names: lower case, spaces as underscores."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def game_summaries(files: DataFrame) -> DataFrame:
    """The collector's 13-column summary of every event of every fetch, all statuses, no defaults."""
    ev = explode_events(files)
    cs = competitors()
    comp = first_competition()
    ev = ev.where(F.coalesce(_two_sided(cs), F.lit(False))).select(
        "file_name", "fetched_at", "position", "request_date", "league_slug",
        F.col("event.id").alias("game_id"), F.col("event.date").alias("date"),
        F.col("event.status.type.description").alias("status"),
        _home(cs).alias("h"), _away(cs).alias("a"),
        comp["venue"]["fullName"].alias("venue"), comp["attendance"].alias("attendance"),
        F.col("event.season.year").alias("season"),
    )
    return ev.select(
        "file_name", "fetched_at", F.col("position").cast("int").alias("position"), "game_id", "date", "status",
        F.col("h.team.id").alias("home_team_id"), F.col("h.team.displayName").alias("home_team_name"),
        F.col("h.team.abbreviation").alias("home_team_abbrev"), int_text(F.col("h.score")).alias("home_score"),
        F.col("a.team.id").alias("away_team_id"), F.col("a.team.displayName").alias("away_team_name"),
        F.col("a.team.abbreviation").alias("away_team_abbrev"), int_text(F.col("a.score")).alias("away_score"),
        "venue", "attendance", F.col("season").cast("int").alias("season"),
        "request_date", "league_slug",
    )


def until(games: DataFrame, day: str | None) -> DataFrame:
    """Games played on or before ``day``; all of them, also those without a date, when it is None."""
    return games if day is None else games.where(F.to_date("event_time") <= F.lit(day).cast("date"))


def event_fields(files: DataFrame, carry: tuple[str, ...] = (), fields: tuple[str, ...] = ()) -> DataFrame:
    """Status, date, team ids and integer scores of every event of every fetch.

    Malformed events are kept; without exactly two sides, one of them home, their ids and scores are NULL.
    ``carry`` names columns of the fetch and ``fields`` those of the event to keep as they are.
    """
    cs = competitors()
    side = lambda who: F.when(_two_sided(cs), who(cs))
    return explode_events(files, carry).select(
        *carry, "file_name", "fetched_at", F.col("position").cast("int").alias("position"), F.col("event.id").alias("game_id"),
        *[F.col(f"event.{f}").alias(f) for f in fields], F.col("event.status.type.description").alias("status"), F.col("event.date").alias("date"),
        side(_home)["team"]["id"].alias("home_team_id"), side(_away)["team"]["id"].alias("away_team_id"),
        int_text(side(_home)["score"]).alias("home_score"), int_text(side(_away)["score"]).alias("away_score"))


SUMMARY_COLUMNS = (
    "file_name", "fetched_at", "position", "game_id", "date", "status", "home_team_id", "home_team_name",
    "home_team_abbrev", "home_score", "away_team_id", "away_team_name", "away_team_abbrev", "away_score",
    "venue", "attendance", "season",
)


def current_summaries(files: DataFrame) -> DataFrame:
    """Game summaries of current events only (latest fetch per game id)."""
    cs, comp, event = competitors(), first_competition(), F.col("event")
    ev = current_events(
        files, request_date=F.col("request_date"), league_slug=F.col("league_slug"), date=event["date"],
        status=event["status"]["type"]["description"], two_sided=F.coalesce(_two_sided(cs), F.lit(False)),
        **_sides(cs, 0, False), venue=comp["venue"]["fullName"], attendance=comp["attendance"],
        season=event["season"]["year"].cast("int")).where("two_sided")
    side = lambda name, s: [F.col(f"{s}.team_id").alias(f"{name}_team_id"), F.col(f"{s}.team_name").alias(f"{name}_team_name"),
                            F.col(f"{s}.team_abbrev").alias(f"{name}_team_abbrev"), int_text(F.col(f"{s}.score")).alias(f"{name}_score")]
    return ev.select("game_id", "file_name", "fetched_at", "position", "request_date", "league_slug", "date", "status",
                     *side("home", "h"), *side("away", "a"), "venue", "attendance", "season")


def game_results_full(files: DataFrame, box: bool = False) -> DataFrame:
    """Current finished games with the results reader's defaults, plus league and team abbreviations.

    Unplayed statuses (Scheduled, Postponed, Canceled) are dropped; a NULL status is 'Unknown' and kept.
    Empty or NULL score text is 0; other non-integer text drops the game. A tie is an away win. With ``box``, both
    box scores are kept as ``home_box`` and ``away_box``; ``files`` must then hold the statistics.
    """
    cs, comp, event = competitors(), first_competition(), F.col("event")
    g = current_events(
        files, league_slug=F.col("league_slug"), request_date=F.col("request_date"), event_time=iso_utc(event["date"]),
        status=F.coalesce(event["status"]["type"]["description"], F.lit("Unknown")),
        season_year=event["season"]["year"].cast("int"), two_sided=F.coalesce(_two_sided(cs), F.lit(False)),
        **_sides(cs, 0, box), venue=F.coalesce(comp["venue"]["fullName"], F.lit("")),
        attendance=F.coalesce(comp["attendance"], F.lit(0).cast("bigint")),
        conference_game=F.coalesce(comp["conferenceCompetition"], F.lit(False))).where("two_sided")
    g = _unpacked(g, box).where(~F.col("status").isin(*UNPLAYED)).select(
        "*",
        score_or_zero(F.col("h.score")).alias("home_score"),
        score_or_zero(F.col("a.score")).alias("away_score"),
    ).where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    home_win = F.when(F.col("home_score") > F.col("away_score"), 1).otherwise(0)
    return g.select(
        "game_id", "event_time", "status",
        F.col("h.team_id").alias("home_team_id"), F.col("a.team_id").alias("away_team_id"),
        "home_score", "away_score",
        F.when(home_win == 1, F.lit("home")).otherwise(F.lit("away")).alias("winner"),
        home_win.alias("home_win"), (1 - home_win).alias("away_win"),
        (F.col("home_score") - F.col("away_score")).alias("point_differential"),
        (F.col("home_score") + F.col("away_score")).alias("total_points"),
        "venue", "attendance",
        "league_slug", "request_date", "season_year", "conference_game",
        F.col("h.team_abbrev").alias("home_team_abbrev"), F.col("a.team_abbrev").alias("away_team_abbrev"),
        F.col("h.team_name").alias("home_team_name"), F.col("a.team_name").alias("away_team_name"),
        *(["home_box", "away_box"] if box else []),
    )


RESULT_COLUMNS = (
    "game_id", "event_time", "status", "home_team_id", "away_team_id", "home_score", "away_score", "winner",
    "home_win", "away_win", "point_differential", "total_points", "venue", "attendance",
)


def game_results(files: DataFrame) -> DataFrame:
    return game_results_full(files).select(*RESULT_COLUMNS)


def game_details(files: DataFrame, box: bool = False, moments: bool = False) -> DataFrame:
    """Detailed reading: last home and last non-home competitor, venue, flags and an absolute margin.

    ``moments`` keeps the league and the event time as well, and ``box`` both box scores as ``home_box`` and
    ``away_box``; ``files`` must then hold the statistics.
    """
    comp, event = first_competition(), F.col("event")
    place = comp["venue"]
    g = current_events(
        files, league_slug=F.col("league_slug"), competitions=F.size(event["competitions"]), name=event["name"],
        season_year=event["season"]["year"].cast("int"), season_type=F.coalesce(event["season"]["slug"], F.lit("regular")),
        status=event["status"]["type"]["description"], **_sides(comp["competitors"], -1, box),
        neutral_site=F.coalesce(comp["neutralSite"], F.lit(False)),
        conference_game=F.coalesce(comp["conferenceCompetition"], F.lit(False)),
        venue_id=place["id"], venue_name=place["fullName"], venue_city=place["address"]["city"],
        venue_state=place["address"]["state"], indoor=F.coalesce(place["indoor"], F.lit(True)),
        event_time=iso_utc(event["date"]))
    g = _unpacked(g.where("competitions >= 1"), box)

    def side_score(s: str) -> Column:
        return F.when(F.col(s).isNotNull(), score_or_zero(F.col(s + ".score")))

    def side_winner(s: str) -> Column:
        return F.when(F.col(s).isNotNull(), F.coalesce(F.col(s + ".winner"), F.lit(False)))

    g = g.select("*", side_score("h").alias("home_score"), side_score("a").alias("away_score"))
    return g.select(
        "game_id", "name", "season_year", "season_type", "status",
        F.col("h.team_id").alias("home_team_id"), F.col("a.team_id").alias("away_team_id"),
        "home_score", "away_score", side_winner("h").alias("home_winner"), side_winner("a").alias("away_winner"),
        "neutral_site", "conference_game", "venue_id", "venue_name", "venue_city", "venue_state", "indoor",
        F.abs(F.col("home_score") - F.col("away_score")).alias("point_differential"),
        (F.col("home_score") + F.col("away_score")).alias("total_points"),
        F.coalesce(F.col("status") == "Final", F.lit(False)).alias("game_completed"),
        *(["league_slug", "event_time"] if moments else []), *(["home_box", "away_box"] if box else []),
    )


def scheduled_games(files: DataFrame, day) -> DataFrame:
    """Games of one requested day with both teams, ready to score before tip-off.

    The day filter is on ``request_date`` (pushed to the scan) and on the date in the file name.
    """
    day_col = F.lit(day).cast("date")
    day_files = files.where((F.col("request_date") == day_col)
                            & (file_date(F.col("file_name"), "scoreboard_") == day_col))
    side = lambda name: F.get(F.transform(F.filter(competitors(), lambda x: x["homeAway"] == name), _brief), 0)
    event = F.col("event")
    g = current_events(day_files, date=event["date"], status=event["status"]["type"]["description"],
                       venue=first_competition()["venue"]["fullName"], h=side("home"), a=side("away"))
    g = g.select("game_id", "date", "status", "venue", *[F.col(f"{s}.{c}").alias(f"{name}_{c}") for name, s in
                                                         (("home", "h"), ("away", "a")) for c in ("team_id", "team_name", "team_abbrev")])
    required = ["game_id", "date", "status", "home_team_id", "home_team_name", "home_team_abbrev",
                "away_team_id", "away_team_name", "away_team_abbrev"]
    return g.dropna(subset=required)


def _competitor_rows(files: DataFrame, detail: str) -> DataFrame:
    """One row per competitor in the first competition of a current event, with one kind of ``detail``."""
    brief = lambda c: F.struct(c["homeAway"].alias("side"), c["team"]["id"].alias("team_id"), c[detail].alias(detail))
    cur = current_events(files, event_time=iso_utc(F.col("event.date")), league=F.col("league_slug"),
                         sides=F.transform(competitors(), brief))
    return cur.select("game_id", "event_time", "league", F.inline("sides"))


def box_stats(files: DataFrame) -> DataFrame:
    """Lenient long form: one row per statistic of each side, text values kept in ``raw``."""
    rows = _competitor_rows(files, "statistics").select("game_id", "side", "team_id",
                                                        F.posexplode("statistics").alias("ordinal", "s"))
    return rows.select(
        "game_id", "side", "team_id", F.col("ordinal").cast("int").alias("ordinal"),
        stat_name(F.col("s.name")).alias("stat"),
        decimal_text(F.col("s.displayValue")).alias("value"),
        F.coalesce(F.col("s.displayValue"), F.lit("0")).alias("raw"),
    )


def _last_stat(stats: Column, name: str) -> Column:
    """Value of the last statistic named ``name`` (after normalisation); NULL text counts as 0."""
    hit = F.try_element_at(F.filter(stats, lambda s: stat_name(s["name"]) == F.lit(name)), F.lit(-1))
    return F.when(hit.isNull(), F.lit(0.0)).otherwise(F.coalesce(decimal_text(hit["displayValue"]), F.lit(0.0)))


def _all_numeric(stats: Column) -> Column:
    ok = F.forall(stats, lambda s: s["displayValue"].isNull() | s["displayValue"].rlike(DECIMAL_PATTERN))
    return F.coalesce(ok, F.lit(True))


def box_stats_strict(files: DataFrame) -> DataFrame:
    """Strict wide form: any non-numeric statistic drops the whole game."""
    cs = competitors()
    of = lambda name: F.filter(cs, lambda x: x["homeAway"] == name)
    valid = (F.size(cs) == 2) & (F.size(of("home")) == 1) & (F.size(of("away")) == 1)
    stats = lambda name: F.get(F.transform(of(name), lambda c: c["statistics"]), 0)
    cur = current_events(files, valid=F.coalesce(valid, F.lit(False)), hs=stats("home"), as_=stats("away"))
    g = cur.where("valid").where(_all_numeric(F.col("hs")) & _all_numeric(F.col("as_")))
    cols = []
    for name in BOX_STATS:
        cols.append(_last_stat(F.col("hs"), name).alias("home_" + name))
        cols.append(_last_stat(F.col("as_"), name).alias("away_" + name))
    return g.select("game_id", *cols)


def period_scores(files: DataFrame) -> DataFrame:
    """Score of each side in each period; a period without number takes its 1-based place."""
    rows = _competitor_rows(files, "linescores").select("game_id", "side", "team_id",
                                                        F.posexplode("linescores").alias("position", "l"))
    return rows.select(
        "game_id", "side", "team_id", F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("l.period"), F.col("position") + 1).cast("int").alias("period"),
        F.coalesce(F.col("l.value"), F.lit(0.0)).alias("value"),
    )


def game_leaders(files: DataFrame) -> DataFrame:
    """First listed leader of each non-empty category of each side; a repeated category keeps the first."""
    rows = _competitor_rows(files, "leaders")
    # Non-empty categories in list order, then drop a category already seen earlier in the list.
    nonempty = F.filter(F.col("leaders"), lambda l: F.coalesce(F.size(l["leaders"]) > 0, F.lit(False)))
    rows = rows.select("game_id", "event_time", "league", "side", "team_id", nonempty.alias("cats"))
    rows = rows.select(
        "game_id", "event_time", "league", "side", "team_id",
        F.transform("cats", lambda l: F.lower(l["name"])).alias("names"),
        F.posexplode("cats").alias("i", "cat"),
    ).where(F.coalesce(F.array_position("names", F.lower(F.col("cat.name"))) == F.col("i") + 1,
                       F.col("cat.name").isNull()))
    first = F.get(F.col("cat.leaders"), 0)
    return rows.select(
        "game_id", "event_time", "league", "side", "team_id", F.lower(F.col("cat.name")).alias("category"),
        first["value"].alias("value"), first["athlete"]["displayName"].alias("player"),
        first["athlete"]["position"]["abbreviation"].alias("position"),
    )


__all__ = [
    "game_summaries", "current_summaries", "game_results", "game_results_full", "game_details",
    "scheduled_games", "box_stats", "box_stats_strict", "period_scores", "game_leaders", "latest_per_key",
]


# The four readings of "played" used across the jobs.
PLAYED_RULES = ("status", "final", "positive_scores", "scores_present")


def played(rule: str = "status") -> Column:
    """Whether a game counts as played under ``rule`` (never NULL).

    ``status``: the status is not an unplayed one (a NULL status counts as played); ``final``: status
    Final with both scores; ``positive_scores``: both scores above 0; ``scores_present``: both scores
    non-NULL. Reads status, home_score and away_score."""
    both = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    if rule == "status":
        keep = F.coalesce(~F.col("status").isin(*UNPLAYED), F.lit(True))
    elif rule == "final":
        keep = (F.col("status") == "Final") & both
    elif rule == "positive_scores":
        keep = (F.col("home_score") > 0) & (F.col("away_score") > 0)
    elif rule == "scores_present":
        keep = both
    else:
        raise ValueError(f"unknown rule {rule!r}; expected one of {PLAYED_RULES}")
    return F.coalesce(keep, F.lit(False))


def completed_games(games: DataFrame, rule: str = "status") -> DataFrame:
    """Games that count as played under ``rule`` (see ``played``)."""
    return games.where(played(rule))


def played_rules(files: DataFrame) -> DataFrame:
    """Each current game with its status, integer scores and one flag per reading of "played"."""
    cur = current_summaries(files)
    return cur.select("game_id", "status", "home_score", "away_score",
                      *[played(r).alias(f"played_{r}") for r in PLAYED_RULES])


def games_in_order(games: DataFrame, ts: str = "event_time", first: int | None = None,
                   last: int | None = None) -> DataFrame:
    """Games in time order (ties by game id); with ``first`` or ``last`` only that many from the start or
    the end. The cut is a top-k: each task keeps its own k best rows before the final merge."""
    order = [F.col(ts).asc_nulls_first(), F.col("game_id").asc()]
    if first is not None:
        return games.orderBy(*order).limit(first)
    if last is not None:
        rev = [F.col(ts).desc_nulls_last(), F.col("game_id").desc()]
        return games.orderBy(*rev).limit(last).orderBy(*order)
    return games.orderBy(*order)


def distinct_teams(games: DataFrame) -> DataFrame:
    """Distinct team ids over both sides (one row per id)."""
    sides = F.array(F.struct(F.col("home_team_id").alias("team_id")), F.struct(F.col("away_team_id").alias("team_id")))
    return games.select(F.inline(sides)).where(F.col("team_id").isNotNull()).distinct()


def team_names(summaries: DataFrame) -> DataFrame:
    """Distinct ids, abbreviations and names of all teams on either side of ``summaries``."""
    side = lambda who: F.struct(*(F.col(f"{who}_{c}").alias(c) for c in ("team_id", "team_abbrev", "team_name")))
    return (summaries.select(F.inline(F.array(side("home"), side("away"))))
            .where(F.coalesce("team_id", "team_abbrev", "team_name").isNotNull()).distinct())
