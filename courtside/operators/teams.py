"""Team dimension: directory entries, keywords, latest team documents, profiles and next games.

Team tables are dimensions: one row per team, a few thousand rows per thousand leagues. They are joined
to fact tables (games, articles) by equality and shipped to tasks only behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import prefix_before
from courtside.operators.events import latest_per_key

# Conference names by parent group id, and division names by group id, as the team documents use them.
# The division ids follow the source data's own map, which is known to disagree with some team documents.
CONFERENCES = {"5": "Eastern", "6": "Western"}
DIVISIONS = {"9": "Southeast", "10": "Atlantic", "11": "Central", "12": "Northwest", "13": "Pacific",
             "14": "Southwest"}


def directory_entries(directory: DataFrame) -> DataFrame:
    """One row per sports/leagues/teams element: the file's league folder, the league slug and the team."""
    return (directory
            .select(prefix_before(F.col("file_name"), "/teams/").alias("league"), F.explode("sports").alias("s"))
            .select("league", F.explode("s.leagues").alias("l"))
            .select("league", F.col("l.slug").alias("league_slug"), F.explode("l.teams").alias("t"))
            .select("league", "league_slug", F.col("t.team").alias("team")))


def directory_rows(directory: DataFrame) -> DataFrame:
    """Entries with a team id and an abbreviation; an entry listed twice gives two rows."""
    e = directory_entries(directory).where(F.col("team.id").isNotNull() & F.col("team.abbreviation").isNotNull())
    return e.select(
        "league", "league_slug", F.col("team.id").alias("team_id"), F.col("team.abbreviation").alias("abbreviation"),
        F.col("team.displayName").alias("display_name"), F.col("team.location").alias("location"),
        F.col("team.name").alias("name"),
    )


def directory_teams(directory: DataFrame) -> DataFrame:
    """One row per (league folder, team id); a team listed twice counts once (smallest entry kept)."""
    rows = directory_rows(directory)
    picked = rows.groupBy("league", "team_id").agg(
        F.min(F.struct("abbreviation", "display_name", "location", "name")).alias("t"))
    return picked.select("league", "team_id", "t.abbreviation", "t.display_name", "t.location", "t.name")


def _nonempty_lower(cols: list[Column]) -> Column:
    arr = F.array(*[F.lower(c) for c in cols])
    return F.filter(arr, lambda k: k.isNotNull() & (k != F.lit("")))


def team_keywords(teams: DataFrame) -> DataFrame:
    """Lower-cased abbreviation, display name, location and nickname of each team, sorted and distinct."""
    kw = _nonempty_lower([F.col("abbreviation"), F.col("display_name"), F.col("location"), F.col("name")])
    return teams.select("league", "team_id", "abbreviation",
                        F.array_sort(F.array_distinct(kw)).alias("keywords"),
                        "display_name")


def minimal_keywords(keywords: Column) -> Column:
    """The keywords that contain no other keyword of the list.

    For "is any keyword a substring of the text" the dropped ones never decide: a keyword holding
    another one (``boston celtics`` holds ``boston``, which holds ``bos``) can only be found where the
    shorter one is found too. Matching checks fewer keywords with the same answer."""
    return F.filter(keywords, lambda k: ~F.exists(keywords, lambda o: (o != k) & F.contains(k, o)))


def league_keyword_sets(keywords: DataFrame) -> DataFrame:
    """One row per league: its teams ordered by abbreviation, each with the keywords and match names
    needed to decide whether any of them is a substring of a text (see ``minimal_keywords``).

    This is the small side of the article-to-team match: one row per league, so an article meets only
    the teams of its own league and the join is an equi-join on the league.
    """
    item = F.struct(
        F.col("abbreviation").alias("abbreviation"), F.col("team_id").alias("team_id"),
        minimal_keywords(F.col("keywords")).alias("keywords"),
        minimal_keywords(_nonempty_lower([F.col("display_name"), F.col("abbreviation")])).alias("names"),
    )
    return keywords.groupBy("league").agg(F.array_sort(F.collect_list(item)).alias("teams"))


def team_details_latest(documents: DataFrame) -> DataFrame:
    """Latest document per team id (latest fetch, then larger file name); id and abbreviation required."""
    d = documents.where(F.col("team.id").isNotNull() & F.col("team.abbreviation").isNotNull()).select(
        F.col("team.id").alias("team_id"), "fetched_at", "file_name", "team")
    return latest_per_key(d, "team_id", order=("fetched_at", "file_name"))


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    out = F.lit("Unknown")
    for k, v in reversed(list(mapping.items())):
        out = F.when(key == F.lit(k), F.lit(v)).otherwise(out)
    return out


def team_details(latest: DataFrame) -> DataFrame:
    return latest.select(
        "team_id", F.col("team.abbreviation").alias("abbreviation"),
        F.col("team.displayName").alias("display_name"), F.col("team.isActive").alias("is_active"),
        F.col("team.standingSummary").alias("standing_summary"), F.col("team.groups.id").alias("division_id"),
        F.col("team.groups.parent.id").alias("conference_id"), "fetched_at",
    )


def team_profiles(latest: DataFrame, conferences: dict[str, str] = CONFERENCES,
                  divisions: dict[str, str] = DIVISIONS) -> DataFrame:
    """Names, activity (default true), standing text, conference and division names ('Unknown' otherwise)."""
    return latest.select(
        "team_id", F.col("team.abbreviation").alias("abbreviation"),
        F.col("team.displayName").alias("display_name"),
        F.coalesce(F.col("team.isActive"), F.lit(True)).alias("is_active"),
        F.col("team.standingSummary").alias("standing_summary"),
        _lookup(conferences, F.col("team.groups.parent.id")).alias("conference"),
        _lookup(divisions, F.col("team.groups.id")).alias("division"),
    )


def next_games(latest: DataFrame) -> DataFrame:
    """From the first next event: date, type, whether the team is at home, and the first other team."""
    nxt = F.get(F.col("team.nextEvent"), 0)
    cs = F.get(nxt["competitions"], 0)["competitors"]
    own = F.get(F.filter(cs, lambda c: c["team"]["id"] == F.col("team_id")), 0)
    other = F.get(F.filter(cs, lambda c: c["team"]["id"] != F.col("team_id")), 0)
    return latest.select(
        "team_id", nxt["date"].alias("next_game_date"), nxt["seasonType"]["name"].alias("next_game_type"),
        F.coalesce(own["homeAway"] == F.lit("home"), F.lit(False)).alias("next_game_is_home"),
        other["team"]["id"].alias("next_opponent"),
    )
