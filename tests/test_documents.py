"""Raw document readers: documents written from the landed tables of odd rows (broken files, empty
event lists, documents without events) read back to exactly the same rows; CSV tables round-trip."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os
import tempfile
from collections import defaultdict

import pytest

from courtside.operators import games as g
from courtside.sources import documents as docs
from courtside.sources import sinks
from courtside.sources.tables import read_table
from tests import oracle


def _write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    if mtime is not None:
        ts = calendar.timegm(mtime.timetuple()) + mtime.microsecond / 1e6
        os.utime(path, (ts, ts))


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


@pytest.fixture(scope="module")
def odd_folder(data_root):
    return os.path.join(data_root, "odd")


def _ms(t):
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def test_scoreboard_documents_round_trip(spark, odd_folder):
    table = read_table(spark, odd_folder, "scoreboard_files")
    latest = {}
    for r in table.collect():
        if r["file_name"] not in latest or r["fetched_at"] > latest[r["file_name"]]["fetched_at"]:
            latest[r["file_name"]] = r
    root = tempfile.mkdtemp(prefix="docs-")
    for name, r in latest.items():
        if r["corrupt_record"] is not None:
            text = r["corrupt_record"]
        elif r["events"] is None:
            text = "{}"
        else:
            text = json.dumps({"events": _plain(r["events"])}, ensure_ascii=False)
        _write(os.path.join(root, name), text, r["fetched_at"])
    got = {r["file_name"]: r for r in docs.read_scoreboard_documents(spark, root).collect()}
    assert set(got) == set(latest)
    for name, want in latest.items():
        r = got[name]
        assert r["league_slug"] == want["league_slug"]
        assert r["request_date"] == want["request_date"]
        assert r["fetched_at"] == _ms(want["fetched_at"])
        assert (r["corrupt_record"] is None) == (want["corrupt_record"] is None)
        assert oracle._norm(r["events"]) == oracle._norm(want["events"]), name


def test_news_documents_round_trip(spark, odd_folder):
    table = read_table(spark, odd_folder, "news_articles")
    by_file = defaultdict(list)
    for r in table.collect():
        by_file[r["snapshot_file"]].append(r)
    root = tempfile.mkdtemp(prefix="news-docs-")
    want = {}
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["position"])
        arts = [{"id": r["article_id"], "type": r["type"], "headline": r["headline"],
                 "description": r["description"], "published": r["published"], "lastModified": r["last_modified"]}
                for r in rows]
        _write(os.path.join(root, name), json.dumps({"articles": arts}, ensure_ascii=False))
        for i, r in enumerate(rows):
            want[(name, i)] = (r["article_id"], r["type"], r["headline"], r["description"], r["published"],
                               r["last_modified"])
    # A broken snapshot gives no rows.
    _write(os.path.join(root, "circuit-broken/news/news_20230102.json"), '{"articles": [{"id": 1, "head')
    got = {(r["snapshot_file"], r["position"]): (r["article_id"], r["type"], r["headline"], r["description"],
                                                  r["published"], r["last_modified"])
           for r in docs.read_news_documents(spark, root).collect()}
    assert got == want


def test_team_documents_round_trip(spark, odd_folder):
    root = tempfile.mkdtemp(prefix="team-docs-")
    directory = read_table(spark, odd_folder, "team_directory").collect()
    for r in directory:
        _write(os.path.join(root, r["file_name"]), json.dumps({"sports": _plain(r["sports"])}))
    teams = {}
    for r in read_table(spark, odd_folder, "team_documents").collect():
        if r["file_name"] not in teams or r["fetched_at"] > teams[r["file_name"]]["fetched_at"]:
            teams[r["file_name"]] = r
    for name, r in teams.items():
        _write(os.path.join(root, name), json.dumps({"team": _plain(r["team"])}), r["fetched_at"])
    got_dir = {r["file_name"]: oracle._norm(r["sports"]) for r in docs.read_team_directory_documents(spark, root).collect()}
    assert got_dir == {r["file_name"]: oracle._norm(r["sports"]) for r in directory}
    got = {r["file_name"]: (r["fetched_at"], oracle._norm(r["team"]))
           for r in docs.read_team_documents(spark, root).collect()}
    assert got == {n: (_ms(r["fetched_at"]), oracle._norm(r["team"])) for n, r in teams.items()}


def test_csv_table_round_trip_and_optional_missing(spark):
    # Made-up rows for the test, with NULLs, an empty list and text that needs quoting.
    rows = [("g1", dt.date(2024, 1, 5), 101, 0.25, ["BOS", "NY"], "a, \"quoted\" text"),
            ("g2", None, None, None, [], None)]
    schema = "game_id string, day date, score int, share double, teams array<string>, note string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    sinks.write_table(df, path, "csv")
    back = docs.read_csv_table(spark, path, schema)
    assert sorted(oracle.rows_of_spark(back), key=oracle._key) == sorted(oracle.rows_of_spark(df), key=oracle._key)
    empty = docs.read_csv_table(spark, path + "-absent", schema, required=False)
    assert empty.count() == 0 and empty.schema == back.schema
    with pytest.raises(Exception):
        docs.read_csv_table(spark, path + "-absent", schema).collect()


def test_union_tables_by_name(spark):
    a = spark.createDataFrame([("g1", 1)], "game_id string, home_score int")
    b = spark.createDataFrame([(2, "g2", "x"), (2, "g2", "x")], "home_score int, game_id string, extra string")
    got = sorted(tuple(r) for r in docs.union_tables(a, b).collect())
    assert got == [("g1", 1, None), ("g2", 2, "x"), ("g2", 2, "x")]


def test_played_rules_and_order(spark):
    rows = [("a", "Final", 100, 90, dt.datetime(2024, 1, 2)), ("b", "Postponed", 0, 0, dt.datetime(2024, 1, 1)),
            ("c", None, 0, 80, dt.datetime(2024, 1, 3)), ("d", "Final", None, 70, dt.datetime(2024, 1, 3)),
            ("e", "In Progress", 50, 40, None)]
    df = spark.createDataFrame(rows, "game_id string, status string, home_score int, away_score int, "
                                     "event_time timestamp_ntz")

    def ids(rule):
        return sorted(r["game_id"] for r in g.completed_games(df, rule).collect())
    assert ids("status") == ["a", "c", "d", "e"]
    assert ids("final") == ["a"]
    assert ids("positive_scores") == ["a", "e"]
    assert ids("scores_present") == ["a", "b", "c", "e"]
    with pytest.raises(ValueError):
        g.completed_games(df, "other")
    assert [r["game_id"] for r in g.games_in_order(df).collect()] == ["e", "b", "a", "c", "d"]
    assert [r["game_id"] for r in g.games_in_order(df, first=2).collect()] == ["e", "b"]
    assert [r["game_id"] for r in g.games_in_order(df, last=2).collect()] == ["c", "d"]
    teams = spark.createDataFrame([("x", "y"), ("y", "z"), (None, "x")], "home_team_id string, away_team_id string")
    assert sorted(r["team_id"] for r in g.distinct_teams(teams).collect()) == ["x", "y", "z"]
