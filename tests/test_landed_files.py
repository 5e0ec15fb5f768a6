"""Files held as text must parse as plain Python readers do."""

from __future__ import annotations

import csv
import io
import json
import os
import re
from collections import Counter

import pytest

from courtside.plans import matchups, outputs
from courtside.sources import landed_files as lf
from courtside.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _files(spark, *texts, name="a/games_2020_21.csv"):
    rows = [(f"{i}{name}", None, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, content string")


def _whole(text):
    return int(text.split(".")[0]) if text and re.fullmatch(r"[+-]?\d+(\.0+)?", text) else None


def _season_rows(files):
    out = []
    for file in files:
        for row in csv.DictReader(io.StringIO(file.content, newline="")):
            out.append(tuple(_whole(row.get(c)) if c in lf.SEASON_NUMBERS else row.get(c) or None
                             for c in lf.SEASON_COLUMNS))
    return Counter(out)


def test_season_files_are_united_by_column_name(spark, folder):
    files = read_table(spark, folder, "season_game_files").collect()
    kept = [f for f in files if re.fullmatch(r"games_\d{4}_\d\d\.csv", f.file_name.split("/")[-1])]
    got = outputs.union_seasons(spark, folder)
    assert tuple(got.columns) == lf.SEASON_COLUMNS
    assert Counter(tuple(r) for r in got.collect()) == _season_rows(kept)


def test_csv_text_with_quotes_breaks_and_gaps(spark):
    # Made-up lines: line breaks and doubled marks in quotes, empty and missing fields, a blank line, no last break.
    files = _files(spark, 'venue,game_id,home_score\r\n"Hall ""A"",\nNorth",1,12.0\r\n\r\n,2,12.5\r\nB 5" C,"3"',
                   "game_id,venue\n", "", None)
    rows = lf.season_games(files).select("game_id", "venue", "home_score", "status").collect()
    assert [tuple(r) for r in rows] == [("1", 'Hall "A",\nNorth', 12, None), ("2", None, None, None),
                                        ("3", 'B 5" C', None, None)]


def test_documents_must_be_one_complete_object(spark):
    # Made-up documents; only the first two can be read.
    whole = '{"x": 1, "articles": [{"headline": "a\\nb", "id": 7}, {"id": null, "headline": ""}]}'
    files = _files(spark, whole, '{"articles": null}', whole[:-1], whole[:40], whole + " {}", "[]", "", None)
    docs = lf.parse_documents(files, "articles", lf.ARTICLE_LIST)
    assert [r.readable for r in docs.orderBy("file_name").collect()] == [True, True] + [False] * 6
    rows = lf.news_articles(docs).select("position", "article_id", "headline").collect()
    assert [tuple(r) for r in rows] == [(0, 7, "a\nb"), (1, None, "")]


def test_news_tree_reads_like_json(spark, folder, tmp_path):
    want = Counter()
    broken = set()
    for file in read_table(spark, folder, "raw_news").collect():
        path = tmp_path / "tree" / file.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content.encode())
        if not file.file_name.split("/")[-1].startswith("news_"):
            continue
        try:
            articles = json.loads(file.content).get("articles") or []
        except json.JSONDecodeError:
            broken.add(file.file_name)
            continue
        for i, a in enumerate(articles):
            want[(file.file_name, i, a.get("id"), *(a.get(k) for k in (
                "type", "headline", "description", "published", "lastModified")))] += 1
    got = outputs.news_documents(spark, str(tmp_path / "tree"), str(tmp_path / "out"))
    assert Counter(tuple(r) for r in got.collect()) == want
    assert {r.file_name for r in spark.read.parquet(str(tmp_path / "out/unreadable")).collect()} == broken


def _newest_by_hand(spark, folder):
    best = {}

    def offer(game, rank, row):
        if game is not None and (game not in best or rank > best[game][0]):
            best[game] = (rank, row)

    def event(e, when, name, place, source):
        sides = ((e.get("competitions") or [{}])[0] or {}).get("competitors") or []
        home = [s for s in sides if s.get("homeAway") == "home"]
        away = [s for s in sides if s.get("homeAway") != "home"]
        ids = scores = (None, None)
        if len(home) == len(away) == 1:
            both = (home[0], away[0])
            ids = tuple((s.get("team") or {}).get("id") for s in both)
            scores = tuple(int(s["score"]) if re.fullmatch(r"[+-]?\d+", s.get("score") or "") else None for s in both)
        status = ((e.get("status") or {}).get("type") or {}).get("description")
        offer(e.get("id"), (1, when, name, place, source), (status, *ids, *scores, source))

    for f in read_table(spark, folder, "scoreboard_files").collect():
        for i, e in enumerate(f.events or []):
            event(e.asDict(True), f.fetched_at.isoformat(), f.file_name, i, "landed")
    for f in read_table(spark, folder, "raw_scoreboards").collect():
        if f.file_name.split("/")[-1].startswith("scoreboard_"):
            try:
                events = json.loads(f.content).get("events") or []
            except json.JSONDecodeError:
                continue
            for i, e in enumerate(events):
                event(e, f.modified_at.isoformat(), f.file_name, i, "document")
    for f in read_table(spark, folder, "season_game_files").collect():
        if re.fullmatch(r"games_\d{4}_\d\d\.csv", f.file_name.split("/")[-1]):
            for i, r in enumerate(csv.DictReader(io.StringIO(f.content, newline=""))):
                offer(r["game_id"] or None, (0, r["date"] or "", f.file_name, i, ""), (
                    r["status"] or None, r["home_team_id"] or None, r["away_team_id"] or None,
                    _whole(r["home_score"]), _whole(r["away_score"]), "season_file"))
    return {game: row for game, (_, row) in best.items()}


def test_games_table_keeps_the_newest_version(spark, folder):
    got = outputs.games_master(spark, folder).collect()
    assert {r.game_id: tuple(r)[2:] for r in got} == _newest_by_hand(spark, folder)
    assert len({r.game_id for r in got}) == len(got)


def test_selected_features_are_the_written_ones_without_gaps(spark, folder):
    got = matchups.select_features(spark, folder)
    assert got.columns == ["game_id", *matchups.ML_FEATURES, "home_win"]
    full = {r.game_id: r for r in matchups.ml_dataset(spark, folder).collect()}
    rows = got.collect()
    assert len(rows) == len(full)
    for r in rows:
        assert list(r)[1:-1] == pytest.approx([full[r.game_id][c] or 0 for c in matchups.ML_FEATURES])
        assert r.home_win == full[r.game_id].home_win
