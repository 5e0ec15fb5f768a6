"""Ratings, injured players, streamed documents and forecasts against hand-worked values and plain recounts.

Names, texts and results in the small frames are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from courtside.operators import form, news, schedule
from courtside.plans import modeling, outputs
from courtside.streaming import documents


def test_ratings_solve_their_equations(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("g1", "a", "b", 110, 100), ("g2", "b", "c", 104, 100), ("g3", "c", "a", 100, 107), ("g4", "x", "y", 90, 100),
            ("g5", "a", "a", 90, 100), ("g6", "a", "b", 0, 100)]
    games = spark.createDataFrame([(*r, day, "Final", int(r[3] > r[4]), "l", "2023-24") for r in rows],
                                  "game_id string, home_team_id string, away_team_id string, home_score int, away_score int, "
                                  "event_time timestamp_ntz, status string, home_win int, league_slug string, season string")
    found = {r.team_id: r for r in schedule.power_ratings(games).collect()}
    # Margins: a +10 and +7, b -10 and +4, c -4 and -7; x and y play only each other.
    assert {t: round(r.rating, 6) for t, r in found.items()} == {"a": 5.666667, "b": -2.0, "c": -3.666667, "x": -5.0, "y": 5.0}
    assert all(r.rating == pytest.approx(r.avg_margin + r.schedule_rating) for r in found.values())


def test_injured_players_by_whole_words(spark):
    leaders = spark.createDataFrame([("l", "Ann Lee", "2"), ("l", "Ann Lee", "1"), ("l", "Ann Lee", "1"), ("l", "J.R. O'Ray", "3"),
                                     ("m", "Ann Lee", "9"), ("l", "", "3"), ("l", None, "3")], "league string, player string, team_id string")
    day = dt.date(2024, 1, 2)
    texts = [(1, "ANN  LEE injured", None), (2, "Ann Lee plays without fear", ""), (3, "Joann Lee out", ""), (4, "j.r. o'ray", "ruled out; Ann Lee hurt"),
             (5, "Ann Leeds out", ""), (6, None, None)]
    articles = spark.createDataFrame([("l", i, h, d, day) for i, h, d in texts],
                                     "league string, article_id long, headline string, description string, published_date date")
    found = sorted((r.article_id, r.player, r.team_id, r.severity) for r in news.player_injuries(articles, leaders).collect())
    assert found == [(1, "Ann Lee", "1", "unknown"), (4, "Ann Lee", "1", "high"), (4, "J.R. O'Ray", "3", "high")]


def test_streamed_documents_are_read_once(spark, tmp_path):
    event = {"id": "1", "name": "A at B", "date": "2025-01-01T20:00Z", "status": {"type": {"description": "Final"}}, "competitions": [
        {"competitors": [{"homeAway": "home", "score": "90", "team": {"id": "b"}}, {"homeAway": "away", "score": "x", "team": {"id": "a"}}]}]}
    tree, out = tmp_path / "tree" / "league" / "games", str(tmp_path / "out")
    tree.mkdir(parents=True)
    put = lambda name, text: (tree / name).write_text(text)
    put("scoreboard_20250101.json", json.dumps({"events": [event, event]}, indent=2))
    put("scoreboard_20250102.json", '{"events": [')
    put("scoreboard_20250103.json", '{"events": null}')
    put("last_run.json", json.dumps({"events": [event]}))
    run = lambda: [(r.file_name, r.position, r.name, r.home_score, r.away_score, r.away_team_id) for r in
                   documents.run(documents.read_folder(spark, str(tmp_path / "tree")), out).orderBy("file_name", "position").collect()]
    first = [(f"league/games/scoreboard_20250101.json", i, "A at B", 90, None, "a") for i in (0, 1)]
    assert run() == first == run()
    put("scoreboard_20250104.json", json.dumps({"events": [event]}))
    assert run() == [*first, ("league/games/scoreboard_20250104.json", 0, "A at B", 90, None, "a")]
    assert [r.file_name for r in documents.unreadable(spark, out).collect()] == ["league/games/scoreboard_20250102.json"]


def test_streamed_documents_equal_the_batch_reading(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = outputs.scoreboard_documents(spark, folder)
    texts = spark.read.parquet(f"{folder}/raw_scoreboards.parquet").collect()
    expected = 0
    for r in texts:
        if r.file_name.split("/")[-1].startswith("scoreboard_"):
            try:
                expected += len(json.loads(r.content).get("events") or [])
            except ValueError:
                pass
    assert rows.count() == expected > 0


def test_forecasts_are_no_worse_than_the_mean(spark, data_root, tmp_path):
    found = modeling.season_forecasts(spark, os.path.join(data_root, "sf0.01"), str(tmp_path / "f"))
    assert found.groupBy("game_id").count().where("count > 1").count() == 0
    errors = spark.read.parquet(str(tmp_path / "f" / "errors")).collect()
    assert len(errors) >= 3 and all(r[f"{c}_error"] <= 1.1 * r[f"{c}_error_of_mean"] for r in errors for c in modeling.FORECASTS)
