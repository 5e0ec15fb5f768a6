"""Tables stored as one file or as a folder, narrow scans, cut-off dates, and fetches with malformed events."""

import datetime as dt
import os

import pytest

from courtside.operators import news
from courtside.plans import form, games, matchups, outputs
from courtside.streaming import games_table

STATISTICS = ("statistics", "linescores", "leaders")


@pytest.fixture(scope="module")
def as_folders(spark, data_root, tmp_path_factory):
    """The smallest tables again, each stored as a folder of part files."""
    out = tmp_path_factory.mktemp("tables")
    for name in os.listdir(os.path.join(data_root, "sf0.001")):
        if name.split(".")[0] in ("scoreboard_files", "news_articles", "team_directory", "sentiment_lexicon"):
            spark.read.parquet(os.path.join(data_root, "sf0.001", name)).repartition(3).write.parquet(f"{out}/{name}")
    return str(out)


def test_streams_read_files_and_folders_alike(spark, data_root, as_folders):
    for job in (outputs.games_latest_upsert, outputs.daily_sentiment_stream):
        file, folder = (sorted(tuple(r)[:3] for r in job(spark, f).collect())
                        for f in (os.path.join(data_root, "sf0.001"), as_folders))
        assert file and file == folder


@pytest.mark.parametrize("job", [games.scoreboard_events, games.game_results, form.win_streaks, matchups.ml_dataset])
def test_scans_leave_out_unused_details(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "scoreboard_files" in line or "ReadSchema" in line]
    assert scans and not any(name in line for line in scans for name in STATISTICS)


def _fetch(hour, events):
    sides = lambda *scores: [{"competitors": [{"homeAway": side, "score": score, "team": {"id": team}}
                                              for side, score, team in scores]}]
    return ("a/games/scoreboard_20240101.json", dt.datetime(2024, 1, 1, hour), "a",
            [{"id": i, "date": "2024-01-01T20:00Z", "status": {"type": {"description": s}}, "competitions": sides(*c)}
             for i, s, c in events])


def test_latest_fetch_wins_even_when_malformed(spark):
    # Made-up fetches: game 1 loses its away side in the latest one, game 2 was never well formed.
    files = spark.createDataFrame(
        [_fetch(1, [("1", "Final", [("home", "90", "h"), ("away", "80", "v")])]),
         _fetch(2, [("1", "Postponed", [("home", "x", "h")]), ("2", "Final", [])])],
        "file_name string, fetched_at timestamp_ntz, league_slug string, events array<struct<id:string,date:string,"
        "status:struct<type:struct<description:string>>,competitions:array<struct<competitors:array<struct<"
        "homeAway:string,score:string,team:struct<id:string>>>>>>>").selectExpr("*", "date'2024-01-01' as request_date")
    found = {r.game_id: r for r in games_table.reduce_fetches(files).collect()}
    assert found["1"].status == "Postponed" and found["1"].fetch_count == 2
    assert found["1"].home_team_id is None and found["1"].home_score is None and found["1"].away_team_id is None
    assert found["2"].fetch_count == 1


def test_negation_reaches_over_degree_words(spark):
    lexicon = spark.createDataFrame([("great", "word", 3.0, 0.8, 0.7, None), ("not", "negator", None, None, None, -0.74),
                                     ("very", "degree", None, None, None, 1.3)],
                                    "token string, kind string, valence double, polarity double, subjectivity double, "
                                    "intensity double")
    texts = ["great", "very great", "not great", "not very great", "not so very great", "not that it is great"]
    articles = spark.createDataFrame([("f", i, i, t, None) for i, t in enumerate(texts)],
                                     "snapshot_file string, position int, article_id long, headline string, description string")
    signs = {r.position: r.compound > 0 for r in news.lexicon_scores(articles, lexicon).collect()}
    assert signs == {0: True, 1: True, 2: False, 3: False, 4: False, 5: True}
