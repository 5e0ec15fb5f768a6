"""How much the news operators carry and test for each word of an article. All rows are made up for the tests."""

from __future__ import annotations

import re

from courtside.operators import news

ARTICLE = "snapshot_file string, position int, article_id long, league string, published_date date, headline string, description string"


def plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_only_lexicon_words_meet_the_modifiers(spark):
    lexicon = spark.createDataFrame([("great", "word", 2.0, 0.8, 0.7, None), ("not", "negator", None, None, None, -0.5)],
                                    "token string, kind string, valence double, polarity double, subjectivity double, intensity double")
    rows = [("a", 1, 1, "x", None, "Not a great day", None), ("a", 2, 2, "x", None, "great", ""), ("a", 3, 3, "x", None, None, None)]
    scores = news.lexicon_scores(spark.createDataFrame(rows, ARTICLE), lexicon)
    found = {r.position: (r.matched, round(r.polarity, 6), r.compound > 0, r.neutral) for r in scores.collect()}
    assert found[1][:3] == (1, 0.8, False) and 0.5 < found[1][3] < 1
    assert found[2] == (1, 0.8, True, 0.0) and found[3] == (0, 0.0, False, 0.0)
    kept = next(i for i, line in enumerate(plan(scores)) if "Filter" in line and "isnotnull(w_token" in line)
    joins = [i for i, line in enumerate(plan(scores)) if "Join LeftOuter" in line]
    assert len(joins) == 4 and sum(i < kept for i in joins) == 3


def test_words_of_injury_news_travel_without_their_article(spark):
    articles = spark.createDataFrame([("a", 1, 7, "x", None, "Ann Lee ruled out", "A long text")], ARTICLE)
    leaders = spark.createDataFrame([("x", "Ann Lee", "1"), ("x", "Ann Poe", "2")], "league string, player string, team_id string")
    found = news.player_injuries(articles, leaders)
    assert [(r.article_id, r.player, r.team_id) for r in found.collect()] == [(7, "Ann Lee", "1")]
    words = next(line for line in plan(found) if "Generate explode" in line)
    # The place of the text among the columns that end at the split into words.
    assert re.search(r"\), \[\d+\], false, \[first", words), words


def test_injury_keywords_are_looked_for_in_one_pass(spark):
    texts = [("Ruled OUT after surgery", None), (None, None), ("Probable", "hurt knee"), ("A sprain", "that is healing")]
    articles = spark.createDataFrame([("a", i, i, "x", None, *t) for i, t in enumerate(texts)], ARTICLE)
    found = news.injury_signals(articles)
    assert [(r.keywords, r.severity) for r in found.orderBy("position").collect()] == [
        (["out", "ruled out", "surgery"], "high"), ([], None), (["probable", "hurt"], "low"), (["sprain"], "unknown")]
    assert sum(line.count("lower(") for line in plan(found)) == 1
