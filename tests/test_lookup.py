"""The daily sentiment that each date finds. All rows are made up for the test."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from courtside.operators.matchups import sentiment_candidates


@pytest.mark.parametrize("least", [0, 2])
def test_each_date_finds_its_newest_sentiment_without_gathering_copies(spark, least):
    rnd, first = random.Random(8), date(2024, 1, 1)
    days = {(t, first + timedelta(d)): (rnd.choice((None, 0.0, 0.0, 0.5, -0.25)), float(rnd.randint(1, 9)))
            for t in "AB" for d in rnd.sample(range(60), 18)}
    daily = spark.createDataFrame([("x", t, d, *v) for (t, d), v in days.items()],
                                  "league string, team_abbr string, date date, sentiment_3day double, news_volume_3day double")
    expected = {}
    for t in "AB":
        for at in (first + timedelta(i) for i in range(80)):
            near = [days[t, at - timedelta(b)] for b in range(least, 8) if (t, at - timedelta(b)) in days]
            if near:
                expected[t, at] = next((v for v in near if v[0]), (0.0, near[-1][1]))
    found = sentiment_candidates(daily, min_lag_days=least)
    rows = found.collect()
    assert {(r.team_abbr, r.lookup_date): (r.sentiment, r.news_volume) for r in rows} == expected and len(rows) == len(expected)
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
