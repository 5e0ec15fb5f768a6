"""Keyword reduction for substring matching: over random keyword lists and texts, the reduced list finds
a match exactly when the full list does."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtside.operators.teams import minimal_keywords


def test_minimal_keywords_same_answer(spark):
    rnd = random.Random(5)
    alphabet = "ab c"
    rows = []
    for i in range(400):
        kws = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 4))) for _ in range(rnd.randint(0, 5))]
        if kws and rnd.random() < 0.3:
            kws.append(kws[0])  # a repeated keyword
        text = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))
        rows.append((i, kws, text))
    df = spark.createDataFrame(rows, "i int, kws array<string>, text string")
    got = df.select("i", "text", minimal_keywords(F.col("kws")).alias("m")).collect()
    full = {i: (kws, text) for i, kws, text in rows}
    for r in got:
        kws, text = full[r["i"]]
        assert set(r["m"]) <= set(kws)
        assert any(k in text for k in r["m"]) == any(k in text for k in kws), (kws, r["m"], text)
