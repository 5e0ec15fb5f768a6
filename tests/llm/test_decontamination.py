"""Benchmark leaks against brute-force tiling, with phrases that everything shares. Texts are made up."""

import random

import pytest

from courtside.llm import decontamination


def tiled(test, text, least):
    """Words of ``test`` under tiles, by trying every common run."""
    test, text, words = list(test), list(text), 0
    while True:
        best = max(((n, -i, -j) for i in range(len(test)) for j in range(len(text))
                    if (n := next((k for k in range(min(len(test) - i, len(text) - j)) if test[i + k] != text[j + k]),
                                  min(len(test) - i, len(text) - j))) >= least), default=None)
        if not best:
            return words
        n, i, j = best[0], -best[1], -best[2]
        test[i:i + n], text[j:j + n] = [object() for _ in range(n)], [object() for _ in range(n)]
        words += n


def test_leaks_equal_brute_force(spark):
    rng = random.Random(9)
    phrase, common = "as we all know by now".split(), [f"w{i}" for i in range(300)]
    tests = [phrase + rng.sample(common, rng.choice([6, 12, 30])) for _ in range(12)] + [["two", "words"], ["lone"], phrase[:5]]
    docs = []
    for i in range(60):
        parts = [test[a:a + rng.randrange(3, 20)] for test in rng.sample(tests, 3) for a in (0, rng.randrange(len(test)))]
        rng.shuffle(parts)
        docs.append(phrase + [w for p in parts for w in [*p, f"x{rng.randrange(999)}"]])
    docs += [["just", "two", "words", "here"], ["Lone"]]
    expected = set()
    for i, doc in enumerate(docs):
        for j, test in enumerate(tests):
            if len(test) >= 5:
                covered = tiled(test, doc, 5)
            else:
                covered = len(test) * any([w.lower() for w in doc[k:k + len(test)]] == test for k in range(len(doc)))
            if covered >= (0.5 if len(test) >= 5 else 1) * len(test):
                expected.add((i, j, covered))
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)] + [(None, None), (999, "")], f"{key} long, text string")
    found = decontamination.leaked_tests(frame(docs, "doc_id"), frame(tests, "item_id")).collect()
    assert {(r.doc_id, r.item_id, r.n_covered) for r in found} == expected
    assert len(found) == len(expected) and {j for _, j, _ in expected} >= {12, 13, 14}


def test_a_phrase_in_all_texts_pairs_nothing(spark):
    phrase = "this very phrase is in all"
    docs = spark.createDataFrame([(i, f"{phrase} {' '.join(f'd{i}x{k}' for k in range(20))}") for i in range(50)], "doc long, text string")
    tests = spark.createDataFrame([(i, f"{phrase} {' '.join(f't{i}x{k}' for k in range(30))}") for i in range(50)], "test long, text string")
    words = decontamination._test_words(tests, 5).selectExpr("*", "0L as version")
    stretches = decontamination._stretches(docs.selectExpr("doc", "0L as content", "text"),
                                           decontamination._seed_map(words.selectExpr("explode(seeds) as seed")), 5)
    assert stretches.count() >= 50
    assert decontamination._rare_seeds(words, stretches, 5, 0.5).count() == 0


@pytest.mark.parametrize("empty", ["docs", "tests"])
def test_empty_tables(spark, empty):
    row = [(1, "one two three four five six")]
    frame = lambda name: spark.createDataFrame([] if empty == name else row, f"{'doc_id' if name == 'docs' else 'item_id'} long, text string")
    assert decontamination.leaked_tests(frame("docs"), frame("tests")).collect() == []
