"""Similarity of shingle sets against brute force. Texts are made up."""

import random
import re

import numpy as np
import pytest

from courtside.llm import shingle_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def similar(a, b, percent):
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def changed(rng, words, count):
    words = list(words)
    for _ in range(count):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("percent", [90, 60])
def test_similar_sets_have_a_part_in_common(percent):
    rng = np.random.default_rng(percent)
    for size in (1, 5, 9, 10, 11, 12, 17, 18, 30, 100, 1000):
        for _ in range(60):
            base = rng.integers(0, 2**63, size, dtype=np.uint64)
            lost = rng.integers(0, max(1, size * (100 - percent) // 100) + 1)
            new = rng.integers(0, 2**63, rng.integers(0, max(1, size // 9) + 1), dtype=np.uint64)
            sets = [np.sort(base), np.sort(np.concatenate([base[lost:], new]))]
            found, rows = shingle_join.parts(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent)
            if similar(*map(set, sets), percent) and set(sets[0]) != set(sets[1]):
                assert set(found[:rows[1]]) & set(found[rows[1]:])


def test_search_equals_brute_force():
    rng = np.random.default_rng(3)
    common = np.arange(30)
    sets = [np.unique(np.concatenate([common[rng.random(30) < 0.9], rng.integers(0, 200, rng.integers(0, 4))]))
            for _ in range(300)] + [np.arange(1000, 4000), np.arange(1100, 4100), np.zeros(0, int)]
    index = shingle_join.Index(np.concatenate(sets).astype(np.uint64), np.cumsum([0, *map(len, sets)]))
    for percent in (50, 90, 100):
        for query in sets:
            found = index.similar(query.astype(np.uint64), percent).tolist()
            assert found == [i for i, s in enumerate(sets) if similar(set(query), set(s), percent)]


@pytest.mark.parametrize("size", [1 << 20, 500])
def test_components_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(shingle_join, "INDEX", size)
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \n", "One two", "one  TWO", "one", "É a b", "é a b"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 120, 250, 400]))] + passage * rng.randrange(2)
        for _ in range(9):
            texts.append(" ".join(changed(rng, base, rng.randrange(3))))
            base = changed(rng, base, rng.randrange(2))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[30]), (30, texts[30]), (500, texts[9].upper())]
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    while True:
        new = [min(root[j] for j in range(len(rows)) if i == j or similar(sets[i], sets[j], 90)) for i in range(len(rows))]
        if new == root:
            break
        root = new
    key = lambda r: tuple((x is None, x or 0) for x in r)
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None)
             for r in set(root)}
    expected = [(i, len(s), least[r]) for (i, _), s, r in zip(rows, sets, root, strict=True)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    found = shingle_join.similar_documents(docs).collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert len({r[2] for r in expected}) < len(rows) - 40


def test_empty_table(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
