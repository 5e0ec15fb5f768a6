"""Phrases inside texts are those that a plain search of each text finds. All texts are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa

from courtside.functions.phrases import phrases_within


def test_phrases_of_all_lengths_are_found_at_once():
    rnd = random.Random(3)
    made = lambda most, least=0: "".join(rnd.choice("ab é") for _ in range(rnd.randint(least, most)))
    for _ in range(60):
        texts, phrases = [made(40) for _ in range(rnd.randint(0, 30))], [made(rnd.choice((2, 5, 20)), 1) for _ in range(12)]
        phrases += [t[3:] for t in texts[:3] if t[3:]]
        numbers = [rnd.randint(0, 6) for _ in phrases]
        expected = sorted({(i, n) for i, t in enumerate(texts) for p, n in zip(phrases, numbers, strict=True) if p in t})
        # The array is a part of a longer one.
        given = pa.array(["abab", *texts, "é"], pa.string())[1:-1]
        text, number = phrases_within(given, phrases, numbers)
        assert list(zip(text.tolist(), number.tolist(), strict=True)) == expected
    assert [len(x) for x in phrases_within(pa.array(["a"]), [], [])] == [0, 0]
