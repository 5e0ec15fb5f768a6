"""Operators with one right answer against brute force and round trips. Texts and identifiers are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm import decontamination, jobs, licenses, pieces, private_data, quality_rules, simhash
from courtside.llm.components import components


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(jobs.piece_model())


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" \n\t▁aethings.é1"), st.characters(exclude_categories=["Cs"]))))
def test_pieces_equal_the_library(vocabulary, text):
    ids = np.frombuffer(vocabulary.encode(text), np.int32).tolist()
    assert ids == vocabulary.library.encode(text, add_eos=True)
    assert vocabulary.decode(ids) == vocabulary.library.decode(ids)
    vocabulary.check()


def test_long_stretches_merge_like_short_ones(vocabulary):
    text = "".join(random.Random(4).choice("thingaeo") for _ in range(60))
    assert vocabulary.merge_long(text) == vocabulary.merge(text)
    assert vocabulary.encode(text * 50) == np.array(vocabulary.library.encode(text * 50, add_eos=True), np.int32).tobytes()


def test_encode_frame(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (2, "Hi there", 1), (2, "Hi there", 1)],
                                 "doc_id long, text string, ids int")
    out = pieces.encode(docs, jobs.piece_model()).collect()
    assert [r.decoded for r in out] == ["", "", "Hi there", "Hi there"] and out[0].ids == [2]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [2, 3])
def test_meeting_fingerprints_connect_every_near_pair(spark, distance):
    rng = random.Random(distance)
    marks = {0, (1 << 64) - 1}
    for _ in range(60):
        own = rng.getrandbits(64)
        for _ in range(6):
            marks.add(own)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                own ^= 1 << bit
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    frame = spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")
    roots = {r.node: r.root for r in components(simhash.links(frame, distance)).collect()}
    expected = {m: m for m in marks}
    for _ in marks:
        before = dict(expected)
        for a in marks:
            expected[a] = min((expected[b] for b in marks if (a ^ b).bit_count() <= distance), key=signed)
        if before == expected:
            break
    assert {m: roots.get(signed(m), signed(m)) for m in marks} == {m: signed(r) for m, r in expected.items()}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(5, text), (3, text.upper()), (3, text), (9, None), (8, " "), (None, "other words here now")],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 8), (8, 8), (None, None)}
    assert sorted((r.doc_id or 0) for r in simhash.one_of_each(docs).collect()) == [0, 3, 8]


def test_reordered_passages_are_found(spark):
    words = [f"w{i}" for i in range(40)]
    tests = spark.createDataFrame([(1, " ".join(words)), (2, "too short"), (3, None)], "item_id long, text string")
    docs = [(1, "x " + " ".join(words[20:] + ["and"] + words[:20])), (2, " ".join(words[:15])), (3, None), (4, "a b c d e f"),
            (5, " ".join(words[::-1]))]
    found = decontamination.leaked_tests(spark.createDataFrame(docs * 2, "doc_id long, text string"), tests).collect()
    assert [(r.doc_id, r.item_id, r.n_covered, r.n_tiles) for r in found] == [(1, 1, 40, 2)]


def test_license_rules():
    labels = lambda text: {s[0] for s in licenses.detect(text)}
    assert labels("Licensed under the GNU Lesser General\nPublic License, v3") == {"lgpl-3"}
    assert labels("released UNDER the MIT-License. CC BY-NC") == {"mit", "cc-by-nc"}
    assert labels(None) == labels("") == labels("a permit") == set()


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "a b\r\na b\n\na b"] + [" ".join(rng.choice("abc") for _ in range(n)) for n in range(1, 60)]
    rows = quality_rules.measures(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
    assert [r.n_dup_lines for r in rows[:4]] == [0, 0, 0, 1]


def test_texts_without_common_words_fail_in_every_language(spark):
    rng = random.Random(8)
    rare = [" ".join("".join(rng.choices("bcdfglmnoprstu", k=5)) for _ in range(150)) + "." for _ in range(4)]
    usual = {k: " ".join(rng.choices([*v, "xxxxxx"], [*v.values(), 1 - sum(v.values())], k=1)[0].replace(
        "xxxxxx", "".join(rng.choices("bcdfglmnoprstu", k=6))) for _ in range(600)) + "." for k, v in
        quality_rules.COMMON_WORDS.items()}
    rows = [(k, text, text == usual[k]) for k, other in zip(usual, rare, strict=True) for text in (other, usual[k])]
    checked = quality_rules.check_quality(spark.createDataFrame(rows, "lang string, text string, expected boolean"))
    assert [r.kept for r in checked.collect()] == [r[2] for r in rows]


def test_context_reveals_unseen_identifiers_and_masking(spark):
    texts = [f"please dial +1 555 010 {i:04d} today" for i in range(20)]
    texts += ["please dial 5550109999 today", "part 5550108888 of it", None, "mail a.b@x.org_c@y.org, 1.2.3.256 or 1.2.3.4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in private_data.personal_data(docs).collect()}
    assert found[20] == [(12, "phone", 22)] and found[21] == [] and found[22] == []
    assert found[23] == [(5, "email", 14), (14, "email", 22), (37, "ip", 44)]
    masked = {r.doc_id: r.text for r in private_data.personal_data(docs, mask=True).collect()}
    assert masked[20] == "please dial [phone] today" and masked[22] is None


def test_context_reveals_numbers_written_in_groups(spark):
    """All numbers are made up."""
    numbers = ["555 123 4567", "030 123 45 67", "(555) 123-4568", "555-123-4569", "1 555 123 4560", "5550109999"]
    texts = [f"please dial {number} 3 times" for number in numbers]
    texts += ["part 555 123 4999 of it", "dial 12 34 now", "dial 2024 items"]
    texts += [f"please dial +1 555 010 {i:04d} today" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in private_data.personal_data(docs).collect()}
    assert [found[i] for i in range(9)] == [[(12, "phone", 12 + len(number))] for number in numbers] + [[]] * 3
    masked = {r.doc_id: r.text for r in private_data.personal_data(docs, mask=True).collect()}
    assert {masked[i] for i in range(6)} == {"please dial [phone] 3 times"}
