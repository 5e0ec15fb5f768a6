"""Accuracy of trained models on held-out rows, and defined results for odd rows. All texts are made up."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from courtside.llm import arrays, extraction, labelled_pages, masked_lm, quality_model, toxicity

WORDS = "river stone garden letter window morning market bridge paper winter table story music road light".split()


def prose(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count))


def test_words_equal_a_plain_split_and_windows_stay_in_their_row():
    texts = ["Ab, ab c", "", None, "  é1-x ", "c", "a b c d", "A B C D"]
    data, offsets = arrays.utf8(pa.array(texts))
    hashes, starts, ends, rows = arrays.words(data, offsets)
    found = [bytes(data[a:b]).decode() for a, b in zip(starts, ends, strict=True)]
    assert found == "Ab ab c é1 x c a b c d A B C D".split()
    assert rows.tolist() == [0, 3, 3, 3, 5, 6, 10, 14]
    assert hashes[0] == hashes[1] != hashes[2] == hashes[5]
    pairs, first = arrays.windows(hashes, rows, 4)
    assert first.tolist() == [6, 10] and pairs[0] == pairs[1]


def test_extraction_finds_main_text_of_unseen_pages():
    field = extraction.train()
    pages = labelled_pages.pages(100, seed=77)
    right = sum(field.main_text(p.replace(" data-main", "")) ==
                "\n".join(b.text for b in extraction.blocks(p) if b.main) for p in pages)
    assert right >= 95
    page = ("<body><nav>Home</nav><article><h1>A&amp;B</h1><p>One \n two<br>three<p>Four <b>fi</b>ve"
            "<script>x('</p>')</script><div class='comments'><p>First!</p></div></article><footer>&copy; x")
    assert field.main_text(page) == "A&B\nOne two three\nFour five"
    assert field.main_text(None) == field.main_text("") == field.main_text("<p") .replace("<p", "") == ""


def test_extraction_keeps_other_columns_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, None, "t"), (1, "<article><p>Hello.</p></article>", "t")] * 2,
                                  "id long, html string, text string")
    out = extraction.main_text(pages, extraction.train())
    assert out.columns == ["id", "text"]
    assert sorted(r.text for r in out.collect()) == ["", "", "Hello.", "Hello."]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        words = prose(rng, rng.choice([5, 40, 300])).split()
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["idiot", "idiots", "Idiotic"])
        rows.append((" ".join(words), int(i % 3 == 0)))
    net = toxicity.train([t for t, _ in rows[:700]], np.array([y for _, y in rows[:700]]), steps=150)
    frame = spark.createDataFrame([(t, y, 5.0) for t, y in rows[700:]] + [(None, 0, 1.0), ("", 0, 1.0), ("--", 0, 1.0)],
                                  "text string, y int, score double")
    scored = toxicity.score(frame, net, drop=("text",)).collect()
    assert len(scored) == 203
    assert np.mean([(r.score >= 0.7) == bool(r.y) for r in scored]) > 0.95


def test_toxicity_without_both_labels_is_constant():
    for label in (0, 1):
        net = toxicity.train(["a b", "c"], np.array([label] * 2))
        data, offsets = arrays.utf8(pa.array(["x y", ""]))
        assert np.allclose(net.scores(data, offsets), label)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    junk = lambda n: " ".join([rng.choice(WORDS) + "###" for _ in range(n)])
    docs = [(i, junk(50) if i % 4 == 0 else prose(rng, 60)) for i in range(400)] + [(None, None), (900, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(5, None), (None, 1)],
                                   "doc_id long, quality int")
    out = {r.doc_id: r.score for r in quality_model.score_quality(frame, labels).collect()}
    assert len(out) == 402 and all(0 <= s <= 1 for s in out.values())
    assert np.mean([(out[i] >= 0.3) == (i % 4 != 0) for i in range(300, 400)]) > 0.95
    none = quality_model.score_quality(frame, labels.limit(0)).collect()
    assert {r.score for r in none} == {0.5}


def test_isotonic_pools_neighbours_out_of_order():
    assert quality_model.isotonic([0.0, 0.5, 0.1, 1.0], [1, 1, 3, 1]).tolist() == pytest.approx([0, 0.2, 0.2, 1])


def test_language_model_prefers_the_order_of_its_corpus(spark):
    usual = "the river runs to the sea and the road runs to the town"
    docs = spark.createDataFrame([(i, usual) for i in range(200)] + [(900, "sea the to runs river town the and road"),
                                                                     (901, None), (902, "...")], "doc_id long, text string")
    scores = {r.doc_id: r for r in masked_lm.score(docs, masked_lm.train(docs)).collect()}
    assert scores[0].n_words == 13 and scores[0].perplexity < scores[900].perplexity
    assert scores[901].n_words == scores[902].n_words == 0 and scores[901].perplexity is None


def test_language_model_knows_word_order_and_exact_counts_of_a_large_vocabulary(spark):
    """Made-up language: 9,000 equally frequent words in 12 kinds that follow one another, and rare words."""
    rng = random.Random(3)
    text = lambda: [f"w{12 * rng.randrange(750) + i % 12}" for i in range(270)]
    texts, fresh = [text() for _ in range(2000)], [text() for _ in range(20)]
    scrambled = [rng.sample(words, len(words)) for words in fresh]
    rare = [[f"once{i}"] for i in range(3000)] + [[f"twice{i // 2}"] for i in range(600)]
    frame = lambda rows: spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)],
                                               "doc_id long, text string")
    model = masked_lm.train(frame(texts + rare))
    scores = {r.doc_id: r for r in masked_lm.score(frame(fresh + scrambled + rare), model).collect()}
    assert all(2 * scores[i].perplexity < scores[i + 20].perplexity for i in range(20))
    logs = [scores[i].log_probability for i in range(40, 3640)]
    assert np.allclose(logs[:3000], logs[0], atol=1e-4)
    assert np.allclose(logs[3000:], logs[0] + np.log(2.5 / 1.5), atol=1e-4)


@pytest.mark.parametrize("page", [
    "<a " * 300_000, "<a '" * 250_000, "<a x " * 200_000 + "' >end", "<div>a" * 160_000, "<div>" * 90_000 + "</p>" * 90_000,
    '<a "x>y" ' * 110_000 + "' >end", "</p " * 250_000, "<script " * 125_000, "<!-- " * 200_000])
def test_broken_pages_of_a_megabyte_take_seconds(page):
    began = time.process_time()
    extraction.blocks(page)
    assert time.process_time() - began < 20


def test_texts_around_broken_markup_stay():
    texts = lambda page: [b.text for b in extraction.blocks(page)]
    assert texts("<p>one<p title='two>three</p>four <b") == ["one", "three", "four <b"]
    assert texts("<p>one<!-- two<p>three") == ["one"] and texts("<p>one<script>two</p>three") == ["one"]
    assert texts("<div>" * 300 + "deep" + "</div>" * 300 + "<p>after") == ["deep", "after"]


def test_commonest_words_equal_a_full_sort(spark):
    rng = random.Random(5)
    counts = [(i, int(rng.paretovariate(0.7))) for i in range(3000)]
    frame = spark.createDataFrame(counts, "word long, total long")
    for n in (1, 40, 2999, 5000):
        found = [tuple(r) for r in masked_lm.commonest(frame, n).collect()]
        assert found == sorted(counts, key=lambda c: (-c[1], c[0]))[:n]
    assert masked_lm.commonest(frame.limit(0), 5).count() == 0
