"""Fill-in-the-middle forms against a plain rebuild of the text. Texts are made up."""

import hashlib
import random
import re

import pytest
import zstandard

from courtside.llm import infilling

TEXTS = [None, "", "a", "ab cd", "é", "12 <P> 3", "x <S", "naïve café\n\n", "a" * 50, "<", "𝄞 and ½", "<M", "word " * 40]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [1, 3, 7, 1 << 16])
def test_forms_equal_a_plain_rebuild_whatever_the_frame_size(spark, size):
    rng = random.Random(size)
    texts = TEXTS + ["".join(rng.choices("ab é<PSM>½\n", k=rng.randrange(60))) for _ in range(150)]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)] + [(None, "no id here", "x", 5), (3, "ab cd", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, frames int")
    made = infilling.fill_in_middle(docs, size=size)
    join = lambda frames: b"".join(map(zstandard.ZstdDecompressor().decompress, frames)).decode()
    found = sorted((r.doc_id is None, r.doc_id or 0, r.n, r.form, r.prefix_chars, r.middle_chars, join(r.output),
                    join(infilling.restore(r.output, r.form))) for r in made.collect())
    assert found == sorted((i is None, i or 0, *expected(i, t), t or "") for i, t, *_ in rows)


def test_outputs_are_one_stream_and_digests_match(spark):
    rows = [(i, f"text {i} " * (1 + 9000 * (i % 2))) for i in range(30)] + [(99, None)]
    made = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: (r.output_sha256, r.restored_sha256) for r in infilling.digests(made).collect()}
    assert found == {i: (sha(expected(i, t)[-1]), sha(t or "")) for i, t in rows}
    output = next(r for r in made.collect() if r.doc_id == 1).output
    stream = zstandard.ZstdDecompressor().stream_reader(b"".join(output), read_across_frames=True).read()
    assert stream.decode() == expected(1, rows[1][1])[-1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.digests(infilling.fill_in_middle(docs)).collect() == []
