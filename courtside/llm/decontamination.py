"""Find documents that hold passages of benchmark tests, also reordered ones, by greedy string tiling.

A test passage and a document are compared only if they share a run of ``width`` words. To find these
seeds, every document tests its own runs against a bit map of the seeds of all tests (of a fixed size,
whatever the number of tests), and only stretches made of possible seeds leave the scan and are joined with
the tests. Then tiles are laid: the longest run of words common to both and not yet covered is marked in
both, again and again, until none of ``width`` words is left. The share of the test under tiles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm import arrays
from courtside.session import materialize

MAP_BITS = 24


def _test_words(tests: DataFrame, width: int) -> DataFrame:
    """Word hashes of each test and the hashes of its runs of ``width`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _, _, rows = arrays.words(*arrays.utf8(batch.column(1)))
            seeds, first = arrays.windows(words, rows, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(words, rows), _lists(seeds, np.searchsorted(first, rows))],
                names=["test", "words", "seeds"])

    kind = tests.schema[0].dataType.simpleString()
    return tests.mapInArrow(run, f"test {kind}, words array<long>, seeds array<long>")


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _seed_map(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of the first bits of a seed; at most 2**(MAP_BITS - 6) rows reach the driver."""
    bit = F.shiftrightunsigned("seed", 64 - MAP_BITS)
    rows = (seeds.groupBy(F.shiftrightunsigned(bit, 6).cast("int").alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - MAP_BITS}) & 63 as int))"))
                 .alias("bits")).collect())
    out = np.zeros(1 << (MAP_BITS - 6), np.int64)
    for at, bits in rows:
        out[at] = bits
    return out.view(np.uint64)


def _stretches(docs: DataFrame, seed_map: np.ndarray, width: int) -> DataFrame:
    """Stretches of documents in which every run of ``width`` words may be a seed."""
    shared = docs.sparkSession.sparkContext.broadcast(seed_map)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            data, offsets = arrays.utf8(batch.column(2))
            for first, last in arrays.blocks(offsets):
                part = offsets[first:last + 1]
                words, _, _, rows = arrays.words(data[part[0]:part[-1]], part - part[0])
                seeds, at = arrays.windows(words, rows, width)
                bit = seeds >> np.uint64(64 - MAP_BITS)
                hit = np.flatnonzero(bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                if not len(hit):
                    continue
                at, seeds = at[hit], seeds[hit]
                row = np.searchsorted(rows, at, "right") - 1
                cut = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(row) != 0)])
                ends = np.r_[at[np.r_[cut[1:], len(at)] - 1] + width]
                owner = pa.array(row[cut] + first)
                inside = np.concatenate([words[a:b] for a, b in zip(at[cut], ends, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(at[cut] - rows[row[cut]]),
                     _lists(inside, np.r_[0, np.cumsum(ends - at[cut])]), _lists(seeds, np.r_[cut, len(at)])],
                    names=["doc", "content", "start", "words", "seeds"])

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, content long, start long, words array<long>, seeds array<long>")


def _longest(a: np.ndarray, b: np.ndarray, least: int) -> tuple[int, int, int]:
    """Length of the longest run common to both, if at least ``least``, and where it begins in each."""

    def common(length: int) -> tuple[int, int, int]:
        x, y = (arrays.windows(v, np.array([0, len(v)]), length)[0] for v in (a, b))
        _, i, j = np.intersect1d(x, y, return_indices=True)
        return (length, int(i[0]), int(j[0])) if len(i) else (0, 0, 0)

    best = (0, 0, 0)
    low, high = least, min(len(a), len(b))
    while low <= high:  # a common run of some length holds common runs of every shorter length
        middle = (low + high) // 2 if best[0] else low
        found = common(middle)
        if not found[0]:
            high = middle - 1
        else:
            best, low = found, middle + 1
    return best


def covered(test: np.ndarray, parts: list[np.ndarray], least: int) -> tuple[int, int]:
    """Words of ``test`` under tiles laid between it and ``parts`` of a document, and the number of tiles."""
    # Marked words, and the gaps between parts, get values of their own that match nothing.
    test, text = test.astype(np.uint64), np.concatenate([np.r_[p.astype(np.uint64), np.uint64(0)] for p in parts])
    fresh = iter(range(1, 1 << 62))
    text[np.cumsum([len(p) + 1 for p in parts]) - 1] = [next(fresh) for _ in parts]
    words = tiles = 0
    while True:
        length, i, j = _longest(test, text, least)
        if not length:
            return words, tiles
        test[i:i + length] = [next(fresh) for _ in range(length)]
        text[j:j + length] = [next(fresh) for _ in range(length)]
        words, tiles = words + length, tiles + 1


def leaked_tests(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 test_id: str = "item_id", test_text: str = "text", width: int = 5,
                 coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a test of which at least the share ``coverage`` stands in the document.

    Returns ``doc_id``, ``test_id``, ``n_test_words``, ``n_covered``, ``n_tiles`` and ``coverage``. Words are
    runs of letters and digits, A-Z in lower case. A test of fewer than ``width`` words is found where all its words
    stand in a row; null and empty texts are never found. Repeated rows of a document or a test are reported once;
    equal ids with other texts are compared on their own, and the best-covered one is reported.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.xxhash64(f"`{text}`").alias("content"), F.col(f"`{text}`").alias("text"))
    tests = tests.select(F.col(f"`{test_id}`").alias("test"), F.col(f"`{test_text}`").alias("text"))
    found = _leaks(docs, tests, width, coverage)
    sizes = _test_words(tests, 1).where(F.size("words").between(1, width - 1)).select(F.size("words")).distinct()
    for size, in sorted(sizes.collect()):
        found = found.union(_leaks(docs, tests, size, 1.0).where(F.col("n_test_words") == size))
    return found.groupBy(F.col("doc").alias(doc_id), F.col("test").alias(test_id)).agg(
        *(F.max_by(c, F.struct("coverage", "n_test_words", "n_tiles")).alias(c)
          for c in ("n_test_words", "n_covered", "n_tiles", "coverage")))


def _rare_seeds(tests: DataFrame, stretches: DataFrame, width: int, coverage: float) -> DataFrame:
    """The rarest seeds of each test, so many that every document that covers enough of the test has one of them.

    A tile of n words holds n - ``width`` + 1 seeds, so a document that covers c words shares at least c / ``width``
    places of seeds. Of all places, one fewer than that can be left out; leaving out the commonest seeds keeps a phrase
    that many documents and tests share from pairing them all.
    """
    held = stretches.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("held"))
    places = tests.select("test", "version", F.ceil(F.size("words") * coverage / width).alias("needed"), F.explode("seeds").alias("seed"))
    commonest = Window.partitionBy("test", "version").orderBy(F.desc("held"), "seed")
    return (places.join(held, "seed").withColumn("place", F.row_number().over(commonest)).where("place >= needed")
            .select("test", "version", "seed").distinct())


def _leaks(docs: DataFrame, tests: DataFrame, width: int, coverage: float) -> DataFrame:
    """Covered pairs of ``doc`` and ``test``, for tests of at least ``width`` words."""
    tests = materialize(_test_words(tests, width).withColumn("version", F.xxhash64("words")).dropDuplicates(["test", "version"]))
    stretches = materialize(_stretches(docs, _seed_map(tests.select(F.explode("seeds").alias("seed"))), width))
    pairs = (stretches.select("doc", "content", F.explode(F.array_distinct("seeds")).alias("seed"))
             .join(_rare_seeds(tests, stretches, width, coverage), "seed").select("doc", "content", "test", "version").distinct())
    parts = (stretches.dropDuplicates(["doc", "content", "start"]).groupBy(F.col("doc").alias("d"), F.col("content").alias("c"))
             .agg(F.collect_list("words").alias("parts")))
    shared = (pairs.join(parts, F.expr("doc <=> d and content = c"))
              .join(tests.select(F.col("test").alias("t"), F.col("version").alias("v"), "words"),
                    F.expr("test <=> t and version = v"))
              .select("doc", "test", "words", "parts"))

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tests, own = (batch.column(i).to_pylist() for i in (2, 3))
            tiled = np.array([covered(np.array(t), [np.array(p) for p in ps], width)
                              for t, ps in zip(tests, own, strict=True)], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(t) for t in tests], pa.int64()),
                 pa.array(tiled[:, 0]), pa.array(tiled[:, 1])],
                names=["doc", "test", "n_test_words", "n_covered", "n_tiles"])

    kinds = ", ".join(f"{c} {shared.schema[c].dataType.simpleString()}" for c in ("doc", "test"))
    share = F.col("n_covered") / F.col("n_test_words")
    return (shared.mapInArrow(lay, f"{kinds}, n_test_words long, n_covered long, n_tiles long")
            .withColumn("coverage", share).where(F.col("coverage") >= coverage))
