"""Score the quality of documents with a Gaussian-kernel ridge model over statistics of their text.

Random Fourier features turn the kernel into an inner product, so that fitting needs only the sums of their
products. Every partition adds up its own, and a matrix of a fixed size reaches the driver, whatever the
number of labelled documents. Isotonic regression then turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import arrays
from courtside.session import materialize

STATISTICS = ["words", "word_length", "capitals", "digits", "symbols", "marks", "lines", "same_as_before",
              "repeated_runs", "distinct_words"]
FEATURES, RIDGE, BINS = 256, 1e-3, 1000

_B = np.arange(256)
_CLASSES = {"capitals": (_B >= 65) & (_B <= 90), "digits": (_B >= 48) & (_B <= 57),
            "symbols": np.isin(_B, list(b"#*$%&|<>")), "marks": np.isin(_B, list(b"!?.,;:")), "lines": _B == 10}


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a block; all are shares or logarithms, zero for empty texts."""
    words, starts, ends, rows = arrays.words(data, offsets, arrays.IN_TOKEN)
    count = np.diff(rows)
    some = np.maximum(count, 1)

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[bounds])

    row = np.repeat(np.arange(len(count)), count)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    runs, first = arrays.windows(words, rows, 4)
    letters = per_row(ends - starts, rows)
    own = {"words": np.log1p(count), "word_length": np.log1p(letters / some), "same_as_before": per_row(same, rows) / some,
           "repeated_runs": per_row(_seen_before(runs, row[first]), np.searchsorted(first, rows)) / some,
           "distinct_words": 1 - per_row(_seen_before(words, row), rows) / some}
    own |= {name: per_row(member[data], offsets) / (some if name == "lines" else np.maximum(letters, 1))
            for name, member in _CLASSES.items()}
    own["distinct_words"][count == 0] = 0
    return np.stack([own[name] for name in STATISTICS], 1)


def _seen_before(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether the same value stands earlier in the same row."""
    keys = values ^ arrays.mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


class Kernel:
    """Random cosines of standardized statistics, whose products approximate a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1)
        self.directions = rng.standard_normal((len(mean), FEATURES)) / np.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.concatenate([waves, np.ones((len(rows), 1))], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def _fit(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Ridge weights from the sums of products over all ``rows`` (``statistics``, ``label``)."""
    size = FEATURES + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            x = kernel(_matrix(batch.column(0)))
            total[:size] += x.T @ x
            total[size] += batch.column(1).to_numpy() @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1) * size)
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    parts = rows.mapInArrow(products, "sums binary").repartition(8).mapInArrow(add, "sums binary").collect()
    total = sum(np.frombuffer(p.sums) for p in parts).reshape(size + 1, size)
    return np.linalg.solve(total[:size] + RIDGE * max(total[size - 1, size - 1], 1) * np.eye(size), total[size])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, v, m), (b, w, n) = pools[-2:]
            pools[-2:] = [[(a * v + b * w) / (v + w), v + w, m + n]]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``.

    ``labels`` holds ids and labels 0 or 1 (others are ignored, of repeated ids one counts). Four fifths of
    the labelled documents fit the model, the others calibrate it. Null and empty texts are scored like any
    other, by statistics of zero. Without labels every score is 0.5. Repeated rows stay.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column(1))
            own = [statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                   for a, b in arrays.blocks(offsets)]
            flat = np.concatenate([np.zeros((0, len(STATISTICS))), *own])
            at = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(at, pa.array(flat.ravel()))],
                                             names=["doc_id", "statistics"])

    kind = source.schema["doc_id"].dataType.simpleString()
    measured = materialize(source.mapInArrow(measure, f"doc_id {kind}, statistics array<double>"))
    known = labels.where(F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).dropDuplicates(["doc_id"])
    known = materialize(measured.join(known, "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(5))))
    moments = known.agg(F.count("*"), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop)
                                        for i in range(len(STATISTICS)))).first()
    if moments[0]:
        kernel = Kernel(*np.array(moments[1:], float).reshape(2, -1))
        weights = _fit(known.where("part > 0").select("statistics", "label"), kernel)
    else:
        kernel, weights = Kernel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))), np.zeros(FEATURES + 1)

    def apply(name: str, final):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(final(kernel(_matrix(batch.column(1))) @ weights))], names=names)
        names = [name, "score"]
        return run

    # Fitted values fall into a fixed number of bins, so the calibration data are small at every size.
    step = 2 / BINS
    bins = (known.where("part = 0").select("label", "statistics")
            .mapInArrow(apply("label", lambda fitted: np.clip(np.floor((fitted + 0.5) / step), 0, BINS - 1)),
                        "label double, score double")
            .groupBy("score").agg(F.avg("label"), F.count("*")).orderBy("score").collect())
    if bins:
        at, share, count = np.array(bins, float).T
        places, probabilities = (at + 0.5) * step - 0.5, isotonic(share, count)
    else:
        places, probabilities = (np.array([0.0, 1.0]), np.array([0.0, 1.0])) if moments[0] else (np.zeros(1), np.full(1, 0.5))
    return measured.select("doc_id", "statistics").mapInArrow(
        apply("doc_id", lambda fitted: np.interp(fitted, places, probabilities)),
        f"doc_id {kind}, score double").withColumnRenamed("doc_id", doc_id)
