"""Hard negatives of anchors: rows of another label that score close below a positive of the same label.

Scores are exact integer inner products. Anchors and candidates meet in cells, each of one block of anchors and one
slice of all candidates, and a cell multiplies its tiles by Strassen's recursion on 64-bit integers. Two passes go
over the cells. The first keeps a heap of the best positives of each anchor; these fix the window of scores in which
the second keeps a heap of the best negatives. Heaps of tiles merge within a cell, and those of cells by a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize

#: Anchors of a block, candidates of a slice (on average), and the sides of a tile.
BLOCK, SLICE, TILE = 4096, 32768, (512, 4096)
#: Products with fewer than so many rows, columns or terms are not divided any further.
LEAF = 16


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices by seven products of half the size, with zeros where a side is odd."""
    rows, terms, columns = *a.shape, b.shape[1]
    if min(rows, terms, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, terms % 2)))
    b = np.pad(b, ((0, terms % 2), (0, columns % 2)))
    r, t, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :t], a[:r, t:], a[r:, :t], a[r:, t:]
    b11, b12, b21, b22 = b[:t, :c], b[:t, c:], b[t:, :c], b[t:, c:]
    out = np.zeros((2 * r, 2 * c), np.int64)
    c11, c12, c21, c22 = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    for product, added, taken in (
            (strassen(a11 + a22, b11 + b22), (c11, c22), ()), (strassen(a21 + a22, b11), (c21,), (c22,)),
            (strassen(a11, b12 - b22), (c12, c22), ()), (strassen(a22, b21 - b11), (c11, c21), ()),
            (strassen(a11 + a12, b22), (c12,), (c11,)), (strassen(a21 - a11, b11 + b12), (c22,), ()),
            (strassen(a12 - a22, b21 + b22), (c11,), ())):
        for part in added:
            part += product
        for part in taken:
            part -= product
    return out[:rows, :columns]


class Heap:
    """The ``size`` best (score, id) pairs offered so far: higher scores first, then smaller ids."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.scores) == self.size:
            near = scores >= self.scores[-1]
            scores, ids = scores[near], ids[near]
        if len(scores) > 4 * self.size:
            near = scores >= np.partition(scores, -self.size)[-self.size]
            scores, ids = scores[near], ids[near]
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[best], ids[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix, with zeros behind shorter ones."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _tiles(anchors: pa.Table, rows: pa.Table, tile: tuple[int, int]) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """The scores of a cell, tile by tile."""
    width = max([0, *(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0) for t in (anchors, rows))])
    left, right = _matrix(anchors["vector"], width), _matrix(rows["vector"], width).T
    for i in range(0, left.shape[0], tile[0]):
        for j in range(0, right.shape[1], tile[1]):
            own, other = slice(i, i + tile[0]), slice(j, j + tile[1])
            yield own, other, strassen(left[own], right[:, other])


def _in_cells(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], run, schema: str) -> DataFrame:
    """Apply ``run`` to every block of anchors with every slice of rows."""
    blocks, slices = -(-counts[0] // BLOCK), -(-counts[1] // SLICE)
    place = lambda n: F.pmod(F.xxhash64("row"), F.lit(max(1, n)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    return (rows.withColumns({"slice": place(slices), "block": every(blocks)}).groupBy("block", "slice")
            .cogroup(anchors.withColumns({"block": place(blocks), "slice": every(slices)}).groupBy("block", "slice"))
            .applyInArrow(lambda found, own: run(own, found), schema))


def hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, tile: tuple[int, int] = TILE) -> DataFrame:
    """The best ``negatives`` of every anchor (rows where ``is_anchor``) and each of its best ``positives``.

    Components become floor(``scale`` * x), and scores are inner products; ties go to the smaller id. Positives are
    other rows with the anchor's label. Negatives are rows of other labels that score between ``low`` and ``high``
    percent of the positive. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; anchors without positives, and positives without negatives, give none.

    Rows with a null id, label or vector, or with a null, infinite or undefined component, take no part. Shorter
    vectors count as if zeros followed. Rows that share an id are rows of their own.
    """
    column = lambda name: vectors[f"`{name}`"]
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.select(column(vec_id).cast("long").alias("id"), F.xxhash64(column(label)).alias("label"),
                            column(vector).cast("array<double>").alias("vector"),
                            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), column(label).isNotNull().alias("labelled")
                            ).where("id is not null and labelled and vector is not null").where(~F.exists("vector", bad))
    rows = materialize(usable.select(
        F.monotonically_increasing_id().alias("row"), "id", "label",
        F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"), "is_anchor"))
    counts = tuple(rows.agg(F.count_if("is_anchor"), F.count("*")).first())
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def best_positives(own: pa.Table, found: pa.Table) -> pa.Table:
        (rows_a, labels_a), (rows_b, labels_b) = ([t[c].to_numpy() for c in ("row", "label")] for t in (own, found))
        ids, heaps = found["id"].to_numpy(), [Heap(positives) for _ in rows_a]
        for a, b, scores in _tiles(own, found, tile):
            for i, line in enumerate(scores, a.start):
                same = (labels_b[b] == labels_a[i]) & (rows_b[b] != rows_a[i])
                heaps[i].merge(line[same], ids[b][same])
        return pa.table({"row": np.repeat(rows_a, [len(h.ids) for h in heaps]),
                         "id": np.concatenate([ids[:0], *(h.ids for h in heaps)]),
                         "score": np.concatenate([ids[:0], *(h.scores for h in heaps)])})

    def best_negatives(own: pa.Table, found: pa.Table) -> pa.Table:
        labels_a, labels_b, ids = own["label"].to_numpy(), found["label"].to_numpy(), found["id"].to_numpy()
        goals = own["positives"].to_pylist()
        heaps = [[Heap(negatives) for _ in goal] for goal in goals]
        for a, b, scores in _tiles(own, found, tile):
            for i, line in enumerate(scores, a.start):
                ends = [(low * p["score"], high * p["score"]) for p in goals[i]]
                near = np.flatnonzero((100 * line >= min(e[0] for e in ends)) & (100 * line <= max(e[1] for e in ends))
                                      & (labels_b[b] != labels_a[i]))
                line, near = line[near], ids[b][near]
                for heap, (least, most) in zip(heaps[i], ends, strict=True):
                    inside = (100 * line >= least) & (100 * line <= most)
                    heap.merge(line[inside], near[inside])
        out = [(row, place, negative, score) for row, own_heaps in zip(own["row"].to_pylist(), heaps, strict=True)
               for place, heap in enumerate(own_heaps) for negative, score in zip(heap.ids, heap.scores, strict=True)]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 4,
                        names=["row", "place", "negative_id", "negative_score"])

    first = lambda order, *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    found = _in_cells(anchors, rows, counts, best_positives, "row long, id long, score long")
    goals = (found.withColumn("place", first((F.desc("score"), "id"), "row")).where(F.col("place") <= positives)
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives")))
    goals = materialize(anchors.join(goals, "row"))
    near = _in_cells(goals, rows, counts, best_negatives, "row long, place long, negative_id long, negative_score long")
    near = (near.withColumn("rank", first((F.desc("negative_score"), "negative_id"), "row", "place"))
            .where(F.col("rank") <= negatives))
    positive = F.get("positives", F.col("place").cast("int"))
    return near.join(goals.select("row", "id", "positives"), "row").select(
        F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", "negative_id",
        positive["score"].alias("positive_score"), "negative_score")
