"""Documents whose sets of word shingles are nearly equal, by their Jaccard similarity.

Candidates come from agreeing parts. Two sets that are similar enough differ in a bounded number of shingles, so
if the shingles are dealt into a few more parts than that, some part is the same in both. Sets with a common part
are searched around a centre: a T-occurrence search asks which sets of an inverted index hold
enough of the centre's shingles. It merges the short lists with a heap and probes only what is left in the long ones
(DivideSkip). Sets that found no way to their centre then ask for all others that share it, so no link is missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm import arrays
from courtside.llm.components import components
from courtside.session import written

#: Parts beyond those that must agree: as many may be empty in a set without being shown.
SPARE = 2
#: Shingles of one inverted index, on average.
INDEX = 1 << 20
#: Texts to fetch up to which their list goes to all executors; a longer one is joined by shuffling all texts.
SHARED_ROWS = 1 << 18
#: How much a step in the heap costs against a probe of a long list, as DivideSkip weighs them.
MU = 0.01


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct hashed shingles of a text column in ascending order, and the rows' offsets, by blocks of rows.

    A text with fewer words than ``width`` has one shingle of all its words; one without words has none.
    """
    data, offsets = arrays.utf8(column)
    for first, last in arrays.blocks(offsets):
        words, _, _, rows = arrays.words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first],
                                         arrays.IN_TOKEN)
        found, starts = arrays.windows(words, rows, width)
        short = np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < width))
        found = np.concatenate([found, arrays.hashes(words, rows[short], rows[short + 1])])
        owners = np.concatenate([np.searchsorted(rows, starts, "right") - 1, short])
        order = np.lexsort((found, owners))
        found, owners = found[order], owners[order]
        new = np.r_[True, (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])][:len(found)]
        yield found[new], np.searchsorted(owners[new], np.arange(last - first + 1))


def _sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[rows[1:]] - total[rows[:-1]]


def _levels(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set sizes at which a new number of parts begins, and these numbers; none where only equal sets are similar."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 7 // 5))
    differing = (np.array(starts[1:]) - 1) * (100 - percent) // percent
    return np.array(starts[:-1]), np.where(differing > 0, differing + 1 + SPARE, 0)


def parts(shingles: np.ndarray, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, such that similar sets have one in common, and the sets' offsets.

    A set is dealt into parts at its own level of size, and also at any higher one where a similar set may be.
    """
    starts, counts = _levels(percent)
    sizes, owners = np.diff(rows), np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    level, marks, of = np.searchsorted(starts, sizes, "right") - 1, [], []
    mixed = arrays.mix(shingles)
    while (near := (sizes > 0) & (starts[level] * percent <= 100 * sizes)).any():
        own = np.where(near, counts[level], 0)
        first = np.r_[0, np.cumsum(own)]
        shown = own[owners] > 0
        slot = (first[owners] + ((shingles >> np.uint64(32)).astype(np.int64) % np.maximum(own[owners], 1)))[shown]
        total = np.zeros(first[-1], np.uint64)
        np.add.at(total, slot, mixed[shown])
        owner = np.repeat(np.arange(len(own)), own)
        place = np.arange(first[-1]) - first[owner]
        total = arrays.mix(total + arrays.mix((level[owner] << 40 | place).astype(np.uint64)))
        empty = np.bincount(slot, minlength=first[-1]) == 0
        kept = ~empty | (np.bincount(owner[empty], minlength=len(own)) > SPARE)[owner]
        marks.append(total[kept])
        of.append(owner[kept])
        level = np.minimum(level + 1, len(starts) - 1)
    marks, of = np.concatenate([shingles[:0], *marks]), np.concatenate([owners[:0], *of])
    order = np.argsort(of, kind="stable")
    return marks[order], np.searchsorted(of[order], np.arange(len(rows)))


class Index:
    """Inverted lists of many sets: for each shingle the sets that hold it, in order.

    Sets that neighbour each other by their smallest shingle are likely to be alike, so that a list has few runs.
    """

    def __init__(self, shingles: np.ndarray, rows: np.ndarray):
        self.sizes = np.diff(rows)
        owners = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        owners = owners[order]
        self.shingles, starts, which = np.unique(shingles[order], return_index=True, return_inverse=True)
        # One ascending number for each shingle and set, so that many lists are probed at once.
        self.places = which * len(self.sizes) + owners
        first = np.r_[True, (which[1:] != which[:-1]) | (owners[1:] != owners[:-1] + 1)][:len(owners)]
        last = np.r_[first[1:], True][:len(owners)]
        self.edges = np.stack([2 * owners[first] + 1, 2 * owners[last] + 2], 1).ravel()
        self.runs = 2 * np.r_[np.cumsum(first)[starts] - 1, first.sum()]

    def _merge(self, lists: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets in at least ``least`` of ``lists``, and in how many; a heap merges where runs begin and end."""
        found, held, last = [], 0, 0
        for edge in heapq.merge(*(self.edges[self.runs[i]:self.runs[i + 1]].tolist() for i in lists)):
            if held >= least and edge >> 1 > last:
                found.append((last, edge >> 1, held))
            last, held = edge >> 1, held + (1 if edge & 1 else -1)
        owners = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b) for a, b, _ in found)])
        return owners, np.repeat([n for *_, n in found], [b - a for a, b, _ in found]).astype(np.int64)

    def similar(self, query: np.ndarray, percent: int, known: np.ndarray | None = None) -> np.ndarray:
        """The sets whose Jaccard similarity with ``query`` (distinct shingles) is at least ``percent``, but those that
        are marked in ``known``."""
        none = np.zeros(0, np.int64)
        least = max(1, -(-percent * len(query) // 100))
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        lists = at[self.shingles[at] == query] if len(self.shingles) else none
        if len(lists) < least:
            return none
        lengths = self.runs[lists + 1] - self.runs[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        long = min(least - 1, int(least / (MU * log2(lengths.max()) + 1)))
        short, long = lists[:len(lists) - long], lists[len(lists) - long:]
        owners, overlap = self._merge(short, least - len(long))
        fits = (100 * np.minimum(self.sizes[owners], len(query)) >= percent * np.maximum(self.sizes[owners], len(query)))
        if known is not None:
            fits &= ~known[owners]
        owners, overlap = owners[fits], overlap[fits]
        for first in range(0, len(long), 1024):
            for some in range(0, len(owners), 1024):
                wanted = long[first:first + 1024, None] * len(self.sizes) + owners[some:some + 1024]
                found = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
                overlap[some:some + 1024] += (self.places[found] == wanted).sum(0)
        union = len(query) + self.sizes[owners] - overlap
        return owners[100 * overlap >= percent * union]


def _search(sets: DataFrame, asked: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect each set ``node`` of ``asked`` with all similar sets of the index in its ``slice``.

    Sets that an index has already connected get no further links to each other, so there are never more links than sets.
    """
    def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        column = column.combine_chunks()
        offsets = column.offsets.to_numpy()
        return column.flatten().to_numpy().view(np.uint64), offsets - offsets[:1]

    def run(held: pa.Table, queries: pa.Table) -> pa.Table:
        pairs = []
        if held.num_rows and queries.num_rows:
            held = held.take(np.argsort([x[0].as_py() for x in held["shingles"]]))
            nodes, index = held["node"].to_numpy(), Index(*flat(held["shingles"]))
            place, group = {node: i for i, node in enumerate(nodes.tolist())}, np.arange(len(nodes))
            shingles, rows = flat(queries["shingles"])
            for i, node in enumerate(queries["node"].to_pylist()):
                own = group[place[node]] if node in place else -1
                near = index.similar(shingles[rows[i]:rows[i + 1]], percent, group == own)
                groups, first = np.unique(group[near], return_index=True)
                pairs.append(np.stack([np.full(len(first), node), nodes[near[first]]]))
                if len(groups):
                    group[np.isin(group, groups)] = own if own >= 0 else groups[0]
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *pairs], 1)
        return pa.table({"a": a, "b": b})

    # Renaming gives the columns of the second side an identity of their own.
    queries = asked.join(sets.select("node", "shingles"), "node").select("node", "slice", "shingles")
    return (sets.groupBy("slice").cogroup(queries.toDF("node", "slice", "shingles").groupBy("slice"))
            .applyInArrow(run, "a long, b long"))


def _around_centres(marked: DataFrame) -> DataFrame:
    """Pairs ``node``, ``centre`` such that any two similar sets have a centre in common, or one is the other's, and
    whether it ``is_best``: of the set's centres the one with the fewest parts of its own.

    The centre of the sets that share a part is chosen in the same way: of edited copies of a text,
    that is the text itself or the least edited copy, which most others are similar to.
    """
    shown = marked.where("node is not null").select("node", F.size("parts").alias("total"), F.explode("parts").alias("part"))
    repeated = written(shown.groupBy("part").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                       .where("first < last").select("part"))
    shared = written(shown.join(repeated, "part").distinct())
    alone = written(shared.groupBy("node").agg((F.first("total") - F.count("*")).alias("alone")))
    ranked = shared.join(alone, "node")
    centres = written(ranked.groupBy("part").agg(F.min(F.struct("alone", "node")).alias("centre")))
    near = shared.join(centres, "part").where("node <> centre.node").select("node", "centre").distinct()
    best = written(near.groupBy("node").agg(F.min("centre").alias("best")))
    return near.join(best, "node").select("node", F.col("centre.node").alias("centre"), (F.col("centre") == F.col("best")).alias("is_best"))


def _slices(near: DataFrame, sizes: DataFrame) -> DataFrame:
    """The ``slice`` of the index for each ``node`` of ``near``: sets around a centre stay together if they fit in one."""
    pairs = near.select("node", "centre")
    homes = (pairs.union(near.select("centre", "centre")).groupBy("node").agg(F.min("centre").alias("home"))
             .join(sizes, "node"))
    homes = written(homes)
    count = 1 + (homes.agg(F.sum("size")).first()[0] or 0) // INDEX
    spread = written(homes.groupBy("home").agg((F.sum("size") / INDEX).cast("long").alias("more")))
    place = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("more") + 1))
    return homes.join(spread, "home").select("node", F.pmod(place, F.lit(count)).alias("slice"))


def _shared(rows: DataFrame) -> DataFrame:
    """Written ``rows`` of a few numbers each, to be sent to all executors if they are few enough."""
    rows = written(rows)
    return F.broadcast(rows) if rows.count() <= SHARED_ROWS else rows


def _marked(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (``id``, ``text``): a hash of the row, its set as ``node`` and ``size``, and its parts."""
    source = docs.select("id", F.xxhash64("id", "text").alias("row"), "text")
    schema = T.StructType([*source.schema.fields[:-1], *T.StructType.fromDDL("node long, size long, parts array<long>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for shingles, rows in shingle_sets(batch.column(2), width):
                own, sizes = batch.slice(at, len(rows) - 1), np.diff(rows)
                at += len(sizes)
                node = arrays.mix(_sums(arrays.mix(shingles), rows) + sizes.astype(np.uint64)).view(np.int64)
                marks, ends = parts(shingles, rows, percent)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(node, mask=sizes == 0), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(marks.view(np.int64)))],
                    names=schema.names)

    return source.mapInArrow(run, schema)


def _sets(docs: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """The shingles of the texts that ``rows`` names by ``row``, each with its ``node`` and ``slice``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for shingles, ends in shingle_sets(batch.column(2), width):
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(lists)) for c in batch.columns[:2]), lists],
                                                 ["node", "slice", "shingles"])
                at += len(lists)

    texts = docs.select(F.xxhash64("id", "text").alias("row"), "text").join(rows, "row").select("node", "slice", "text")
    return texts.mapInArrow(run, "node long, slice long, shingles array<long>")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3,
                      percent: int = 90) -> DataFrame:
    """Per row of ``docs``: its id, the size ``n_shingles`` of its set, and ``component_id``, the smallest id linked.

    Sets hold the distinct runs of ``width`` words, in lower case as to A-Z; a shorter text counts as one run. Rows
    link when the shingles that both have are at least ``percent`` of those that either has, and components are what
    links connect. Null and empty texts, and those without words, link with nothing and keep their own id. A null id
    never becomes a component's id unless all of it have none. Repeated rows stay. Shingles are compared by 64-bit
    hashes.
    """
    docs = docs.select(docs[f"`{doc_id}`"].alias("id"), docs[f"`{text}`"].alias("text"))
    marked = written(_marked(docs, width, percent))
    near = written(_around_centres(marked))
    of_sets = marked.where("node is not null").groupBy("node").agg(F.min("row").alias("row"), F.min("size").alias("size"))
    slices = written(_slices(near, of_sets.select("node", "size")))
    sets = written(_sets(docs, _shared(of_sets.select("node", "row").join(slices, "node")), width))
    asked = near.where("is_best").join(slices, "node").select(F.col("centre").alias("node"), "slice").distinct()
    links = written(_search(sets, asked, percent))

    # Sets that are not connected with one of their centres look for links with it, unless it was their best one and so
    # has asked for them, and with all others around it.
    roots = components(links)
    root = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    around = written(near.join(root("node"), "node", "left").join(root("centre"), "centre", "left").select(
        "node", "centre", "is_best", F.coalesce("node_root", "node").alias("own"), F.coalesce("centre_root", "centre").alias("other")))
    parted = around.groupBy("centre").agg((F.min("own") < F.max("own")).alias("parted"))
    apart = around.where("own <> other").join(parted, "centre").where("parted or not is_best").select("node", "centre")
    places = near.select("node", "centre").union(near.select("centre", "centre")).join(slices, "node").select("centre", "slice").distinct()
    roots = components(links.union(_search(sets, apart.join(places, "centre").select("node", "slice").distinct(), percent)))

    distinct = marked.where("node is not null").groupBy("node").agg(F.min("id").alias("least"))
    grouped = distinct.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "root").select("node", "component_id")
    return marked.join(named, "node", "left").select(
        F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
