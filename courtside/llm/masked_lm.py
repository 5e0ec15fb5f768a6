"""Score documents by pseudo-likelihood: how well each word is predicted from its neighbours on both sides.

Every distinct word of the corpus is counted, in a Spark table that grows with the corpus; 64-bit hashes stand for
the words. The commonest words have an entry each in a network that reads three words on either side of a masked one
and predicts it: first a class of entries, then the entry within the class, so that probabilities add up to one at
little cost. All rarer words share one entry, and the table's counts, joined in when scoring, tell them apart.

The network learns where the texts are: each task trains a copy on its texts in small batches, and the copies are
averaged a few times. All texts take part; as usual for masked models, a random share of the words is masked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import arrays
from courtside.session import materialize

#: Neighbours read on each side, and the sizes of a word's vector and of the hidden layer.
SPAN, SIZE, HIDDEN = 3, 16, 48
CLASSES, MEMBERS = 64, 128
#: Entry 0 stands for all words without an entry of their own, EDGE for what is before the first and after the last word.
ENTRIES = EDGE = CLASSES * MEMBERS
SHAPES = {"read": (ENTRIES + 1, SIZE), "hidden": (HIDDEN, 2 * SPAN * SIZE + 1), "classes": (CLASSES, HIDDEN + 1),
          "words": (ENTRIES, HIDDEN + 1)}
WIDTHS = np.concatenate([np.full(rows, width) for rows, width in SHAPES.values()])

#: Share of words masked in a pass, words masked at least (small corpora take several passes), and averaged rounds.
MASKED, LEAST_MASKED, MOST_PASSES, ROUNDS = 0.15, 2_000_000, 60, 4
BATCH, RATE, TOGETHER, TILE = 4096, 0.1, 2_000_000, 1024
_AROUND = np.array([*range(-SPAN, 0), *range(1, SPAN + 1)])


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(0))
    return z / z.sum(0)


def _log_total(z: np.ndarray) -> np.ndarray:
    top = z.max(0)
    return top + np.log(np.exp(z - top).sum(0))


class Network:
    """Log-probabilities of entries between their neighbours."""

    def __init__(self, counts: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.values = (rng.standard_normal(WIDTHS.sum()) * 0.1).astype(np.float32)
        self.squares = np.zeros(len(WIDTHS), np.float32)
        # Before it learns from neighbours, the network predicts each entry by its count.
        own = self.parts()
        own["classes"][:], own["words"][:, :HIDDEN] = 0, 0
        own["classes"][:, -1] = np.log(np.maximum(counts.reshape(CLASSES, MEMBERS).sum(1), 1e-9))
        own["words"][:, -1] = np.log(np.maximum(counts, 1e-9))

    def parts(self) -> dict[str, np.ndarray]:
        """The matrices, as views of ``values``."""
        out, at = {}, 0
        for name, (rows, width) in SHAPES.items():
            out[name] = self.values[at:at + rows * width].reshape(rows, width)
            at += rows * width
        return out

    @staticmethod
    def _hidden(own: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one = np.ones((len(around), 1), np.float32)
        x = np.concatenate([own["read"][around].reshape(len(around), -1), one], 1)
        return x, np.concatenate([np.tanh(x @ own["hidden"].T), one], 1)

    def learn(self, entries: np.ndarray, places: np.ndarray, passes: int, rng: np.random.Generator) -> None:
        """Mask a share of ``places`` in ``entries`` in each pass, and fit the network to what was there."""
        own, squares, at = self.parts(), {}, 0
        for name, (rows, _) in SHAPES.items():
            squares[name] = self.squares[at:at + rows]
            at += rows

        def step(name: str, rows: np.ndarray | slice, slope: np.ndarray) -> None:
            squares[name][rows] += (slope ** 2).mean(1)
            own[name][rows] -= RATE * slope / np.sqrt(squares[name][rows] + 1e-12)[:, None]

        for _ in range(passes):
            masked = rng.permutation(places[rng.random(len(places)) < MASKED])
            for i in range(0, len(masked), BATCH):
                at = masked[i:i + BATCH]
                at = at[np.argsort(entries[at], kind="stable")]
                kind, member = np.divmod(entries[at], MEMBERS)
                around = entries[at[:, None] + _AROUND]
                x, h = self._hidden(own, around)
                error = _softmax(own["classes"] @ h.T)
                error[kind, np.arange(len(at))] -= 1
                back = error.T @ own["classes"]
                step("classes", slice(None), error @ h / len(at))
                found, first = np.unique(kind, return_index=True)
                for k, a, b in zip(found, first, [*first[1:], len(at)], strict=True):
                    rows = slice(k * MEMBERS, (k + 1) * MEMBERS)
                    error = _softmax(own["words"][rows] @ h[a:b].T)
                    error[member[a:b], np.arange(b - a)] -= 1
                    back[a:b] += error.T @ own["words"][rows]
                    step("words", rows, error @ h[a:b] / len(at))
                inner = back[:, :-1] * (1 - h[:, :-1] ** 2)
                back = (inner @ own["hidden"][:, :-1]).reshape(-1, SIZE)
                step("hidden", slice(None), inner.T @ x / len(at))
                rows, to = np.unique(around, return_inverse=True)
                cells = to.reshape(-1, 1) * SIZE + np.arange(SIZE)
                slope = np.bincount(cells.ravel(), back.ravel(), len(rows) * SIZE).reshape(-1, SIZE) / len(at)
                step("read", rows, slope.astype(np.float32))

    def logs(self, entries: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The log-probability of the entry at each of ``places``."""
        own, out = self.parts(), np.zeros(len(places), np.float32)
        kinds = (entries[places] // MEMBERS).astype(np.uint8)
        order = np.argsort(kinds, kind="stable")
        ends = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            for a in range(ends[k], ends[k + 1], TILE):
                some = order[a:min(a + TILE, ends[k + 1])]
                at = places[some]
                _, h = self._hidden(own, entries[at[:, None] + _AROUND])
                classes, members = own["classes"] @ h.T, own["words"][k * MEMBERS:(k + 1) * MEMBERS] @ h.T
                out[some] = (classes[k] - _log_total(classes) - _log_total(members)
                             + members[entries[at] % MEMBERS, np.arange(len(at))])
        return out


@dataclass
class Reader:
    """The network with the words that have entries, by hash."""

    words: np.ndarray
    entries: np.ndarray
    network: Network

    def read(self, data: np.ndarray, offsets: np.ndarray):
        """The word hashes of a block, their rows' offsets, the entries with edges around each row, and the words' places."""
        words, _, _, rows = arrays.words(data, offsets)
        words = words.view(np.int64)
        found = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        places = np.arange(len(words)) + SPAN * np.repeat(np.arange(1, len(rows)), np.diff(rows))
        entries = np.full(len(words) + SPAN * len(rows), EDGE)
        entries[places] = np.where(self.words[found] == words, self.entries[found], 0)
        return words, rows, entries, places


@dataclass
class Model:
    """A trained reader, the table of all words with their counts, and the summed (smoothed) counts of rare ones."""

    reader: Reader
    counts: DataFrame
    rare: float


def _blocks(column: pa.Array, size: int = arrays.BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = arrays.utf8(column)
    for a, b in arrays.blocks(offsets, size):
        yield a, b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]


def count_words(texts: DataFrame) -> DataFrame:
    """How often each ``word`` (by hash) occurs in the only column of ``texts``, as ``total``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in _blocks(batch.column(0), 4 * arrays.BLOCK_BYTES):
                found, n = np.unique(arrays.words(data, offsets)[0].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("total"))


def _round(texts: DataFrame, reader: Reader, passes: int, seed: int) -> None:
    """Train a copy of the network on the texts of each task, and take the average of the copies.

    Rows of a matrix that a task had no use for do not count in their average.
    """
    shared = texts.sparkSession.sparkContext.broadcast(reader)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng = shared.value, np.random.default_rng([seed, TaskContext.get().partitionId()])
        network = Network.__new__(Network)
        network.values, network.squares = own.network.values.copy(), own.network.squares.copy()
        kept, size = [], 0

        def learn() -> None:
            starts = np.cumsum([0] + [len(entries) for entries, _ in kept])
            network.learn(np.concatenate([entries for entries, _ in kept]), np.concatenate(
                [places + start for (_, places), start in zip(kept, starts[:-1], strict=True)]), passes, rng)

        for batch in batches:
            for _, _, data, offsets in _blocks(batch.column(0)):
                kept.append(own.read(data, offsets)[2:])
                size += len(kept[-1][1])
                if size >= TOGETHER:
                    learn()
                    kept, size = [], 0
        if size:
            learn()
        used = (network.squares > own.network.squares).astype(np.float32)
        out = np.concatenate([network.values * np.repeat(used, WIDTHS), network.squares * used, used])
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["copy"])

    add = lambda a, b: a + b
    total = (texts.mapInArrow(run, "copy binary").rdd.map(lambda row: np.frombuffer(row[0], np.float32))
             .treeAggregate(np.float32(0), add, add))
    if np.ndim(total):
        values, squares, used = np.split(total, [WIDTHS.sum(), WIDTHS.sum() + len(WIDTHS)])
        network, wide = reader.network, np.repeat(used, WIDTHS)
        network.values = np.where(wide > 0, values / np.maximum(wide, 1), network.values)
        network.squares = np.where(used > 0, squares / np.maximum(used, 1), network.squares)
    shared.destroy()


def commonest(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` words that occur most often, smaller words first among equals.

    Words are counted by the magnitude of their totals first, a few hundred numbers, so that hardly more than ``n`` are
    sorted, however many partitions hold frequent words.
    """
    level = F.floor(8 * F.log2("total"))
    above, least = 0, None
    for least, words in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        above += words
        if above >= n:
            break
    return counts.where(level >= F.lit(least)).orderBy(F.desc("total"), "word").limit(n)


def train(docs: DataFrame, text: str = "text", passes: int | None = None) -> Model:
    """A model of all texts of ``docs``, read ``passes`` times; by default a small corpus is read more often than a
    large one, until the network has predicted ``LEAST_MASKED`` words or read it ``MOST_PASSES`` times."""
    texts = docs.select(F.col(f"`{text}`").alias("text"))
    counts = materialize(count_words(texts))
    total, kinds = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    top = commonest(counts, ENTRIES - 1).toArrow()
    words, n = top["word"].to_numpy(), top["total"].to_numpy()
    rare = float(total - n.sum() + 0.5 * (kinds - len(n) + 1))
    known = np.zeros(ENTRIES)
    known[0], known[1:len(n) + 1] = rare, n
    order = np.argsort(words)
    reader = Reader(words[order] if len(words) else np.zeros(1, np.int64), order + 1 if len(words) else np.zeros(1, np.int64),
                    Network(known))
    passes = passes or int(np.clip(np.ceil(LEAST_MASKED / max(MASKED * total, 1)), 1, MOST_PASSES))
    for i in range(ROUNDS):
        _round(texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == i), reader, passes, i)
    return Model(reader, counts, rare)


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, summed ``log_probability`` and ``perplexity`` per word.

    Null texts and texts without words have no words, a log-probability of zero and no perplexity. Repeated
    rows stay.
    """
    source = docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    shared = source.sparkSession.sparkContext.broadcast(model.reader)
    names = ["row", "doc_id", "n_words", "logs", "word", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A line for each row, then one for each of its rare words, which still lack their counts."""
        reader, first = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for a, b, data, offsets in _blocks(batch.column(1)):
                words, rows, entries, places = reader.read(data, offsets)
                count, own = np.diff(rows), np.arange(first, first + b - a)
                owner = np.repeat(np.arange(b - a), count)
                logs = np.bincount(owner, reader.network.logs(entries, places), b - a)
                # The word of a row's own line only spreads these lines over the tasks of the join.
                spread = arrays.mix(own.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), batch.column(0).slice(a, b - a), pa.array(count),
                                                  pa.array(logs), pa.array(spread), pa.array(np.zeros(b - a, np.int64))], names)
                rare = np.flatnonzero(entries[places] == 0)
                rare = rare[np.lexsort((words[rare], owner[rare]))]
                new = np.ones(len(rare), bool)
                new[1:] = (np.diff(owner[rare]) != 0) | (words[rare[1:]] != words[rare[:-1]])
                starts = np.flatnonzero(new)
                n, rare = np.diff(np.r_[starts, len(rare)]), rare[starts]
                none = [pa.nulls(len(rare), kind) for kind in (batch.schema[0].type, pa.int64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(own[owner[rare]]), *none, pa.array(words[rare]), pa.array(n)], names)
                first += b - a

    kind = source.schema[0].dataType.simpleString()
    lines = source.mapInArrow(run, f"row long, doc_id {kind}, n_words long, logs double, word long, n long")
    log = F.when(F.col("n") > 0, F.col("n") * F.log((F.coalesce("total", F.lit(0)) + 0.5) / F.lit(model.rare)))
    return (lines.join(model.counts, "word", "left").groupBy("row")
            .agg(F.first("doc_id", ignorenulls=True).alias(doc_id), F.sum("n_words").alias("n_words"),
                 F.sum(F.coalesce("logs", log)).alias("log_probability"))
            .drop("row")
            .withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_probability") / F.col("n_words")))))
