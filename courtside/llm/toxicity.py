"""Score documents for toxicity with a small recurrent network over windows of words.

Each word enters as a vector of its own and the mean of the vectors of its character triples, so that unseen
forms of an insult resemble known ones. Two gated recurrent layers read a window from both ends, attention
pools their states, and the most toxic of all overlapping windows decides the document. Training and scoring
are array operations; only a bounded sample of labelled documents ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm import arrays

WINDOW, STRIDE = 32, 16
WORD_BITS, TRIPLE_BITS, SIZE, HIDDEN = 14, 12, 8, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The words of a block of texts as buckets, with the character triples of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        parts, words = [], 0
        for first, last in arrays.blocks(offsets):
            at = offsets[first]
            *own, starts, ends, rows = self._of_block(data[at:offsets[last]], offsets[first:last + 1] - at)
            parts.append((*own, starts + at, ends + at, rows[1:] + words))
            words += len(starts)
        self.buckets, self.triples, self.starts, self.ends, rows = (
            np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64) for _ in range(5))
        self.rows = np.r_[0, rows]

    @staticmethod
    def _of_block(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes, starts, ends, rows = arrays.words(data, offsets)
        own = np.where(arrays.IN_WORD, arrays.LOWER, 0)[data].astype(np.uint32)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[starts], after[ends - 1] = 0, 0
        key = (before | own << np.uint32(8) | after << np.uint32(16)) * np.uint32(2654435761)
        triples = (key >> np.uint32(32 - TRIPLE_BITS)).astype(np.int32)
        triples[own == 0] = 1 << TRIPLE_BITS  # the last row of the table stays zero
        return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32), triples, starts, ends, rows

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Words of all overlapping windows (-1: none), and the row of each window."""
        count = np.diff(self.rows)
        per_row = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
        row = np.repeat(np.arange(len(count)), per_row)
        step = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        words = (self.rows[row] + step * STRIDE)[:, None] + np.arange(WINDOW)
        words[words >= self.rows[row + 1][:, None]] = -1
        return words, row


class Network:
    """Bidirectional gated recurrent layers with attention pooling, and their training by Adam."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"word": scaled(1 << WORD_BITS, SIZE) * 3, "triple": scaled((1 << TRIPLE_BITS) + 1, SIZE) * 6,
                  "attend": scaled(2 * HIDDEN, HIDDEN), "focus": scaled(HIDDEN, 1), "out": scaled(2 * HIDDEN, 1),
                  "bias": np.full(1, -1, np.float32)}
        for side in "fb":
            self.p |= {f"{side}x": scaled(2 * SIZE, 3 * HIDDEN), f"{side}h": scaled(HIDDEN, 3 * HIDDEN),
                       f"{side}0": np.zeros(3 * HIDDEN, np.float32)}
        self.p["triple"][-1] = 0
        self.slope, self.shift, self.floor = 1.0, 0.0, -10.0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def inputs(self, words: Words, first: int, last: int) -> np.ndarray:
        """The vectors of some of the words."""
        starts, ends = words.starts[first:last], words.ends[first:last]
        triples = np.add.reduceat(self.p["triple"][words.triples[starts[0]:ends[-1]]], starts - starts[0], axis=0)
        return np.concatenate([self.p["word"][words.buckets[first:last]],
                               triples / (ends - starts)[:, None].astype(np.float32)], 1)

    def _read(self, side: str, given: np.ndarray, real: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word, for windows of projected words ``given`` (word, window, gate)."""
        state = np.zeros((given.shape[1], HIDDEN), np.float32)
        states = np.empty((len(given), *state.shape), np.float32)
        for t in range(len(given)) if side == "f" else reversed(range(len(given))):
            own = state @ self.p[f"{side}h"]
            gates = _sigmoid(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN] * real[t], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, state, gates, own[:, 2 * HIDDEN:], new))
            state = states[t] = state + update * (new - state)
        return states

    def logits(self, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit for each window of words."""
        at, real = windows.T, (windows.T >= 0)[:, :, None].astype(np.float32)
        kept = {side: [] if keep is not None else None for side in "fb"}
        given = inputs[at]
        states = np.concatenate([self._read(side, given @ self.p[f"{side}x"] + self.p[f"{side}0"], real, kept[side])
                                 for side in "fb"], 2)
        looked = np.tanh(states @ self.p["attend"])
        weights = np.exp(looked @ self.p["focus"]) * real
        weights /= weights.sum(0)
        pooled = (weights * states).sum(0)
        if keep is not None:
            keep |= kept | {"at": at, "real": real, "states": states, "looked": looked, "weights": weights,
                            "pooled": pooled}
        return (pooled @ self.p["out"])[:, 0] + self.p["bias"][0]

    def all_logits(self, words: Words, windows: np.ndarray, at_once: int = 1024) -> np.ndarray:
        """Logits of any number of windows in text order, in parts that fit the processor's cache."""
        out = [np.zeros(0, np.float32)]
        for part in (windows[i:i + at_once] for i in range(0, len(windows), at_once)):
            first = part[0, 0]
            out.append(self.logits(self.inputs(words, first, part[-1].max() + 1), np.where(part < 0, -1, part - first)))
        return np.concatenate(out)

    def learn(self, words: Words, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step against the cross-entropy of a batch of windows."""
        used, place = np.unique(windows, return_inverse=True)
        place = place.reshape(windows.shape) - (used[0] < 0)
        used = used[used >= 0]
        length = words.ends[used] - words.starts[used]
        first = np.cumsum(length) - length
        letters = words.triples[np.repeat(words.starts[used] - first, length) + np.arange(length.sum())]
        mean = np.add.reduceat(self.p["triple"][letters], first, axis=0) / length[:, None].astype(np.float32)
        inputs = np.concatenate([self.p["word"][words.buckets[used]], mean], 1)

        k: dict = {}
        error = ((_sigmoid(self.logits(inputs, place, k)) - labels) / len(labels)).astype(np.float32)[:, None]
        g = {"out": k["pooled"].T @ error, "bias": error.sum(0)}
        pooled = error @ self.p["out"].T
        share = (pooled * k["states"]).sum(2, keepdims=True)
        focus = k["weights"] * (share - (k["weights"] * share).sum(0))
        looked = focus @ self.p["focus"].T * (1 - k["looked"] ** 2)
        g["focus"] = np.einsum("twh,two->ho", k["looked"], focus)
        g["attend"] = np.einsum("tws,twh->sh", k["states"], looked)
        states = k["weights"] * pooled + looked @ self.p["attend"].T
        back = np.zeros_like(inputs)
        for i, side in enumerate("fb"):
            ahead = np.zeros((windows.shape[0], HIDDEN), np.float32)
            given = np.zeros((WINDOW, len(windows), 3 * HIDDEN), np.float32)
            recurrent = np.zeros_like(self.p[f"{side}h"])
            for t, state, gates, own, new in reversed(k[side]):
                ahead = ahead + states[t, :, i * HIDDEN:(i + 1) * HIDDEN]
                update, reset, real = gates[:, :HIDDEN], gates[:, HIDDEN:], k["real"][t]
                tanh = ahead * real * update * (1 - new ** 2)
                given[t] = np.concatenate([ahead * real * (new - state) * update * (1 - update),
                                           tanh * own * reset * (1 - reset), tanh], 1)
                inner = given[t].copy()
                inner[:, 2 * HIDDEN:] *= reset
                recurrent += state.T @ inner
                ahead = ahead * (1 - real * update) + inner @ self.p[f"{side}h"].T
            flat, at = given.reshape(-1, 3 * HIDDEN), k["at"].ravel()
            per_word = _sums(at[at >= 0], flat[at >= 0], len(inputs))
            g |= {f"{side}h": recurrent, f"{side}0": flat.sum(0), f"{side}x": inputs.T @ per_word}
            back += per_word @ self.p[f"{side}x"].T
        g["word"] = _sums(words.buckets[used], back[:, :SIZE], 1 << WORD_BITS)
        g["triple"] = _sums(letters, np.repeat(back[:, SIZE:] / length[:, None], length, axis=0), len(self.p["triple"]))
        g["triple"][-1] = 0

        self.steps += 1
        for name, slope in g.items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            self.p[name] -= (rate * mean / (1 - 0.9 ** self.steps)
                             / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-6)).astype(np.float32)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The largest window logit of each text of a block; the lowest known one for texts without words."""
        words = Words(data, offsets)
        windows, row = words.windows()
        out = np.full(len(offsets) - 1, self.floor)
        if len(row):
            logits = self.all_logits(words, windows)
            first = np.flatnonzero(np.r_[True, np.diff(row) > 0])
            out[row[first]] = np.maximum.reduceat(logits, first)
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.documents(data, offsets) + self.shift, -30, 30)))


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of ``values`` that share a place."""
    return np.stack([np.bincount(at, column, size) for column in values.T], 1).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, steps: int = 300, batch: int = 512, rounds: int = 3) -> Network:
    """Fit a network to texts of which only the whole is labelled.

    At first every window has its document's label. Then, in rounds, a toxic document vouches only for its
    most toxic window and for those that the network is sure of, and the clean windows that look most toxic
    come up more often. A fifth of the texts is kept out of the
    steps and fixes the scale of the scores. Without texts of both kinds all scores are the toxic share.
    """
    net, toxic = Network(), np.asarray(toxic, np.float32)
    if len(set(toxic.tolist())) < 2:
        net.slope, net.shift = 0.0, 30.0 if toxic.sum() else -30.0
        return net
    data, offsets = arrays.utf8(pa.array(texts, pa.large_string()))
    words = Words(data, offsets)
    windows, row = words.windows()
    kept_out = np.arange(len(texts)) % 5 == 4
    rng = np.random.default_rng(7)
    sure = toxic[row] > 0
    for turn in range(rounds):
        if turn:
            logits = net.all_logits(words, windows)
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, row, logits)
            sure = (toxic[row] > 0) & ((logits == best[row]) | (logits > 1))
        good, bad = (np.flatnonzero(x & ~kept_out[row]) for x in (sure, toxic[row] == 0))
        if not len(good) or not len(bad):
            break
        hard = bad[np.argsort(-logits[bad])[:max(1, len(bad) // 20)]] if turn else bad
        for step in range(steps // rounds):
            pick = np.r_[rng.choice(good, batch // 4), rng.choice(hard, batch // 4), rng.choice(bad, batch // 2)]
            labels = np.r_[np.ones(batch // 4), np.zeros(batch - batch // 4)]
            net.learn(words, windows[pick], labels, 0.02 * (1 - 0.9 * (turn * steps / rounds + step) / steps))
    logits = np.full(len(texts), np.nan)
    for first, last in arrays.blocks(offsets):
        logits[first:last] = net.documents(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
    net.floor = float(logits.min())
    scale = kept_out if len(set(toxic[kept_out].tolist())) == 2 else np.full(len(texts), True)
    net.slope, net.shift = _logistic(logits[scale], toxic[scale])
    return net


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities: Newton steps, shortened until they improve the fit."""
    columns, start = np.stack([x, np.ones_like(x)], 1), np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        z = columns @ w
        return float((np.logaddexp(0, z) - y * z).sum() + ridge * ((w - start) ** 2).sum() / 2)

    w = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ w, -30, 30)))
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + ridge * np.eye(2)
        step = np.linalg.solve(curve, columns.T @ (p - y) + ridge * (w - start))
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step /= 2
        w = w - step
    return float(w[0]), float(w[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int], doc_id: str = "doc_id",
                    text: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``most[label]`` documents of each label, picked by a hash of their ids."""
    rows = labels.where(F.col(label).isin(*most)).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    rows = rows.dropDuplicates(["id"])
    picked = None
    for value, count in most.items():
        part = rows.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(count)
        picked = part if picked is None else picked.union(part)
    # As many rows as ``most`` allows, so every task can hold them.
    found = docs.join(F.broadcast(picked), docs[doc_id] == F.col("id")).select("id", "label", docs[text]).toArrow()
    order = np.argsort(found["id"].to_numpy(), kind="stable")
    return [t or "" for t in found[2].take(order).to_pylist()], found["label"].to_numpy()[order]


def score(docs: DataFrame, net: Network, text: str = "text", name: str = "score",
          drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the toxicity of ``text`` between 0 and 1, replacing a column of that name; leave out the columns ``drop``.

    Null texts and texts without words get the lowest score known from training. Repeated rows stay.
    """
    kept = [c for c in docs.columns if c != name]
    source = docs.select(*[docs[f"`{c}`"] for c in kept])
    passed = [i for i, c in enumerate(kept) if c not in drop]
    schema = T.StructType([*(source.schema[i] for i in passed), T.StructField(name, T.DoubleType())])
    shared, at = docs.sparkSession.sparkContext.broadcast(net), kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column(at))
            scores = [shared.value.scores(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                      for a, b in arrays.blocks(offsets, arrays.BLOCK_BYTES // 2)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in passed), pa.array(np.concatenate([np.zeros(0), *scores]))],
                names=schema.names)

    return source.mapInArrow(run, schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))
