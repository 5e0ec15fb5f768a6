"""Forests and boosted trees for yes-or-no labels, grown level by level from histograms.

Every feature is cut at its quantiles into at most ``BINS`` bins. To split the nodes of a level, the first and second
derivatives of the loss are summed by node, feature and bin, and sums over parts of the rows add up. A table of up to
``SHARED_BYTES`` is therefore sent to all executors, where each task grows models of its own, so that a whole grid and
its folds are fitted in one pass. The rows of a larger table stay where they are, and each level of a tree is one
aggregation over them. Both ways draw the same rows and columns and find the same trees.

A forest draws rows with repetition for each tree and a few columns for each node. What a node draws depends on its
place in the tree alone, so that forests which differ only in their number of trees, their depth or the least rows of a
split are cut off from the same trees. Boosting draws rows and columns once for each tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import materialize, written

BINS = 64
#: The most numbers that the bins of several columns together may have.
CELLS = 4096
#: A level with fewer rows than this for each bin of its nodes is sorted instead of summed by bin.
FEW = 4
#: Sums of up to this many rows of a forest fit beside those of their labels in one number.
WHOLE = 2.0 ** 26
SHARED_BYTES = 256 << 20
#: Trees of a forest that one task grows for one setting and for several, and trees of a large table between two written states.
BLOCK, SEARCHED, WRITTEN = 5, 25, 10
#: Derivatives of boosting are multiples of one over this, so that sums of up to 2**27 of them are exact in any order.
EXACT = 2.0 ** 26
#: Columns, their numbers of bins, and the number of each row that tells its bins in all of them.
Group = tuple[list[int], list[int], np.ndarray]
_POISSON = np.cumsum(np.exp(-1) / np.cumprod(np.r_[1.0, np.arange(1, 12)]))
#: ``number`` is the cut of an inner node and the value of a leaf; ``gain`` is that of each feature.
_MODEL = "place int, feature array<smallint>, number array<double>, gain array<double>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Tree:
    """Nodes in order of their level. A row goes from an inner node to ``left``, or to the one after it if its value
    lies above ``cut``; a leaf has the feature -1. Inner nodes have a value as well, for trees cut off above them."""

    feature: np.ndarray = field(default_factory=lambda: np.full(1, -1))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, int))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    #: The summed second derivative, which is the number of drawn rows in a forest.
    size: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def unsplit(self, least: float) -> Tree:
        """The tree that never splits a node smaller than ``least``."""
        return replace(self, feature=np.where(self.size < least, -1, self.feature))

    def step(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The nodes one level below ``at``; rows in a leaf stay."""
        if x.dtype == np.uint8 and len(self.feature) * BINS <= len(x):
            # Few nodes have a table of where each of their bins goes, which takes less time than comparing.
            nodes = np.arange(len(self.feature))[:, None]
            below = np.where(self.feature[:, None] < 0, nodes, self.left[:, None] + (np.arange(BINS) > self.cut[:, None]))
            return below.ravel().take(at * BINS + x.ravel().take(np.arange(0, x.size, x.shape[1]) + self.feature.take(at)))
        feature = self.feature[at]
        below = self.left[at] + (x[np.arange(len(x)), feature] > self.cut[at])
        return np.where(feature >= 0, below, at)

    def values(self, x: np.ndarray, depths: tuple[int | None, ...] = (None,)) -> list[np.ndarray]:
        """The values of all rows, for the tree cut off at each of ``depths`` (ascending, None for the whole)."""
        at, level, out = np.zeros(len(x), int), 0, []
        for depth in depths:
            while depth is None or level < depth:
                below = self.step(x, at)
                if (below == at).all():
                    break
                at, level = below, level + 1
            out.append(self.value[at])
        return out


@dataclass(frozen=True)
class Setting:
    """How to grow trees: ``depth`` None has no limit; ``columns`` None draws the root of their number per node."""

    boosted: bool
    count: int
    depth: int | None
    min_leaf: float = 1.0
    min_split: float = 2.0
    rate: float = 1.0
    rows: float = 1.0
    columns: float | None = 1.0
    l2: float = 0.0
    seed: int = 42

    @classmethod
    def of(cls, family: str, params: dict) -> Setting:
        if family == "random_forest":
            made = cls(False, params["trees"], params["depth"], params["min_leaf"], params.get("min_split", 2), columns=None)
        else:
            # A leaf needs a summed second derivative of one, as four evenly split rows have.
            made = cls(True, params["rounds"], params["depth"], 1.0, 0.0, params["rate"], params["subsample"],
                       params.get("colsample", 1.0), 1.0 if family == "sampled_boosting" else 0.0)
        if made.count < 1:
            raise ValueError(f"{family} needs at least one tree")
        return made

    def _start(self, place: int) -> np.uint64:
        return np.uint64((self.seed * 1_000_003 + place + 1) * 0x9E3779B97F4A7C15 % 2**64)

    def weights(self, keys: np.ndarray, place: int) -> np.ndarray:
        """How often tree ``place`` draws each row; it depends on the row's key alone."""
        drawn = (_mixed(keys + self._start(place)) >> np.uint64(11)) / 2.0**53
        return (drawn < self.rows).astype(float) if self.boosted else np.searchsorted(_POISSON, drawn).astype(float)

    def drawn_columns(self, place: int, level: int, nodes: int | np.ndarray, features: int) -> np.ndarray:
        """The columns of each node; ``nodes`` is their number, or has a number for each that tells its place in the tree."""
        names = np.arange(nodes, dtype=np.uint64) if isinstance(nodes, int) else nodes
        nodes = len(names)
        if self.columns is None:
            own = _mixed(names + (self._start(place) ^ np.uint64(level << 32)))
            drawn, count = _mixed(own[:, None] + np.arange(features, dtype=np.uint64)), max(1, int(features ** 0.5))
            first = np.argpartition(drawn, count - 1, 1)[:, :count]
            return np.take_along_axis(first, np.take_along_axis(drawn, first, 1).argsort(1), 1)
        drawn = np.random.default_rng([self.seed, place]).permutation(features)[:max(1, round(self.columns * features))]
        return np.broadcast_to(np.sort(drawn), (nodes, len(drawn)))

    def derivatives(self, label: np.ndarray, margin: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.boosted:
            return -label * weight, weight
        p = 1 / (1 + np.exp(-margin))
        return np.rint((p - label) * weight * EXACT) / EXACT, np.rint(p * (1 - p) * weight * EXACT) / EXACT


def histograms(bins: np.ndarray, node: np.ndarray, columns: np.ndarray, *derivatives: np.ndarray) -> np.ndarray:
    """Sums of each of ``derivatives`` by node, drawn column and bin."""
    nodes, drawn = columns.shape
    sums, first, flat = np.empty((len(derivatives), nodes, drawn, BINS)), node * BINS, bins.ravel()
    start = np.arange(0, bins.size, bins.shape[1])
    for i in range(drawn):
        slot = first + flat.take(start + columns[:, i].take(node))
        for out, d in zip(sums, derivatives, strict=True):
            out[:, i] = np.bincount(slot, d, nodes * BINS).reshape(nodes, BINS)
    return sums


def joined(bins: np.ndarray) -> list[Group]:
    """The columns of ``bins`` in groups. Sums by a group's number hold those of all its columns, so that rows are read
    once for each group instead of once for each column."""
    sizes, most, groups = bins.max(0, initial=0).astype(int) + 1, max(BINS, min(len(bins) // BINS, CELLS)), []
    for column in np.argsort(-sizes, kind="stable"):
        own = next((g for g in groups if sizes[g].prod() * sizes[column] <= most), None)
        if own is None:
            groups.append(own := [])
        own.append(column)
    return [(g, sizes[g].tolist(), np.ravel_multi_index(bins[:, g].T, sizes[g]).astype(np.uint16)) for g in groups]


def joined_histograms(groups: list[Group], rows: np.ndarray, node: np.ndarray, nodes: int,
                      columns: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """``histograms`` of some ``rows``, if all nodes have the same ``columns``."""
    sums = np.zeros((2, nodes, sum(len(own) for own, _, _ in groups), BINS))
    for own, sizes, numbers in groups:
        cells = math.prod(sizes)
        slot = node * cells + numbers.take(rows)
        for out, d in zip(sums, (g, h), strict=True):
            found = np.bincount(slot, d, nodes * cells)
            for column, size in zip(own[:-1], sizes, strict=False):
                found = found.reshape(nodes, size, -1)
                out[:, column, :size], found = found.sum(2), found.sum(1)
            out[:, own[-1], :sizes[-1]] = found.reshape(nodes, -1)
    return sums[:, :, columns]


def histograms_below(above: tuple[np.ndarray, np.ndarray], tree: Tree, opened: np.ndarray, columns: np.ndarray,
                     groups: list[Group], at: np.ndarray, drawn: np.ndarray, g: np.ndarray,
                     h: np.ndarray) -> np.ndarray:
    """``joined_histograms`` of the nodes ``opened`` from those ``above``.

    Of two siblings, only the one with fewer rows is summed up; the other has what remains of their parent.
    """
    parents, sums = above
    split = tree.feature[parents] >= 0
    left, pair = tree.left[parents[split]], np.arange(split.sum())
    rows = np.bincount(at, minlength=len(tree.feature))
    fewer = (rows[left + 1] < rows[left]).astype(int)
    node = np.full(len(tree.feature), -1)
    node[left + fewer] = pair
    own = node.take(at)
    used = np.flatnonzero((own >= 0) & drawn)
    small = joined_histograms(groups, used, own[used], len(pair), columns, g[used], h[used])
    both = np.empty((2, len(pair), 2, *small.shape[2:]))
    both[:, pair, fewer], both[:, pair, 1 - fewer] = small, sums[:, split] - small
    return both.reshape(2, -1, *small.shape[2:])[:, opened - left[0]]


def best_splits(sums: np.ndarray, columns: np.ndarray, setting: Setting) -> np.ndarray:
    """For each node: feature, bin, gain, and the sums of both derivatives in the whole node and left of the cut."""
    total = sums[:, :, :1].sum(3, keepdims=True)
    left = sums.cumsum(3)
    worth = lambda s: s[0] ** 2 / np.maximum(s[1] + setting.l2, 1e-12)
    gain = worth(left) + worth(total - left) - worth(total)
    gain[np.minimum(left[1], total[1] - left[1]) < max(setting.min_leaf, 1e-9) - 1e-9] = -1
    gain = gain.reshape(len(columns), -1)
    best, nodes = gain.argmax(1), np.arange(len(columns))
    column, cut = np.divmod(best, BINS)
    return np.stack([columns[nodes, column], cut, gain[nodes, best], *total[:, :, 0, 0], *left[:, nodes, column, cut]])


def best_splits_of_few(bins: np.ndarray, node: np.ndarray, columns: np.ndarray, g: np.ndarray, h: np.ndarray,
                       setting: Setting) -> np.ndarray:
    """The same as ``best_splits`` of ``histograms``, for many nodes of few rows: only bins that hold rows take space.

    ``g`` and ``h`` are the whole numbers of a forest, so that their sums don't depend on the order of rows.
    """
    nodes, drawn = columns.shape
    # One number for slot, weight (below 16) and label sorts faster than an order of rows, and faster still if it is short.
    short = np.uint32 if nodes * drawn * BINS * 32 < 2**32 else np.uint64
    first = ((np.arange(nodes)[:, None] * drawn + np.arange(drawn)) * BINS * 32).astype(short)
    own = bins.ravel().take(np.arange(0, bins.size, bins.shape[1])[:, None] + columns.take(node, 0))
    packed = first.take(node, 0) + own * short(32) + (h * 2 + (g < 0)).astype(short)[:, None]
    packed = np.sort(packed.ravel())
    slot = packed >> short(5)
    last = np.flatnonzero(np.r_[slot[1:] != slot[:-1], True])
    # Running totals of weights, and of those with a label of one in the upper half.
    weights = np.arange(32) // 2
    totals = np.cumsum((weights + (weights * (np.arange(32) % 2) << 32)).take(packed & short(31)))[last]
    sums, slot = np.stack([-(totals >> 32), totals & 0xFFFFFFFF]).astype(float), slot[last].astype(np.int64)
    column = slot // BINS
    # Every node has rows, and each of them has a bin in every drawn column.
    start = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
    before = np.concatenate([np.zeros((2, 1)), sums[:, start[1:] - 1]], 1)
    total = (np.concatenate([before[:, 1:], sums[:, -1:]], 1) - before)
    left, whole = sums - before[:, column], total[:, column]
    worth = lambda s: s[0] ** 2 / np.maximum(s[1] + setting.l2, 1e-12)
    gain = worth(left) + worth(whole - left) - worth(total)[column]
    gain[np.minimum(left[1], whole[1] - left[1]) < max(setting.min_leaf, 1e-9) - 1e-9] = -1
    first = start[::drawn]
    most = np.maximum.reduceat(gain, first)
    at = np.flatnonzero(gain == most[column // drawn])
    best = at[np.searchsorted(at, first)]
    return np.stack([columns[np.arange(nodes), column[best] % drawn], slot[best] % BINS, most, *total[:, ::drawn], *left[:, best]])


def grow(splits: Callable[[Tree, np.ndarray, np.ndarray], np.ndarray], setting: Setting, place: int, features: int) -> Tree:
    """A tree whose levels are split by ``splits``, which gets the tree so far, its open nodes and their columns."""
    tree, opened, level, names = Tree(), np.zeros(1, int), 0, np.ones(1, np.uint64)
    while len(opened) and (setting.depth is None or level < setting.depth):
        columns = setting.drawn_columns(place, level, names, features)
        feature, cut, gain, g, h, left_g, left_h = splits(tree, opened, columns)
        value = lambda g, h: -g / np.maximum(h + setting.l2, 1e-12)
        if level == 0:
            tree.value[:], tree.size[:] = value(g, h), h
        split = (gain > 1e-9) & (h >= setting.min_split)
        inner, first = opened[split], len(tree.feature)
        tree.feature[inner], tree.cut[inner], tree.gain[inner] = feature[split], cut[split], gain[split]
        tree.left[inner] = first + 2 * np.arange(len(inner))
        below_g = np.stack([left_g, g - left_g], 1)[split].ravel()
        below_h = np.stack([left_h, h - left_h], 1)[split].ravel()
        new = [np.full(len(below_g), -1), np.zeros(len(below_g)), np.zeros(len(below_g), int), value(below_g, below_h),
               np.zeros(len(below_g)), below_h]
        old = tree.feature, tree.cut, tree.left, tree.value, tree.gain, tree.size
        tree = Tree(*map(np.concatenate, zip(old, new, strict=True)))
        further = below_h >= max(setting.min_split, 2 * setting.min_leaf) - 1e-9
        if not setting.boosted:
            # Rows of one label gain nothing from a split.
            further &= (below_g < 0) & (below_g > -below_h)
        further = np.flatnonzero(further)
        opened, names = first + further, (names[split, None] * np.uint64(2) + np.arange(2, dtype=np.uint64)).ravel()[further]
        level += 1
    return tree


def grow_here(keys: np.ndarray, label: np.ndarray, bins: np.ndarray, setting: Setting, places: range) -> Iterator[Tree]:
    """Trees grown one after the other on rows in memory."""
    label = label.astype(float)
    margin = np.full(len(label), _base(label.mean() if len(label) else 0.5, setting))
    groups = joined(bins) if setting.boosted else []
    for place in places:
        weight = setting.weights(keys, place)
        if setting.boosted:
            g, h = setting.derivatives(label, margin, weight)
            # Rows that are not drawn go down the tree as well, since their margins change with it.
            at, drawn, above = np.zeros(len(label), int), weight > 0, None

            def splits(tree: Tree, opened: np.ndarray, columns: np.ndarray) -> np.ndarray:
                nonlocal at, above
                if above:
                    at = tree.step(bins, at)
                    sums = histograms_below(above, tree, opened, columns[0], groups, at, drawn, g, h)
                else:
                    used = np.flatnonzero(drawn)
                    sums = joined_histograms(groups, used, at[used], 1, columns[0], g[used], h[used])
                above = opened, sums
                return best_splits(sums, columns, setting)

            tree = grow(splits, setting, place, bins.shape[1])
            margin += setting.rate * tree.value.take(tree.step(bins, at))
        else:
            tree = _grown(bins, label, weight, setting, place)
        yield tree


def _grown(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, setting: Setting, place: int) -> Tree:
    """A tree of a forest; only rows of open nodes are kept."""
    used = np.flatnonzero(weight)
    x, (g, h), at = bins.take(used, 0), setting.derivatives(label[used], label[used], weight[used]), np.zeros(len(used), int)

    def splits(tree: Tree, opened: np.ndarray, columns: np.ndarray) -> np.ndarray:
        nonlocal x, g, h, at
        at = tree.step(x, at)
        node = np.full(len(tree.feature), -1)
        node[opened] = np.arange(len(opened))
        own = node.take(at)
        kept = own >= 0
        if not kept.all():
            kept = np.flatnonzero(kept)
            x, g, h, at, own = x.take(kept, 0), g[kept], h[kept], at[kept], own[kept]
        if len(opened) * BINS * FEW > len(x):
            return best_splits_of_few(x, own, columns, g, h, setting)
        # Both derivatives are whole numbers, so that one sum holds both.
        both = histograms(x, own, columns, h - g * WHOLE)
        labels = np.floor(both / WHOLE)
        return best_splits(np.concatenate([-labels, both - labels * WHOLE]), columns, setting)
    return grow(splits, setting, place, bins.shape[1])


def _base(share: float, setting: Setting) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share))) if setting.boosted else 0.0


def grow_apart(rows: DataFrame, setting: Setting, features: int) -> Iterator[Tree]:
    """The same trees over rows (``key``, ``label``, ``bins``) that stay in Spark: each level is one aggregation."""
    base = _base(rows.agg(F.avg("label")).first()[0] or 0.5, setting)
    state, since = materialize(rows.select("key", "label", "bins", F.lit(base).alias("margin"))), []

    def read(batch: pa.RecordBatch, trees: list[Tree]) -> tuple[np.ndarray, ...]:
        keys, label, margin = (batch.column(c).to_numpy() for c in ("key", "label", "margin"))
        bins = np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(-1, features)
        return keys.view(np.uint64), label, bins, sum((setting.rate * t.values(bins)[0] for t in trees), margin)

    for place in range(setting.count):
        def splits(tree: Tree, opened: np.ndarray, columns: np.ndarray) -> np.ndarray:
            earlier = list(since)

            def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                node = np.full(len(tree.feature), -1)
                node[opened] = np.arange(len(opened))
                for batch in batches:
                    keys, label, bins, margin = read(batch, earlier)
                    at = np.zeros(len(keys), int)
                    while ((below := tree.step(bins, at)) != at).any():
                        at = below
                    weight = setting.weights(keys, place)
                    used = (node[at] >= 0) & (weight > 0)
                    g, h = setting.derivatives(label[used], margin[used], weight[used])
                    sums = histograms(bins[used], node[at[used]], columns, g, h).reshape(2, -1)
                    slot = np.flatnonzero(sums[1])
                    yield pa.RecordBatch.from_arrays([pa.array(slot // (columns.shape[1] * BINS)), pa.array(slot),
                                                      *map(pa.array, sums[:, slot])], ["node", "slot", "g", "h"])

            def pick(found: pa.Table) -> pa.Table:
                node = found["node"][0].as_py()
                sums = np.zeros((2, columns.shape[1] * BINS))
                sums[:, found["slot"].to_numpy() % sums.shape[1]] = found["g"].to_numpy(), found["h"].to_numpy()
                split = best_splits(sums.reshape(2, 1, -1, BINS), columns[node:node + 1], setting)
                return pa.table({"node": [node], "split": [split[:, 0].tolist()]})

            summed = state.mapInArrow(part, "node long, slot long, g double, h double").groupBy("node", "slot").agg(
                F.sum("g").alias("g"), F.sum("h").alias("h"))
            out = np.zeros((7, len(opened)))
            for row in summed.groupBy("node").applyInArrow(pick, "node long, split array<double>").toLocalIterator():
                out[:, row.node] = row.split
            out[0] = out[0].astype(int)
            return out

        tree = grow(splits, setting, place, features)
        yield tree
        if setting.boosted:
            since.append(tree)
        if len(since) == WRITTEN:
            trees = list(since)

            def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(read(batch, trees)[3])], batch.schema.names)
            state, since = materialize(state.mapInArrow(add, state.schema)), []


# ---- models -----------------------------------------------------------------------------------------------------

@dataclass
class TreeModel:
    """Fitted trees, as a table, with the ordered features that they read; cuts are values of the features."""

    family: str
    features: list[str]
    base: float
    rate: float
    table: DataFrame

    @cached_property
    def trees(self) -> list[Tree]:
        """The trees in memory, which scoring needs. An inner node has no value of its own any more."""
        found = self.table.select("place", "feature", "number").toArrow().sort_by("place")
        out = []
        for feature, number in zip(found["feature"], found["number"], strict=True):
            feature, number = feature.values.to_numpy(), number.values.to_numpy()
            # The children of inner nodes follow each other in the order of their parents.
            left = (np.cumsum(feature >= 0) * 2 - 1).astype(np.int32)
            out.append(Tree(feature, np.where(feature >= 0, number, 0.0), left, number, np.zeros(0), np.zeros(0)))
        return out

    def score(self, df: DataFrame, name: str = "p") -> DataFrame:
        """Add the probability ``name`` of a label of one; a missing feature counts as a low one."""
        shared = df.sparkSession.sparkContext.broadcast(self.trees)
        boosted, base, rate = self.family != "random_forest", self.base, self.rate

        @F.pandas_udf("double")
        def probability(x: pd.DataFrame) -> pd.Series:
            trees, values = shared.value, np.nan_to_num(x.to_numpy(float), nan=-np.inf)
            total = base + rate * reduce(np.add, (t.values(values)[0] for t in trees))
            return pd.Series(1 / (1 + np.exp(-total)) if boosted else total / len(trees))
        columns = [F.col(f"`{c}`").cast("double").alias(f"f{i}") for i, c in enumerate(self.features)]
        return df.withColumn(name, probability(F.struct(*columns)))

    def importances(self) -> list[float]:
        """The share of each feature in what all splits gain. The trees themselves stay where they are."""
        gains = self.table.select(F.posexplode("gain")).groupBy("pos").agg(F.sum("col")).collect()
        total = sum(gain for _, gain in gains) or 1.0
        return [gain / total for _, gain in sorted(gains)]

    def save(self, path: str) -> None:
        """Write the trees as a table, and then what else the model needs."""
        self.table.write.mode("overwrite").parquet(f"{path}/trees")
        spark = SparkSession.active()
        spark.createDataFrame([(self.family, self.features, self.base, self.rate, self.table.count())],
                              "family string, features array<string>, base double, rate double, trees int"
                              ).coalesce(1).write.mode("overwrite").json(f"{path}/model")

    @classmethod
    def load(cls, path: str) -> TreeModel:
        spark = SparkSession.active()
        about = spark.read.json(f"{path}/model").first()
        table = spark.read.parquet(f"{path}/trees")
        if (count := table.count()) != about.trees:
            raise ValueError(f"incomplete model at {path}: {count} of {about.trees} trees")
        return cls(about.family, about.features, about.base, about.rate, table)


def _rows(trees: Iterator[tuple[int, Tree]], edges: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Trees over bins as rows of a model's table, whose cuts are values."""
    types = [pa.int32(), pa.list_(pa.int16()), pa.list_(pa.float64()), pa.list_(pa.float64())]
    # A row goes left if its bin is at most the cut, so if its value is at most the upper edge of that bin.
    upper = np.full((len(edges), BINS), np.inf)
    for own, e in zip(upper, edges, strict=True):
        own[:len(e)] = e
    for place, tree in trees:
        inner = tree.feature >= 0
        number = np.where(inner, upper[tree.feature, tree.cut.astype(int)], tree.value)
        gain = np.bincount(tree.feature[inner], tree.gain[inner], len(edges))
        row = [place], [tree.feature.astype(np.int16)], [number], [gain]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types, strict=True)],
                                         ["place", "feature", "number", "gain"])


class Training:
    """A table cut into bins, ready for fitting many models.

    For a search, the table may repeat its rows with a number ``fold`` and a ``role`` ('train' or 'test'). With a ``fold``
    alone, each row is tested in its fold and trains in all others. Without these columns, all rows train.
    """

    def __init__(self, table: DataFrame, features: list[str], label: str = "label", key: str = "game_id",
                 shared_bytes: int = SHARED_BYTES):
        self.features, self.crossed = features, "fold" in table.columns and "role" not in table.columns
        values = [F.coalesce(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(float("-inf"))), F.lit(float("-inf")))
                  for c in features]
        steps = [(i + 1) / BINS for i in range(BINS - 1)]
        cuts = table.agg(*[F.percentile_approx(v, steps, 10_000).alias(f"c{i}") for i, v in enumerate(values)]).first()
        self.edges = edges = [np.unique(c or [0.0]) for c in cuts]
        given = lambda name, other: F.col(name) if name in table.columns else F.lit(other)
        source = table.select(given("fold", 0).cast("int").alias("fold"), (given("role", "train") == "train").alias("trains"),
                              F.xxhash64(key).alias("key"), F.col(label).cast("double").alias("label"),
                              F.array(*values).alias("bins"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column("bins").flatten().to_numpy().reshape(-1, len(edges))
                bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array([b.tobytes() for b in bins], pa.binary())],
                                                 batch.schema.names)
        self.rows = materialize(source.mapInArrow(cut, "fold int, trains boolean, key long, label double, bins binary"))
        self.spark, size = table.sparkSession, self.rows.count() * (len(features) + 12)
        self.shared = self._share() if size <= shared_bytes else None

    def _share(self):
        table = self.rows.toArrow().combine_chunks()
        fold, trains, key, label = (table[c].to_numpy() for c in ("fold", "trains", "key", "label"))
        order = np.lexsort((key, fold))
        bins = np.concatenate([np.frombuffer(c.buffers()[2] or b"", np.uint8) for c in table["bins"].chunks] or [np.zeros(0, np.uint8)])
        bins = bins.reshape(-1, len(self.features))[order]
        return self.spark.sparkContext.broadcast((fold[order].astype(np.int16), trains[order], key.view(np.uint64)[order],
                                                  label[order].astype(np.float32), bins))

    def fit(self, family: str, params: dict) -> TreeModel:
        """A model of all training rows."""
        setting, shared, edges = Setting.of(family, params), self.shared, self.edges
        rows = self.rows.where("trains")
        share = rows.agg(F.avg("label")).first()[0]
        if share is None:
            raise ValueError("there are no rows to learn from")
        if shared is None:
            grown = enumerate(grow_apart(rows, setting, len(self.features)))
            table = self.spark.createDataFrame(pa.Table.from_batches(_rows(grown, edges)), _MODEL)
        else:
            # The trees of a forest don't depend on each other; boosted ones follow one another in one task.
            step = setting.count if setting.boosted else BLOCK
            starts = list(range(0, setting.count, step))

            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                _, trains, keys, label, bins = shared.value
                for first in (i for batch in batches for i in batch.column(0).to_pylist()):
                    places = range(first, min(first + step, setting.count))
                    yield from _rows(zip(places, grow_here(keys[trains], label[trains], bins[trains], setting, places)), edges)
            table = _spread(self.spark, starts).mapInArrow(run, _MODEL)
        return TreeModel(family, self.features, _base(share, setting), setting.rate, written(table))

    def search(self, family: str, grid: list[dict]) -> DataFrame:
        """The accuracy of each setting of ``grid`` (``candidate``: its place) on the test rows of each fold."""
        settings, shared, crossed = [Setting.of(family, p) for p in grid], self.shared, self.crossed
        folds = sorted((r[0] for r in self.rows.select("fold").distinct().collect()), reverse=True)
        if shared is None:
            return self._search_apart(settings, folds)
        # Settings share their trees if they differ only in the number of these, or in where a forest cuts them off.
        groups: dict[tuple, list[int]] = {}
        for i, s in enumerate(settings):
            own = (s.depth, s.min_split) if s.boosted else (0, 0)
            groups.setdefault((*own, s.min_leaf, s.rate, s.rows, s.columns, s.l2), []).append(i)
        # The deepest trees and the latest folds, which often have the most rows, take longest and come first.
        members = [groups[k] for k in sorted(groups, key=lambda k: -(k[0] or 0))]
        work = [(own, fold, places) for own in members for fold in folds for places in _parts([settings[i] for i in own])]

        def rows_of(at: int) -> tuple[np.ndarray, np.ndarray]:
            fold, trains = shared.value[:2]
            return (fold != at, fold == at) if crossed else ((fold == at) & trains, (fold == at) & ~trains)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, _, keys, label, bins = shared.value
            for own, at, places in (work[i] for batch in batches for i in batch.column(0).to_pylist()):
                here, tests = rows_of(at)
                given = keys[here], label[here], bins[here], bins[tests], [settings[i] for i in own], places
                for depth, least, end, total in _totals(*given):
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
                        (own[0], pa.int32()), (at, pa.int32()), (-1 if depth is None else depth, pa.int32()), (least, pa.float64()),
                        (end, pa.int32()), (total.tobytes(), pa.binary()))], ["own", "fold", "depth", "least", "end", "total"])

        def judge(found: pa.Table) -> pa.Table:
            first, at, depth, least = (found[c][0].as_py() for c in ("own", "fold", "depth", "least"))
            label = shared.value[3][rows_of(at)[1]]
            ends = found["end"].to_numpy()
            out, total = [], np.zeros(len(label))
            own = next(m for m in members if m[0] == first)
            for end in np.unique(ends).tolist():
                # Several tasks may have grown the trees up to this number.
                for part in np.flatnonzero(ends == end).tolist():
                    total += np.frombuffer(found["total"][part].as_buffer())
                right = (total >= (0.0 if settings[first].boosted else end / 2)) == label
                out += [(i, at, float(right.mean()) if right.size else None) for i in own
                        if (settings[i].count, -1 if settings[i].depth is None else settings[i].depth, settings[i].min_split) == (end, depth, least)]
            return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.int32(), pa.int32(), pa.float64()), strict=True)],
                            names=["candidate", "fold", "accuracy"])
        totals = _spread(self.spark, range(len(work))).mapInArrow(run, "own int, fold int, depth int, least double, end int, total binary")
        return totals.groupBy("own", "fold", "depth", "least").applyInArrow(judge, "candidate int, fold int, accuracy double")

    def _search_apart(self, settings: list[Setting], folds: list[int]) -> DataFrame:
        rows, width = [], len(self.features)
        for fold in folds:
            own = F.col("fold") == fold
            train, test = (~own, own) if self.crossed else (own & F.col("trains"), own & ~F.col("trains"))
            train, test = materialize(self.rows.where(train)), materialize(self.rows.where(test))
            base = train.agg(F.avg("label")).first()[0]
            for i, setting in enumerate(settings):
                trees = list(grow_apart(train, setting, width))
                least = 0.0 if setting.boosted else len(trees) / 2
                start = _base(base or 0.5, setting)

                @F.pandas_udf("double")
                def total(bins: pd.Series) -> pd.Series:
                    x = np.frombuffer(b"".join(bins), np.uint8).reshape(-1, width)
                    return pd.Series(start + setting.rate * reduce(np.add, (t.values(x)[0] for t in trees)))
                right = (total("bins") >= least).cast("double") == F.col("label")
                rows.append((i, fold, test.agg(F.avg(right.cast("double"))).first()[0]))
        return self.spark.createDataFrame(rows, "candidate int, fold int, accuracy double")


def _parts(settings: list[Setting]) -> list[range]:
    """The trees that each task of a search grows: all of a boosted model, or a part of a forest between two of its sizes."""
    ends = sorted({s.count for s in settings})
    if settings[0].boosted:
        return [range(ends[-1])]
    # Each task sends its sums for every setting, so that more tasks are worth it for one setting only.
    step = BLOCK if len(settings) == 1 else SEARCHED
    return [range(i, min(i + step, end)) for start, end in zip([0, *ends], ends) for i in range(start, end, step)]


def _totals(keys, label, bins, test_bins, settings: list[Setting], places: range) -> Iterator[tuple]:
    """Depth, least rows of a split, number of trees, and what the trees add up to on the test rows since the last number."""
    depths = sorted({s.depth for s in settings}, key=lambda d: (d is None, d))
    splits, ends = sorted({s.min_split for s in settings}), sorted({s.count for s in settings})
    whole = replace(settings[0], depth=depths[-1], min_split=splits[0], count=ends[-1])
    blank = lambda start: np.full((len(splits), len(depths), len(test_bins)), start)
    totals = blank(0.0 if places.start else _base(label.mean(dtype=float) if len(label) else 0.5, whole))
    for n, tree in enumerate(grow_here(keys, label, bins, whole, places), places.start + 1):
        for own, least in zip(totals, splits, strict=True):
            values = tree.unsplit(least).values(test_bins, tuple(depths)) if least > splits[0] else tree.values(test_bins, tuple(depths))
            for total, value in zip(own, values, strict=True):
                total += whole.rate * value
        if n in ends or n == places.stop:
            end = next(e for e in ends if e >= n)
            yield from ((d, s, end, t) for s, own in zip(splits, totals, strict=True) for d, t in zip(depths, own, strict=True))
            totals = blank(0.0)


def _spread(spark: SparkSession, numbers) -> DataFrame:
    """Numbers of work items, dealt out so that each task gets about one."""
    numbers = list(numbers)
    return spark.createDataFrame([(i,) for i in numbers], "item int").repartitionByRange(min(len(numbers), 10_000), "item")
