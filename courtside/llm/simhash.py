"""Near-duplicate groups by SimHash, found by letting the neighbourhoods of fingerprints meet half-way.

Two 64-bit fingerprints that differ in at most three bits share a variant half-way between them: one of
them reaches it by changing at most one bit, the other by at most two. Each fingerprint therefore emits
itself and its one-bit variants; those with an even number of ones also emit two-bit variants. (One of two
fingerprints at an odd distance is even, and two at an even distance of two meet at one bit each.) Of any
three differing bits two lie in the same half of the fingerprint, so the pairs of one half are enough.

The shuffle is keyed by a few fixed bits of the variants. Variants that agree in them travel as one row and
are written out only where they meet, which moves a sixth of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.components import components
from courtside.session import materialize

SEED = 42
#: Bits of a variant that key the shuffle: 12 of each half.
KEY = sum(1 << i for half in (0, 32) for i in range(half, half + 12))
#: Variants laid out at once, unless one value of the key alone holds more.
VARIANTS = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(row), SEED) for row in rows], ">u8")
    ones = sum(np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0)
               for i in range(0, len(hashes), 4096))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Replace ``text`` by the 64 bits of its fingerprint, as the signed long ``fingerprint``."""
    kept = [c for c in docs.columns if c not in (text, "fingerprint")]
    source = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{text}`"].alias("text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(len(kept))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(marks.view(np.int64))], names=schema.names)

    return source.mapInArrow(run, schema)


def _variant_masks(radius: int) -> dict[int, np.ndarray]:
    """Bits to change, by the part of them that the shuffle key sees."""
    bits = [1 << i for i in range(64)]
    masks = [0, *bits]
    if radius == 2:
        masks += [a | b for half in (bits[:32], bits[32:]) for a, b in combinations(half, 2)]
    seen: dict[int, list[int]] = {}
    for mask in masks:
        seen.setdefault(mask & KEY, []).append(mask)
    return {key: np.array(own, np.uint64) for key, own in seen.items()}


def _meet(marks: np.ndarray, keys: np.ndarray, masks: list[dict[int, np.ndarray]], distance: int) -> np.ndarray:
    """Links between fingerprints with a common variant, as rows of two; ``keys``: which variants each shows here."""
    changed, even = (marks ^ keys) & np.uint64(KEY), np.bitwise_count(marks) % 2 == 0
    variants, owners = [], []
    for change in np.unique(changed):
        for parity, own in enumerate(masks):
            rows = np.flatnonzero((changed == change) & (even == bool(parity)))
            if len(rows) and int(change) in own:
                variants.append((marks[rows, None] ^ own[int(change)]).ravel())
                owners.append(np.repeat(marks[rows], len(own[int(change)])))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    first = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]])
    group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(variants)]))
    # Everything that reaches a variant links to one fingerprint at most one bit away from it; without
    # such a one, all are two bits away, and those that are near enough to each other meet elsewhere.
    near = np.where(np.bitwise_count(owners ^ variants) <= 1, owners, np.uint64(2**64 - 1))
    centre = np.minimum.reduceat(near, first)[group]
    found = (centre != owners) & (np.bitwise_count(centre ^ owners) <= distance)
    return np.unique(np.stack([owners[found], centre[found]], 1), axis=0)


def links(marks: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` at most ``distance`` (2 or 3) bits apart.

    Not every such pair is linked directly, but every such pair is connected.
    """
    if distance not in (2, 3):
        raise ValueError("the variants emitted here serve distances of 2 and 3")
    masks = [_variant_masks(1), _variant_masks(distance - 1)]
    odd, even = ([F.lit(m - (1 << 64) if m >> 63 else m) for m in own] for own in masks)
    shown = (marks.select("fingerprint")
             .withColumn("change", F.explode(F.when(F.bit_count("fingerprint") % 2 == 0, F.array(*even))
                                             .otherwise(F.array(*odd))))
             .select("fingerprint", F.col("fingerprint").bitwiseAND(F.lit(KEY)).bitwiseXOR(F.col("change")).alias("key")))

    # Variants of one row: by the number of ones being even, and the key bits changed.
    sizes = np.array([[max((len(m) for k, m in own.items() if k.bit_count() == n), default=0) for n in range(3)]
                      for own in masks])

    def out(rows: np.ndarray) -> pa.RecordBatch:
        found = _meet(rows[0], rows[1], masks, distance).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.uint64)
        for batch in batches:
            held = np.concatenate([held, [c.to_numpy().view(np.uint64) for c in batch.columns]], 1)
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(held[1].view(np.int64), held[1, -1:].view(np.int64)[0])) if held.size else 0
            yield from map(out, _between_keys(held[:, :whole], sizes))
            held = held[:, whole:]
        yield from map(out, _between_keys(held, sizes))

    return shown.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def _between_keys(rows: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Cut rows sorted by key into parts of about ``VARIANTS`` variants that hold whole keys."""
    if not rows.size:
        return
    even = np.bitwise_count(rows[0]) % 2 == 0
    total = np.cumsum(sizes[even.astype(int), np.bitwise_count((rows[0] ^ rows[1]) & np.uint64(KEY))])
    starts = np.flatnonzero(np.r_[True, rows[1, 1:] != rows[1, :-1]])
    cuts = np.unique((total[starts] // VARIANTS), return_index=True)[1]
    for first, last in zip(starts[cuts], [*starts[cuts[1:]], rows.shape[1]], strict=True):
        yield rows[:, first:last]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3, also: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: its id, its ``fingerprint``, and as ``component_id`` the smallest id it is linked to.

    Rows link when their fingerprints differ in at most ``distance`` bits, and groups are the connected
    components of these links; ``group`` tells them apart even where rows share ids. Texts that are null or
    without words all have the fingerprint zero and link like any others. A null id never becomes a group's id
    unless the whole group has none. Repeated rows stay. Of other columns, those named in ``also`` are kept.
    """
    columns = [F.col(f"`{c}`") for c in also]
    marked = materialize(fingerprints(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), *columns,
                                                  F.col(f"`{text}`").alias("text")), shingle=shingle))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = components(links(distinct, distance))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "group").select("fingerprint", "group", "component_id")
    return marked.join(named, "fingerprint").select(F.col("doc_id").alias(doc_id), *columns, "fingerprint",
                                                    "component_id", "group")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                distance: int = 3) -> DataFrame:
    """The row with the smallest id of each group of near duplicates; repeated rows count as duplicates."""
    own = docs.withColumns({"_row": F.xxhash64(doc_id, text), "_check": F.xxhash64(text, doc_id)})
    groups = near_duplicates(own, doc_id, text, shingle, distance, also=("_row", "_check"))
    chosen = groups.groupBy("group").agg(F.min(F.struct(F.isnull(doc_id), doc_id, "_row", "_check")).alias("first"))
    return (own.join(chosen.select("first._row", "first._check"), ["_row", "_check"], "left_semi")
            .dropDuplicates(["_row", "_check"]).select(*docs.columns))
