"""Fill-in-the-middle texts, made by rearranging compressed frames.

``store`` keeps a text as independent zstandard frames, each with the units (letter runs and single other
characters) and characters up to its end. ``rearrange`` finds the two places to cut at from these counts and
opens only the frames that a cut goes through; all others move as they are. Frames in a row are a valid
zstandard stream, so ``output`` can be written to a file without compressing anything again.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from courtside.llm import arrays

PREFIX, SUFFIX, MIDDLE = (zstandard.ZstdCompressor().compress(m) for m in (b"<P>", b"<S>", b"<M>"))
MARKERS = re.compile(rb"<[PSM]>")
FRAME_BYTES = 1 << 16
FRAMES = "array<struct<data: binary, units: bigint, chars: bigint, inside: boolean>>"
#: Bytes, and whether the frame begins inside a unit; units and characters count from the start of the text.
Frame = tuple[bytes, int, int, bool]

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_LEAD = (_BYTES & 0xC0) != 0x80


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 text at which a letter run or any other character begins."""
    letter, starts = _LETTER[data], _LEAD[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def _replaced(docs: DataFrame, old: str, new: str, run) -> DataFrame:
    """``docs`` without ``old`` and with the columns ``new`` (a schema), which ``run`` makes from each batch."""
    added = T.StructType.fromDDL(new)
    kept = [c for c in docs.columns if c != old and c not in added.names]
    source = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{old}`"])
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [to_arrow_type(f.dataType) for f in added.fields]
        for whole in found:
            # A few hundred rows at a time, as one row may hold a very long text.
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                made = run(batch.column(len(kept)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, made, kinds)], names=schema.names)

    return source.mapInArrow(batches, schema)


def store(docs: DataFrame, text: str = "text", size: int = FRAME_BYTES) -> DataFrame:
    """Replace ``text`` by its ``frames`` of about ``size`` bytes, and ``marked``: whether it holds a marker.

    A null or empty text has no frames. Columns already named like the new ones are replaced.
    """
    def run(column: pa.Array) -> tuple[list, list]:
        data, offsets = arrays.utf8(column)
        pack, frames, marked = zstandard.ZstdCompressor().compress, [], []
        for first, last in arrays.blocks(offsets):
            block = data[offsets[first]:offsets[last]]
            ends = offsets[first:last + 1] - offsets[first]
            starts, lead = unit_starts(block), _LEAD[block]
            starts[ends[:-1][np.diff(ends) > 0]] = True
            for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                own, units, chars, at = [], 0, 0, begin
                while at < end:
                    to = min(at + size, end)
                    while to < end and not lead[to]:
                        to += 1
                    units, chars = units + np.count_nonzero(starts[at:to]), chars + np.count_nonzero(lead[at:to])
                    own.append((pack(block[at:to].tobytes()), units, chars, not starts[at]))
                    at = to
                frames.append(own)
                marked.append(bool(MARKERS.search(block[begin:end])))
        return [[dict(zip(("data", "units", "chars", "inside"), f, strict=True)) for f in own] for own in frames], marked

    return _replaced(docs, text, f"frames {FRAMES}, marked boolean", run)


def cut(frames: list[Frame], unit: int, before: tuple[int, int] = (0, 0)) -> tuple[list[Frame], list[Frame]]:
    """Part frames where ``unit`` (from 0) begins; ``before``: units and characters in front of the first frame."""
    at = bisect_right(frames, unit, key=lambda f: f[1])
    if at == len(frames):
        return frames, []
    data, units, chars, inside = frames[at]
    passed, read = frames[at - 1][1:3] if at else before
    if unit == passed and not inside:
        return frames[:at], frames[at:]
    data = zstandard.ZstdDecompressor().decompress(data)
    starts = unit_starts(view := np.frombuffer(data, np.uint8))
    starts[0] &= not inside
    place = np.flatnonzero(starts)[unit - passed]
    pack = zstandard.ZstdCompressor().compress
    left = (pack(data[:place]), unit, read + int(np.count_nonzero(_LEAD[view[:place]])), inside)
    return [*frames[:at], left], [(pack(data[place:]), units, chars, False), *frames[at + 1:]]


def rearrange(stored: DataFrame, first: Column, second: Column, form: Column) -> DataFrame:
    """Replace ``frames`` by ``prefix_chars``, ``middle_chars`` and ``output``, the frames of the new text.

    The middle lies between the units ``first`` and ``second``. ``form`` says what the output is: ``psm`` for
    <P>prefix<S>suffix<M>middle, ``spm`` for <S>suffix<P>prefix<M>middle, and anything else for the text as it is,
    which has no prefix and middle.
    """
    def run(column: pa.Array) -> tuple[list, list, list]:
        rows = []
        for plan in column.to_pylist():
            frames = [tuple(f.values()) for f in plan["frames"]]
            if plan["form"] not in ("psm", "spm"):
                rows.append((None, None, [f[0] for f in frames]))
                continue
            prefix, rest = cut(frames, plan["first"])
            read = prefix[-1][2] if prefix else 0
            middle, suffix = cut(rest, plan["second"], (plan["first"], read))
            prefix, middle_data, suffix = ([f[0] for f in part] for part in (prefix, middle, suffix))
            front = ([PREFIX, *prefix, SUFFIX, *suffix] if plan["form"] == "psm" else [SUFFIX, *suffix, PREFIX, *prefix])
            rows.append((read, middle[-1][2] - read if middle else 0, [*front, MIDDLE, *middle_data]))
        return tuple(map(list, zip(*rows, strict=True)))

    plan = F.struct("frames", first.alias("first"), second.alias("second"), form.alias("form"))
    return _replaced(stored.withColumn("frames", plan), "frames",
                     "prefix_chars bigint, middle_chars bigint, output array<binary>", run)


def restore(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the text that an output was made of. A stored text with a marker in it has the form ``plain``."""
    if form not in ("psm", "spm"):
        return output
    middle = output.index(MIDDLE)
    other = output.index(SUFFIX if form == "psm" else PREFIX)
    one, two = output[1:other], output[other + 1:middle]
    prefix, suffix = (one, two) if form == "psm" else (two, one)
    return [*prefix, *output[middle + 1:], *suffix]


def digests(made: DataFrame) -> DataFrame:
    """Replace ``output`` by the SHA-256 of its text and of the text restored from it, read frame by frame."""
    def digest(frames: list[bytes]) -> str:
        total, unpack = hashlib.sha256(), zstandard.ZstdDecompressor().decompress
        for frame in frames:
            total.update(unpack(frame))
        return total.hexdigest()

    def run(column: pa.Array) -> tuple[list, list]:
        rows = column.to_pylist()
        return [digest(r["output"]) for r in rows], [digest(restore(**r)) for r in rows]

    return _replaced(made.withColumn("output", F.struct("output", "form")), "output",
                     "output_sha256 string, restored_sha256 string", run)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: str = "1",
                   plain: int = 10, suffix_first: int = 20, size: int = FRAME_BYTES) -> DataFrame:
    """Give every row its text in a fill-in-the-middle form, chosen by a hash of ``seed`` and its id.

    ``plain`` percent of the texts stay as they are, as do empty and null ones and those with a marker in them; of
    the others, ``suffix_first`` percent begin with the suffix (``spm``), the rest with the prefix (``psm``). The
    two cuts fall on any units with equal chance, also on the same one. Returns the id, ``n`` (units), ``form`` and
    the columns of ``rearrange``. Rows with equal ids and texts get equal results; a null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    stored = store(docs.select(docs[f"`{doc_id}`"].alias("id"), docs[f"`{text}`"].alias("text")), size=size)
    planned = stored.select("id", F.coalesce(F.get("frames", F.size("frames") - 1)["units"], F.lit(0)).alias("n"),
                            F.when((F.size("frames") == 0) | F.col("marked") | (draw(2) % 100 >= 100 - plain), "plain")
                            .when(draw(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"), "frames")
    places = [draw(i) % (F.col("n") + 1) for i in range(2)]
    made = rearrange(planned, F.least(*places), F.greatest(*places), F.col("form"))
    return made.withColumnRenamed("id", doc_id)
