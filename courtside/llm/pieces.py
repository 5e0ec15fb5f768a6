"""Encode and decode text with a merge-type (BPE) SentencePiece vocabulary.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the piece they would form. The
best pair is merged first (the leftmost on equal scores), which puts its new neighbours on the agenda,
until no pair forms a piece. Characters without a piece of their own become bytes.

No piece joins a character to a following space, nor touches characters that stand only alone in the
vocabulary, so a text falls apart into independent stretches (mostly words). Each is encoded once and
remembered; every newly met stretch of an Arrow batch is also encoded by the sentencepiece library, and a
difference stops the job.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
#: Stretches remembered by each Python worker, and the longest one that is.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 64
#: Score of a pair that forms no piece; scores are negated, so the lowest is merged first.
NEVER = float("inf")


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


class Vocabulary:
    """The pieces and scores of a serialized SentencePiece model of the merge type."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.end = self.library.eos_id()
        self.ids, self.scores, self.bytes_ids, self.texts = {}, {}, {}, []
        for i in range(size):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes_ids[value] = i
                self.texts.append(bytes([value]))
            elif self.library.is_unknown(i):
                self.texts.append(" ⁇ ".encode())
            elif self.library.is_control(i):
                self.texts.append(b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = -self.library.get_score(i)
                self.texts.append(piece.replace(SPACE, " ").encode())
        longer = [piece for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in longer):
            raise ValueError("pieces that go on after a space are not supported")
        joined = re.escape("".join(sorted(set("".join(longer)) - {SPACE})))
        self.stretches = re.compile(f"{SPACE}*[{joined}]+|{SPACE}+|[^{SPACE}{joined}]+").findall
        self.known: dict[str, bytes] = {}
        self.unchecked: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text``, best-scored adjacent pair first.

        The agenda of a word is a plain list of its pairs' scores, faster for a few pairs than a heap.
        """
        if len(text) > REMEMBERED_CHARS:
            return self.merge_long(text)
        symbols, score = list(text), self.scores.get
        agenda = [score(text[i:i + 2], NEVER) for i in range(len(text) - 1)]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            piece = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(piece + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = score(symbols[i - 1] + piece, NEVER)
        return symbols

    def merge_long(self, text: str) -> list[str]:
        """As ``merge``, with the agenda in a heap: the time of long stretches stays near their length."""
        symbols, count, scores = list(text), len(text), self.scores
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        agenda = [(scores[pair], i, pair) for i in range(count - 1) if (pair := text[i:i + 2]) in scores]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == count or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            follower = after[left] = after[right]
            if follower < count:
                before[follower] = left
                if (pair := piece + symbols[follower]) in scores:
                    heappush(agenda, (scores[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + piece) in scores:
                heappush(agenda, (scores[pair], previous, pair))
        return [symbol for symbol in symbols if symbol]

    def _stretch(self, text: str) -> bytes:
        parts = self.stretches(text)
        if len(parts) > 1:
            out = b"".join([self.known.get(s) or self._stretch(s) for s in parts])
        else:
            found: list[int] = []
            for piece in self.merge(text):
                if (i := self.ids.get(piece)) is not None:
                    found.append(i)
                else:
                    found += [self.bytes_ids.get(b, self.library.unk_id()) for b in piece.encode()]
            out = self.unchecked[text] = b"".join([i.to_bytes(4, "little") for i in found])
        if len(text) <= REMEMBERED_CHARS:
            self.known[text] = out
        return out

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the end id, as the bytes of 32-bit integers."""
        known, stretch = self.known, self._stretch
        if not text:
            found = []
        elif "  " in text or SPACE in text or " " in (text[0], text[-1]):
            found = self.stretches(SPACE + text.replace(" ", SPACE))
        else:  # single spaces only: every one begins a stretch
            found = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        return b"".join([known.get(s) or stretch(s) for s in found]) + self.end.to_bytes(4, "little")

    def check(self) -> None:
        """Compare the stretches met since the last call with the sentencepiece library."""
        new = list(self.unchecked)
        # A line break stands alone in front, so that the library's own leading space does not touch the text.
        front = self.library.encode("\n")
        for text, ids in zip(new, self.library.encode(["\n" + s for s in new], num_threads=1), strict=True):
            if ids[:len(front)] != front or np.array(ids[len(front):], np.int32).tobytes() != self.unchecked[text]:
                raise ValueError(f"the sentencepiece library encodes {text[:80]!r} differently")
        self.unchecked.clear()
        if len(self.known) > REMEMBERED:
            self.known.clear()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        texts = self.texts
        data = b"".join([texts[i] for i in ids])
        first = next((i for i in ids if texts[i]), None)
        spaced = first is not None and self.library.id_to_piece(int(first)).startswith(SPACE)
        return data[spaced:].decode("utf-8", "one_mark_per_byte")


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str = "decoded",
           drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the token ids of ``text`` (an end id last) and the text they decode to; leave out the columns ``drop``.

    A null or empty text gives the end id alone and decodes to an empty text. Columns already named like
    the new ones are replaced; all others, and repeated rows, stay as they are.
    """
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    source = docs.select(*[docs[f"`{c}`"] for c in kept])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = kept.index(text)
    passed = [i for i, c in enumerate(kept) if c not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for whole in batches:
            # A few hundred rows at a time: ids and decoded texts take several times the room of the input.
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                coded = [vocabulary.encode(t or "") for t in batch.column(at).to_pylist()]
                vocabulary.check()
                values = np.frombuffer(b"".join(coded), np.int32)
                offsets = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
                texts = [vocabulary.decode(np.frombuffer(c, np.int32).tolist()) for c in coded]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i) for i in passed), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                     pa.array(texts, pa.string())], names=schema.names)

    schema = T.StructType([*(source.schema[i] for i in passed), T.StructField(ids, T.ArrayType(T.IntegerType())),
                           T.StructField(decoded, T.StringType())])
    return source.mapInArrow(run, schema)
