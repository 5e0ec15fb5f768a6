"""Which of many phrases stand in each of many texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD = np.dtype("<u8")


def phrases_within(texts: pa.Array, phrases: list[str], numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and the number of a phrase inside it, in ascending order and each pair once.

    Phrases aren't empty, and several may have the same number. One pass over the bytes of all texts finds the few places
    where any phrase may begin, and only these are compared, eight bytes at a time. So the time hardly depends on how many
    phrases there are.
    """
    names = [p.encode() for p in phrases]
    size, numbers = np.array([len(n) for n in names], int), np.array(numbers, int)
    if not len(texts) or not names:
        return np.zeros(0, int), np.zeros(0, int)
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    width = -(-size.max() // 8) * 8
    own = texts.buffers()[2]
    data = np.concatenate([np.frombuffer(own, np.uint8)[ends[0]:ends[-1]] if own else np.zeros(0, np.uint8), np.zeros(width + 8, np.uint8)])
    ends = ends - ends[0]
    # The eight bytes from each place on, and the phrases in the same form with masks for what lies behind their end.
    words = np.ndarray(ends[-1] + width, WORD, data, strides=(1,))
    parts = np.frombuffer(b"".join(n.ljust(width, b"\0") for n in names), WORD).reshape(len(names), -1)
    masks = np.frombuffer(b"".join((b"\xff" * len(n)).ljust(width, b"\0") for n in names), WORD).reshape(len(names), -1)

    # Five bits of each of the first three bytes tell most places apart. A shorter phrase may go on with any byte.
    begins = np.zeros((32, 32, 32), bool)
    for name in names:
        begins[(..., *(b & 31 for b in reversed(name[:3])))] = True
    low = (data[:ends[-1] + 2] & 31).astype(np.uint16)
    places = np.flatnonzero(begins.ravel()[low[:-2] | low[1:-1] << 5 | low[2:] << 10])
    found = []
    for mask in np.unique(masks[:, 0]):
        alike = np.flatnonzero(masks[:, 0] == mask)
        alike = alike[parts[alike, 0].argsort()]
        here, keys = words[places] & mask, parts[alike, 0]
        first = np.searchsorted(keys, here)
        hit = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == here)
        while len(hit):  # several phrases may begin alike
            found.append(np.stack([places[hit], alike[first[hit]]]))
            first[hit] += 1
            hit = hit[first[hit] < len(keys)]
            hit = hit[keys[first[hit]] == here[hit]]
    place, phrase = np.concatenate([np.zeros((2, 0), int), *found], 1)
    for i in range(1, parts.shape[1]):
        same = words[place + 8 * i] & masks[phrase, i] == parts[phrase, i]
        place, phrase = place[same], phrase[same]
    text = np.searchsorted(ends, place, "right") - 1
    # Texts follow each other without a gap, and a phrase that reaches over the end of one is in none.
    whole = place + size[phrase] <= ends[text + 1]
    return np.divmod(np.unique(text[whole] * (numbers.max() + 1) + numbers[phrase[whole]]), numbers.max() + 1)
