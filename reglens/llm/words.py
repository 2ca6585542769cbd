"""Words of many texts at once, as NumPy arrays over the texts' bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
LOW_BYTES = np.array([0, *((1 << 8 * k) - 1 for k in range(1, 9))], np.uint64)
#: Which bytes belong to words: all but the white space.
NOT_WHITE = ~np.isin(np.arange(256), [32, *range(9, 14)])
#: Letters and digits of ASCII, and whatever lies beyond ASCII.
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 * (65 <= b <= 90) for b in range(256)], np.uint8)


@dataclass
class Words:
    """The words of a column of texts in order, as places in the texts' bytes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # the number of each text's first word, then the number of all words
    text: np.ndarray  # where each text begins in the bytes, then where the last one ends

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a step; the few very long words are hashed one by one."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        size = self.end - self.start
        found = size.astype(np.uint64) * MIX[1]
        todo, at = np.arange(len(size)), 0
        while len(todo) and at < 64:
            part = eight[self.start[todo] + at] & LOW_BYTES[np.minimum(size[todo] - at, 8)]
            mixed = (found[todo] ^ part) * MIX[0]
            found[todo] = (mixed ^ (mixed >> np.uint64(29))) * MIX[1]
            at += 8
            todo = todo[size[todo] > at]
        for i in todo.tolist():
            found[i] = xxhash.xxh64_intdigest(self.data[self.start[i]:self.end[i]].tobytes())
        return found


def words_of(texts: pa.Array, letters: np.ndarray = NOT_WHITE, lower: bool = False) -> Words:
    """Find the longest runs of ``letters`` in a string or binary column; null texts have none.

    ``lower`` turns A to Z into small letters first, and no others.
    """
    kind = pa.large_binary()
    texts = texts.cast(pa.binary()).cast(kind).fill_null(b"") if len(texts) else pa.array([], kind)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    data = (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[at[0]:at[-1]]
    at = at - at[0]
    data = LOWER[data] if lower else data
    inside = letters[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    start = np.flatnonzero(inside & (before | cut[:-1]))
    end = np.flatnonzero(inside & (after | cut[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, at), at)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on, as far as they reach."""
    n = max(0, len(hashes) - length + 1)
    found = np.zeros(n, np.uint64)
    for k in range(length):
        found = (found ^ hashes[k:k + n]) * MIX[0]
        found ^= found >> np.uint64(31)
    return found
