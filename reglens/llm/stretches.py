"""Token ids of many texts at once, put together from those of their stretches.

Stretches lie between single spaces.  For the usual split pattern of byte-level
vocabularies they are also cut where letters, digits, other signs and line breaks
meet, so that a word is the same stretch whatever sign follows it.

Most stretches of a corpus recur.  A worker therefore keeps the ids of those it
has met in flat arrays, looks up all stretches of a batch in one step, and
encodes only the new ones.  What it keeps is bounded in bytes and is dropped when
its task ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reglens.llm.words import MIX, Words, words_of

#: Bytes of ids and their index that a worker keeps.
KEPT_BYTES = 48 << 20
NOT_SPACE = np.arange(256) != 32
BREAK = 4
#: Letters, digits, other signs and white space of ASCII; 0 for spaces and for bytes that tell no kind by themselves.
KINDS = np.array([1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 if 32 < b < 127 else BREAK * (b in b"\t\n\r")
                  for b in range(128)] + [0] * 128, np.uint8)
#: Bytes of the letters A to Z and of those from U+00C0 to U+017F, among which are two other signs.
LATIN = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5])


def _only_letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which stretches have Latin letters alone."""
    other = ~LATIN[data]
    other[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
    before = np.concatenate([[0], np.cumsum(other)])
    return before[start] == before[end]


def _cut(words: Words) -> Words:
    """Cut words where the kind of their signs changes.

    An apostrophe stays with what follows it, as in "'s", and so does white space
    of more than one character.
    """
    kind = KINDS[words.data]
    cut = np.zeros(len(kind), bool)
    cut[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (words.data[:-1] != ord("'"))
    after_break = np.flatnonzero(cut[1:] & (kind[:-1] == BREAK)) + 1
    cut[after_break[~cut[after_break - 1]]] = False
    starts, ends = cut.copy(), np.append(cut, False)
    starts[words.start] = ends[words.end] = True
    start = np.flatnonzero(starts)
    return Words(words.data, start, np.flatnonzero(ends), np.searchsorted(start, words.text), words.text)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, a place of each, and the number of each place's hash among them."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(hashes), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


class StretchEncoder:
    """Encodes texts for split patterns that start a piece at each single space.

    ``encode`` gives the ids of whole texts, as little-endian unsigned 32-bit
    integers.  ``encode_after_space`` does so for texts that each begin with their
    only space.  A text where a space touches other white space, or which has one
    of the ``special`` strings, is encoded as a whole.  ``by_kind`` says that the
    pattern also parts letters, digits, other signs and line breaks.
    ``encode_words``, if given, gets the UTF-8 bytes of Latin words, with the space
    before them if there is one, and gives all their ids and the number of each.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], encode_after_space: Callable[[list[str]], list[bytes]],
                 special: list[str], kept_bytes: int = KEPT_BYTES, by_kind: bool = True,
                 encode_words: Callable[[list[bytes]], tuple[np.ndarray, list[int]]] | None = None):
        self.encode, self.encode_after_space, self.kept_bytes = encode, encode_after_space, kept_bytes
        self.special, self.by_kind, self.encode_words = special, by_kind, encode_words
        self.forget()

    def forget(self) -> None:
        """Drop all ids kept so far."""
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _kept(self, text: str, spaced: bool) -> bool:
        """Whether the ids of a stretch are the same wherever it stands."""
        if self.by_kind and not spaced and text in ("\t", "\n", "\r"):
            return True
        return not (text[-1].isspace() or (spaced and text[0].isspace()))

    def _learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, spaced: np.ndarray) -> None:
        """Add the ids of new stretches; size -1 marks those that depend on what surrounds them."""
        content = data.tobytes()
        place, size = np.zeros(len(keys), np.int64), np.full(len(keys), -1, np.int32)
        found, total = [self.ids], len(self.ids)

        def add(chosen: np.ndarray | list[int], ids: np.ndarray, sizes: list[int]) -> None:
            nonlocal total
            size[chosen] = sizes
            place[chosen] = total + np.cumsum(sizes) - sizes
            found.append(ids)
            total += len(ids)

        word = _only_letters(data, start, end) if self.encode_words else np.zeros(len(keys), bool)
        if word.any():
            add(word, *self.encode_words([content[a:b] for a, b in zip((start - spaced)[word].tolist(), end[word].tolist())]))
        for kind, encode in ((True, self.encode_after_space), (False, self.encode)):
            others = np.flatnonzero((spaced == kind) & ~word)
            texts = {k: content[a:b].decode() for k, a, b in zip(others.tolist(), start[others].tolist(), end[others].tolist())}
            texts = {k: f" {text}" if kind else text for k, text in texts.items() if self._kept(text, kind)}
            if texts:
                ids = encode(list(texts.values()))
                add(list(texts), np.frombuffer(b"".join(ids), "<u4"), [len(i) // 4 for i in ids])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.start, self.size = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.start, place), (self.size, size)))
        self.ids = np.concatenate(found)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many each has; null texts have none."""
        words = words_of(texts, NOT_SPACE)
        words = _cut(words) if self.by_kind else words
        number = np.diff(words.first)
        owner = np.repeat(np.arange(len(texts)), number)
        filled = number > 0
        before = np.concatenate([[0], words.end[:-1]]) if len(words.end) else words.end
        before[words.first[:-1][filled]] = words.text[:-1][filled]
        last = words.text[:-1].copy()
        last[filled] = words.end[words.first[1:][filled] - 1]
        gap = words.start - before
        whole = last < words.text[1:]
        whole[owner[gap > 1]] = True
        for string in self.special:
            whole |= pc.match_substring(texts, string).fill_null(False).to_numpy(zero_copy_only=False)
        keys, first, place = _distinct(words.hashes() ^ np.where(gap == 0, MIX[0], np.uint64(0)))
        if self.ids.nbytes + 20 * len(self.keys) > self.kept_bytes:
            self.forget()
        near = np.searchsorted(self.keys, keys)
        new = near == len(self.keys)
        new[~new] = self.keys[near[~new]] != keys[~new]
        if new.any():
            at = first[new]
            self._learn(keys[new], words.data, words.start[at], words.end[at], gap[at] > 0)
        held = np.searchsorted(self.keys, keys)[place]
        whole[owner[self.size[held] < 0]] = True
        held = held[~whole[owner]]
        size = self.size[held].astype(np.int64)
        joined = self.ids[np.repeat(self.start[held] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        counts = np.bincount(owner[~whole[owner]], size, len(texts)).astype(np.int64)
        if not whole.any():
            return joined, counts
        alone = self.encode(texts.take(pa.array(np.flatnonzero(whole))).to_pylist())
        counts[whole] = [len(ids) // 4 for ids in alone]
        out = np.empty(counts.sum(), "<u4")
        among = np.repeat(whole, counts)
        out[~among], out[among] = joined, np.frombuffer(b"".join(alone), "<u4")
        return out, counts
