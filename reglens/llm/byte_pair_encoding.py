"""Byte-pair encoding and decoding with a published vocabulary.

A text is cut into pieces by the vocabulary's split pattern.  Within a piece the
byte symbols form a doubly linked list, and a priority queue holds the merge
rank of every neighbouring pair; the best pair merges, its new neighbours enter
the queue, and entries whose symbols have changed meanwhile are skipped.
Decoding concatenates the byte strings of the ids.

Most words of a corpus recur, so a worker keeps the ids of those it has seen while
its task lasts, within a fixed number of bytes.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.llm.batches import binaries, small, tidy
from reglens.llm.stretches import StretchEncoder

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of byte-level vocabularies: contractions, then letters, numbers and other signs with one space before.
PIECES = regex.compile(rf"'(?:[stmd]|re|ve|ll)| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                       rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Pieces whose ids a worker keeps beside those of whole stretches.
KEPT_PIECES = 100_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file in the ``tokenizers`` JSON format.

    Special tokens written out in a text get their own id, as that library does
    by default.  Ids travel as little-endian unsigned 32-bit integers.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.byte_ids = [vocab[letters[b]] for b in range(256)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        bytes_of = {letter: b for b, letter in letters.items()}
        self.strings = {i: bytes(bytes_of[c] for c in token) for token, i in vocab.items()
                        if all(c in bytes_of for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                             or r"(?!)")
        self.pieces: dict[str, bytes] = {}
        self.stretches = StretchEncoder(lambda texts: [self.encode(t or "") for t in texts],
                                        lambda texts: [self._plain(t) for t in texts], list(self.special))

    def _piece(self, piece: str) -> bytes:
        if piece not in self.pieces:
            if len(self.pieces) >= KEPT_PIECES:
                self.pieces.clear()
            ids = self.merge(piece.encode())
            self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return self.pieces[piece]

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece, merging the pair of lowest rank (leftmost first) until none is left."""
        ids, n, ranks, merged = [self.byte_ids[b] for b in piece], len(piece), self.ranks, self.merged
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        # An entry holds a rank and the place of the pair's left symbol in one number.
        queue = [rank * n + i for i, pair in enumerate(zip(ids, ids[1:])) if (rank := ranks.get(pair, -1)) >= 0]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if j < 0 or ranks.get((ids[i], ids[j])) != rank:
                continue
            new, k = merged[rank], after[j]
            ids[i], ids[j], after[i], after[j] = new, -1, k, -1
            if k >= 0:
                before[k] = i
                if (rank := ranks.get((new, ids[k]), -1)) >= 0:
                    heappush(queue, rank * n + i)
            if (h := before[i]) >= 0 and (rank := ranks.get((ids[h], new), -1)) >= 0:
                heappush(queue, rank * n + h)
        return [i for i in ids if i >= 0]

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self._piece, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if self.special_pattern.search(text):
            out, at = [], 0
            for found in self.special_pattern.finditer(text):
                out += [self._plain(text[at:found.start()]), self.special[found[0]].to_bytes(4, "little")]
                at = found.end()
            return b"".join([*out, self._plain(text[at:])])
        return self._plain(text)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def codec_from(name: str) -> BytePairCodec:
    """The codec of a vocabulary file that Spark has sent to this worker.

    Each task builds its own, which takes a fraction of a second: workers outlive
    their tasks, and would keep it in memory beside the work of later stages.
    """
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BytePairCodec(file.read())


def _send(docs: DataFrame, vocabulary: str) -> str:
    """Send the vocabulary file to every executor and return the name it has there."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    return vocabulary.rstrip("/").rpartition("/")[2]


def _replaced(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns.values()], [*kept, *columns])


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its ids (binary, little-endian unsigned 32-bit integers).

    A null text counts as empty and has no ids.  All other columns and repeated
    rows stay as they are; a column that has the name ``ids`` already is replaced.
    """
    name = _send(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_from(name)
        for batch in small(batches):
            found, counts = codec.stretches.encode_texts(batch.column("_text"))
            yield _replaced(batch.drop_columns(["_text"]), {ids: binaries(found, 4 * np.cumsum(counts))})

    rows = docs.withColumnRenamed(text, "_text").drop(ids)
    schema = rows.drop("_text").withColumn(ids, F.lit(b"")).schema
    return rows.mapInArrow(tidy(run), schema)


def decode(rows: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace the column of ids by the text they stand for; null ids count as none."""
    name = _send(rows, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_from(name)
        for batch in small(batches):
            found = pa.array([codec.decode(i or b"") for i in batch.column("_ids").to_pylist()], pa.string())
            yield _replaced(batch.drop_columns(["_ids"]), {text: found})

    rows = rows.withColumnRenamed(ids, "_ids").drop(text)
    return rows.mapInArrow(tidy(run), rows.drop("_ids").withColumn(text, F.lit("")).schema)
