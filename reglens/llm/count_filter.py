"""Language-model scores from Bloom filters that hold quantised n-gram counts.

A count is rounded to a level on a logarithmic scale, and an n-gram enters the
filter once for each level up to its own.  To read a count, the levels are probed
one after the other until one is missing.  So a filter takes about two bytes for
an n-gram, never misses one, and now and then gives one a count too large.

Filters of a large corpus fit no worker.  Hence they are made in segments of
bounded size: each n-gram belongs to one of them by its hash.  A text's n-grams
are packed by segment and sent to the tasks that hold it, and the levels found
come back in the same order.  Single words have exact counts, which travel the
same way.

The probability of a word mixes the share that it has after the words before it
with its probability after fewer of them, down to the word alone.  How much the
longer context counts differs between texts: a text is scored with several
strengths, and its probability is their mean.  No text thus loses more than the
logarithm of their number against single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.llm.batches import small, tidy
from reglens.llm.words import MIX, words_of
from reglens.session import new_run_dir

#: Counts of one level differ by this factor at most.
STEP = 1.5
PROBES = 8
#: How much the longer context counts.
STRENGTHS = np.array([0.0, 0.3, 0.6, 0.9, 0.99])
#: N-grams of a segment, counted with repeats, and words of a block of texts.
SEGMENT, BLOCK = 4_000_000, 1_000_000
#: Stands for the end of a text, and for its start before the first word.
END = np.uint64(0x5BD1E995C0FFEE01)
LOW = np.uint64(0xFFFFFFFF)

BLOCKS = "block long, doc_id array<long>, train array<boolean>, ends array<int>, words binary, tokens binary"
COUNTED = "segment int, words binary, word_counts binary, grams binary, gram_counts binary"
SEGMENTS = "segment int, words binary, word_counts binary, bits binary, tokens long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level of each count: 1 for a single occurrence."""
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


def counts_of(levels: np.ndarray) -> np.ndarray:
    """The mean of the counts that share each level; 0 for level 0."""
    first = np.ceil(STEP ** np.arange(-1.0, 128) - 1e-9)
    return np.concatenate([[0.0], (first[1:-1] + first[2:] - 1) / 2])[levels]


class CountFilter:
    """A Bloom filter of pairs of an n-gram and a level; n-grams go by 32-bit numbers."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> CountFilter:
        """The filter of distinct ``grams``, with as many bits as keep half of them unset."""
        levels = levels_of(counts)
        unset = np.zeros(int(levels.sum() * PROBES / np.log(2)) // 8 * 8 + 64, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for probe in range(PROBES):
                unset[_places(grams[levels >= level], level, probe, len(unset))] = True
        return cls(np.packbits(unset, bitorder="little"))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level up to which every one is present, for each of ``grams``."""
        found, left, level = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 0
        while len(left) and level < 127:
            level += 1
            for probe in range(PROBES):
                at = _places(grams[left], level, probe, 8 * len(self.bits))
                left = left[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            found[left] = level
        return found


def _places(grams: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """The bit of each n-gram for one of the probes of a level."""
    mixed = (grams.astype(np.uint64) + np.uint64(level << 40)) * MIX[0]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX[1]
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return (((mixed + np.uint64(probe) * step) & LOW) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


@dataclass
class Block:
    """Consecutive texts as numbers of their distinct words; ``ends`` are the places after each text's end mark."""

    words: np.ndarray
    tokens: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        """The block of a stored row, its words sorted by their hashes."""
        words, tokens = np.frombuffer(row["words"], "<u8"), _numbers(row["tokens"])
        order = np.argsort(words)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        return cls(words[order], place[tokens], np.array(row["ends"], np.int64))

    def grams(self, order: int) -> list[np.ndarray]:
        """A hash of the 2, 3 ... ``order`` tokens up to each place; 0 where the text has fewer before it.

        One mark stands before the first word.
        """
        since = np.arange(len(self.tokens)) - np.repeat(np.concatenate([[0], self.ends[:-1]]), np.diff(self.ends, prepend=0))
        hashes = self.words[self.tokens]
        found, last = [], hashes
        for size in range(2, order + 1):
            # What stands before a text is the end mark of the text before it.
            before = np.concatenate([[END], last[:-1]]) if len(last) else last
            last = (before * MIX[0] ^ (before >> np.uint64(29))) + hashes * MIX[1]
            last = np.where(since >= size - 2, last ^ (last >> np.uint64(31)), np.uint64(0))
            found.append(last)
        return found


def _packed(array: np.ndarray, kind: str) -> bytes:
    return array.astype(kind).tobytes()


def _by_bytes(numbers: np.ndarray) -> bytes:
    """32-bit numbers, first the lowest bytes of all, last the highest, which are alike and take no room compressed."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _grams_of(stored: bytes) -> np.ndarray:
    """The 32-bit numbers of a segment's n-grams, which are stored as steps from one to the next."""
    return np.cumsum(_numbers(stored), dtype=np.uint64).astype("<u4")


def _sliced(sorted_hashes: np.ndarray, segments: int) -> list[slice]:
    """The range of each segment in sorted 64-bit hashes."""
    cuts = np.searchsorted(sorted_hashes, _starts(segments)[1:])
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(sorted_hashes)])]


def _starts(segments: int) -> np.ndarray:
    """The first hash of each segment."""
    return np.array([n * ((1 << 64) // segments) for n in range(segments)], np.uint64)


def _stored_grams(sorted_hashes: np.ndarray, segments: int) -> list[bytes]:
    """The n-grams of each segment, by their places in its range of hashes, of which there are less than 2^32."""
    width = np.uint64(((1 << 64) // segments + segments >> 32) + 1)
    places = [(sorted_hashes[part] - start) // width for start, part in zip(_starts(segments), _sliced(sorted_hashes, segments))]
    return [_by_bytes(np.diff(p, prepend=np.uint64(0))) for p in places]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks of bounded size; one longer than that has a block for itself."""
    held, size, number = [], 0, (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32

    def packed() -> pa.RecordBatch:
        hashes = np.concatenate([h for _, _, h, _ in held])
        words, tokens, times = np.unique(hashes, return_inverse=True, return_counts=True)
        # The most frequent words get the smallest numbers.
        order = np.argsort(-times, kind="stable")
        number_of = np.empty(len(words), np.int64)
        number_of[order] = np.arange(len(words))
        ends = np.cumsum(np.concatenate([n for *_, n in held]))
        row = {"block": number, "doc_id": [d for ids, *_ in held for d in ids], "train": [t for _, train, *_ in held for t in train],
               "ends": ends.tolist(), "words": _packed(words[order], "<u8"), "tokens": _by_bytes(number_of[tokens])}
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                        ("ends", pa.list_(pa.int32())), ("words", pa.binary()), ("tokens", pa.binary())])
    for batch in small(batches):
        words = words_of(batch.column("text"), lower=True)
        hashes = np.insert(words.hashes(), words.first[1:], END)
        if held and size + len(hashes) > BLOCK:
            yield packed()
            held, size, number = [], 0, number + 1
        held.append((batch.column("doc_id").to_pylist(), batch.column("train").to_pylist(), hashes, np.diff(words.first) + 1))
        size += len(hashes)
    if held:
        yield packed()


def pack(docs: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of ``docs`` as numbered words in blocks, stored in the shared folder."""
    folder = f"{new_run_dir(docs.sparkSession, 'words')}/blocks"
    docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.expr(train).alias("train")).mapInArrow(
        tidy(_blocks), BLOCKS).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _count(batches: Iterator[pa.RecordBatch], segments: int, order: int) -> Iterator[pa.RecordBatch]:
    """The words and n-grams of each block's training texts with their counts, by segment."""
    for batch in batches:
        for row in batch.to_pylist():
            block = Block.of(row)
            learned = np.repeat(np.array(row["train"], bool), np.diff(block.ends, prepend=0))
            times = np.bincount(block.tokens[learned], minlength=len(block.words))
            words, times = block.words[times > 0], times[times > 0]
            grams = np.concatenate([g[learned] for g in block.grams(order)] or [block.words[:0]])
            grams, counts = np.unique(grams[grams > 0], return_counts=True)
            rows = [{"segment": n, "words": _packed(words[w], "<u8"), "word_counts": _by_bytes(times[w]),
                     "grams": stored, "gram_counts": _by_bytes(counts[g])} for n, (w, g, stored) in enumerate(zip(
                         _sliced(words, segments), _sliced(grams, segments), _stored_grams(grams, segments)))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("segment", pa.int32()), *(
                (c, pa.binary()) for c in ("words", "word_counts", "grams", "gram_counts"))]))


def _summed(keys: list[np.ndarray], counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several rows with the sums of their stored counts."""
    found, times = np.concatenate(keys), np.concatenate([_numbers(b.as_py()) for b in counts])
    distinct, place = np.unique(found, return_inverse=True)
    return distinct, np.bincount(place, times, len(distinct)).astype(np.int64)


def _segment(table: pa.Table) -> pa.Table:
    words, times = _summed([np.frombuffer(b.as_py(), "<u8") for b in table.column("words")], table.column("word_counts"))
    bits = CountFilter.of(*_summed([_grams_of(b.as_py()) for b in table.column("grams")], table.column("gram_counts"))).bits
    return pa.table({"segment": table.column("segment")[:1], "words": [_packed(words, "<u8")], "word_counts": [_packed(times, "<i8")],
                     "bits": [bits.tobytes()], "tokens": [int(times.sum())]})


@dataclass
class CountModel:
    """A trained model: its filter in ``segments`` (a stored table), and the number of tokens and of distinct ones."""

    segments: DataFrame
    parts: int
    order: int
    tokens: int
    distinct: int


def fit(blocks: DataFrame, order: int = 2, segment: int = SEGMENT) -> CountModel:
    """Count all n-grams of up to ``order`` tokens in the training texts of ``blocks``."""
    spark = blocks.sparkSession
    size = blocks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    parts = max(1, int(-(-size * (order - 1) // segment)))
    folder = f"{new_run_dir(spark, 'counts')}/segments"
    blocks.mapInArrow(tidy(partial(_count, segments=parts, order=order)), COUNTED).groupBy("segment").applyInArrow(
        _segment, SEGMENTS).write.parquet(folder)
    segments = spark.read.parquet(folder)
    tokens, distinct = segments.agg(F.sum("tokens"), F.sum(F.octet_length("words") / 8)).first()
    return CountModel(segments, parts, order, int(tokens or 0), int(distinct or 0))


def _ask(batches: Iterator[pa.RecordBatch], segments: int, order: int, copies: int) -> Iterator[pa.RecordBatch]:
    """The distinct words and n-grams of each block, by segment."""
    for batch in batches:
        for row in batch.select(["block", "ends", "words", "tokens"]).to_pylist():
            block = Block.of(row)
            grams = np.unique(np.concatenate(block.grams(order) or [block.words[:0]]))
            rows = [{"segment": n, "copy": (row["block"] + (row["block"] >> 32)) % copies, "block": row["block"], "words": _packed(block.words[w], "<u8"),
                     "grams": stored}
                    for n, (w, stored) in enumerate(zip(_sliced(block.words, segments), _stored_grams(grams, segments)))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("segment", pa.int32()), ("copy", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("grams", pa.binary())]))


def _answer(held: pa.Table, asked: pa.Table) -> pa.Table:
    """The exact count of each word asked for and the level of each n-gram, in the order asked."""
    rows = []
    if held.num_rows:
        known, bits = held.to_pylist()[0], CountFilter(np.frombuffer(held.column("bits")[0].as_py(), np.uint8))
        words, counts = np.frombuffer(known["words"], "<u8"), np.frombuffer(known["word_counts"], "<i8")
        for block, mine, grams in zip(*(asked.column(c) for c in ("block", "words", "grams"))):
            mine = np.frombuffer(mine.as_py(), "<u8")
            place = np.minimum(np.searchsorted(words, mine), len(words) - 1)
            found = np.where(words[place] == mine, counts[place], 0) if len(words) else np.zeros(len(mine))
            rows.append({"block": block.as_py(), "segment": known["segment"], "counts": _packed(found, "<i8"),
                         "levels": bits.levels(_grams_of(grams.as_py())).tobytes()})
    return pa.Table.from_pylist(rows, pa.schema([
        ("block", pa.int64()), ("segment", pa.int32()), ("counts", pa.binary()), ("levels", pa.binary())]))


def _score(blocks: pa.Table, answers: pa.Table, order: int, tokens: int, distinct: int) -> pa.Table:
    """Scores of the texts of one block."""
    row, answers = blocks.to_pylist()[0], answers.sort_by("segment")
    block = Block.of(row)
    counts, levels = (np.concatenate([np.frombuffer(b.as_py(), kind) for b in answers.column(c)] or [np.zeros(0, kind)])
                      for c, kind in (("counts", "<i8"), ("levels", "u1")))
    counts = counts if len(counts) else np.zeros(len(block.words), np.int64)
    longer = block.grams(order)
    sorted_grams = np.unique(np.concatenate(longer or [block.words[:0]]))
    context, single = counts[block.tokens].astype(float), (counts[block.tokens] + 1) / (tokens + distinct + 1)
    mixed = np.repeat(single[None, :], len(STRENGTHS), axis=0)
    first = np.concatenate([[0], block.ends[:-1]])
    before = np.concatenate([[0.0], context[:-1]])
    # Before the first word stands the mark of which there are as many as training texts.
    before[first] = counts[np.searchsorted(block.words, END)]
    for grams in longer:
        found = np.where(grams > 0, counts_of(levels[np.searchsorted(sorted_grams, grams)]) if len(levels) else 0.0, 0.0)
        share = np.minimum(1.0, found / np.maximum(before, 1.0))
        strength = np.where((before > 0) & (grams > 0), STRENGTHS[:, None], 0.0)
        mixed = strength * share + (1 - strength) * mixed
        before = np.concatenate([[0.0], found[:-1]])
        before[first] = 0.0
    total = np.add.reduceat(np.log10(mixed), first, axis=1)
    most = total.max(axis=0)
    return pa.table({
        "doc_id": pa.array(row["doc_id"], pa.int64()), "n_tokens": np.diff(block.ends, prepend=0),
        "n_known": np.add.reduceat((context > 0).astype(np.int64), first), "base_score": np.add.reduceat(np.log10(single), first),
        "score": most + np.log10(np.mean(10 ** (total - most), axis=0))})


def score(blocks: DataFrame, model: CountModel, segment: int = SEGMENT) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every text in ``blocks``.

    Scores are log10 probabilities of whole texts with their end mark:
    ``base_score`` from single words, each counted once more than it occurs, and
    ``score`` from the whole model.  ``n_known`` counts the tokens that training
    texts have.  Null texts count as empty and have the end mark alone.  Repeated
    rows are scored alike.  Without training texts all tokens are equally unknown.
    """
    size = blocks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    # As many tasks hold a copy of each segment as keep the questions to one of them bounded.
    copies = max(1, int(-(-size * (model.order - 1) // (segment * model.parts))))
    asked = blocks.mapInArrow(tidy(partial(_ask, segments=model.parts, order=model.order, copies=copies)),
                              "segment int, copy int, block long, words binary, grams binary")
    held = model.segments.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    answers = held.groupBy("segment", "copy").cogroup(asked.groupBy("segment", "copy")).applyInArrow(
        _answer, "block long, segment int, counts binary, levels binary")
    return blocks.drop("train").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        partial(_score, order=model.order, tokens=model.tokens, distinct=model.distinct), SCORES)
