"""Token ids in files of canonical, length-limited Huffman codes.

A folder of ids holds

* ``code``: the code length of each id.  With the lengths the code is known, as
  shorter codes come first and ids of one length in ascending order.
* ``blocks``: one row for each document in ascending order of ``doc_id``, with
  its number of ids, the bits of their codes, and the bit offset of every
  1,024th id, from which decoding can begin.

The code is made from the counts of all ids.  Both directions work on arrays:
all blocks of a batch are decoded side by side, one id of each at a step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reglens.llm.batches import binaries, small, tidy
from reglens.llm.byte_pair_encoding import byte_letters
from reglens.llm.stretches import StretchEncoder
from reglens.session import new_run_dir

LONGEST_CODE = 18
BLOCK = 1_024
#: Stretches that the tokenizer gets as one text.
JOINED = 500
#: Texts whose stretches are looked up at a time.
TEXTS = 500
#: The letters that stand for bytes in byte-level vocabularies.
LETTERS = byte_letters()


class _Encoder:
    """Texts to ids (little-endian unsigned 32-bit integers) with a tokenizer of the ``tokenizers`` library.

    Where the tokenizer starts a piece at every single space, new stretches between
    spaces are encoded in one call.  The ids of each begin with the one that holds
    its space.  Where it has the byte-level split pattern, a word of letters is one
    piece, which goes straight to the tokenizer's model.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        splits, probe = self.tokenizer.pre_tokenizer, ["a", "\u0120", "\u0120b", "\u0120c"]
        by_stretch = not self.tokenizer.normalizer and splits is not None and [
            piece for piece, _ in splits.pre_tokenize_str("a  b c")] == probe
        by_kind = by_stretch and isinstance(splits, ByteLevel) and splits.use_regex and not splits.add_prefix_space
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        # An empty string is in every text, so that each is encoded as a whole.
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if by_stretch else [""]
        self.stretches = StretchEncoder(
            self.whole, self.after_space, special, by_kind=by_kind, encode_words=self.words if by_kind else None)

    def whole(self, texts: list[str]) -> list[bytes]:
        # What the library returns takes about a hundred times the room of a text, so one is encoded at a time.
        return [np.array(self.tokenizer.encode_batch_fast([t or ""], add_special_tokens=False)[0].ids, "<u4").tobytes()
                for t in texts]

    def after_space(self, texts: list[str]) -> list[bytes]:
        joined = ["".join(texts[at:at + JOINED]) for at in range(0, len(texts), JOINED)]
        ids = np.frombuffer(b"".join(self.whole(joined)), "<u4")
        ends, ids = [*np.flatnonzero(self.begins[ids])[1:].tolist(), len(ids)], ids.tobytes()
        return [ids[4 * a:4 * b] for a, b in zip([0, *ends], ends)]

    def words(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """All ids of words that are one piece each, and how many each has."""
        pieces = b"\n".join(words).decode("latin-1").translate(LETTERS).split(LETTERS[10])
        tokens = list(map(self.model.tokenize, pieces))
        return np.array([token.id for found in tokens for token in found], "<u4"), list(map(len, tokens))


def _encoder(name: str) -> _Encoder:
    """The encoder of a tokenizer file sent to this worker; each task builds its own, so that none outlives it."""
    return _Encoder(SparkFiles.get(name))


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the offsets of its values in them."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[at[0]:at[-1]], at - at[0]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text, with ``end_id`` after it; a null text has that id alone."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = _encoder(name).stretches
        for batch in small(batches, TEXTS):
            ids, counts = stretches.encode_texts(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            yield pa.RecordBatch.from_arrays([batch.column(0), binaries(ids, 4 * np.cumsum(counts + 1))], ["doc_id", "ids"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(tidy(run), "doc_id long, ids binary")


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens", keep: bool = True) -> DataFrame:
    """Add the number of ids of each whole text, in place of a column of that name; a null text has none.

    The text itself stays unless ``keep`` is false.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = _encoder(name).stretches
        for batch in small(batches, TEXTS):
            counts = stretches.encode_texts(batch.column(text))[1]
            rest = batch if keep else batch.drop_columns([text])
            yield rest.append_column(count, pa.array(counts, pa.int64()))

    rows = docs.drop(count)
    kept = rows if keep else rows.drop(text)
    return rows.mapInArrow(tidy(run), kept.withColumn(count, F.lit(0).cast("long")).schema)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The code length of each id, at most ``longest`` bits, with the fewest bits in all (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[used].astype(np.float64), np.zeros(0), []
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(weights))
        merged = both[order][:len(both) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    take = 2 * len(used) - 2
    for single in reversed(levels):
        alone = int(single[:take].sum())
        lengths[used[:alone]] += 1
        take = 2 * (take - alone)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each id, and the ids in the order of their codes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = 1 << (lengths.max(initial=1) - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(span) - span) >> (lengths.max(initial=1) - lengths[order])
    return codes, order


def _encode(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Code the ids, and number the range between ``bounds`` that each ``doc_id`` is in; null is in the first."""
    codes, _ = canonical_codes(lengths)
    for batch in small(batches, 250):
        data, at = _content(batch.column("ids"))
        ids, at = data.view("<u4"), at // 4
        size = lengths[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        bits = ends[at[1:]] - ends[at[:-1]]
        first_byte = np.concatenate([[0], np.cumsum((bits + 7) // 8)])
        place = ends[:-1] + np.repeat(first_byte[:-1] * 8 - ends[at[:-1]], np.diff(at))
        shifted = codes[ids] << (64 - (place & 31) - size).astype(np.uint64)
        word = place >> 5
        new = np.flatnonzero(np.diff(word, prepend=-1))
        packed = np.zeros(first_byte[-1] // 4 + 2, np.uint64)
        if len(ids):
            packed[word[new]] += np.add.reduceat(shifted >> np.uint64(32), new)
            packed[word[new] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), new)
        payload = packed.astype(">u4").view(np.uint8)[:first_byte[-1]]
        blocks = -(-np.diff(at) // BLOCK)
        starts = np.repeat(at[:-1], blocks) + BLOCK * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        offsets = ends[starts] - np.repeat(ends[at[:-1]], blocks)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(blocks)]), pa.int32()), pa.array(offsets))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(at)), lists, binaries(payload, first_byte[1:]), _ranges(batch, bounds)],
            ["doc_id", "n_tokens", "offsets", "bits", "range"])


def _ranges(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.Array:
    doc_ids = batch.column("doc_id")
    found = np.searchsorted(bounds, doc_ids.fill_null(0).to_numpy(), side="right")
    return pa.array(np.where(doc_ids.is_null().to_numpy(zero_copy_only=False), 0, found), pa.int32())


def _decode(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    _, order = canonical_codes(lengths)
    widest = int(lengths.max(initial=1))
    table = np.repeat(order, 1 << (widest - lengths[order])).astype(np.uint32)
    table = np.append(table, np.zeros((1 << widest) - len(table), np.uint32))
    for batch in small(batches, 2_000):
        data, at = _content(batch.column("bits"))
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        four = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
        counts = batch.column("n_tokens").to_numpy()
        ends = np.cumsum(counts)
        blocks = -(-counts // BLOCK)
        row = np.repeat(np.arange(len(counts)), blocks)
        number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(counts[row] - number * BLOCK, BLOCK)
        by_size = np.argsort(-left, kind="stable")
        place = (at[row] * 8 + batch.column("offsets").flatten().to_numpy())[by_size]
        out = ((ends - counts)[row] + number * BLOCK)[by_size]
        left, ids = left[by_size], np.zeros(counts.sum(), "<u4")
        active = len(left) - np.searchsorted(left[::-1], np.arange(BLOCK), side="right")
        for step, n in enumerate(active.tolist()):
            if not n:
                break
            now = place[:n]
            found = table[(four[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - widest)]
            ids[out[:n] + step] = found
            place[:n] += lengths[found]
        kept = [c for c in batch.schema.names if c not in ("offsets", "bits")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), binaries(ids.view(np.uint8), 4 * ends)], [*kept, "ids"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in small(batches):
        found = np.bincount(_content(batch.column("ids"))[0].view("<u4"), minlength=len(total))
        found[:len(total)] += total
        total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _run_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the number of ids before each row of a sorted partition."""
    before = 0
    for batch in batches:
        ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
        yield batch.append_column("before", pa.array(ends - batch.column("n_tokens").to_numpy()))
        before = int(ends[-1]) if len(ends) else before


def write_ids(ids: DataFrame, folder: str) -> None:
    """Write ``doc_id`` and ``ids`` to a new folder in the format above.

    Every document keeps its row, also one without ids; rows that share an id
    follow each other.  Documents without a ``doc_id`` come first.  The ids are
    counted before they can be coded, so they are stored once in between.
    """
    spark = ids.sparkSession
    plain = new_run_dir(spark, "ids")
    ids.write.option("compression", "zstd").parquet(plain)
    ids = spark.read.parquet(plain)
    found = ids.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)],
                          "id long, length int").write.parquet(f"{folder}/code")
    # The ranges come from the ids of the documents alone: sorting by range would code everything once more to find them.
    parts = max(1, ids.rdd.getNumPartitions())
    bounds = ids.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts + 1)])).first()[0] or []
    coded = "doc_id long, n_tokens long, offsets array<long>, bits binary"
    ids.mapInArrow(tidy(partial(_encode, lengths=lengths, bounds=np.array(bounds[:-1], np.int64))), f"{coded}, range int"
                   ).repartitionById(parts, "range").drop("range").sortWithinPartitions(
        "doc_id", "n_tokens", "bits").mapInArrow(_run_on, f"{coded}, before long").withColumn(
        "part", F.spark_partition_id()).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from such a folder."""
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["id"].to_numpy(np.int64)] = code["length"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("n"))
    # One row for each file: few enough for one task, and to send to all.
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    rows = blocks.join(F.broadcast(earlier), "part").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "offsets", "bits")
    return rows.mapInArrow(tidy(partial(_decode, lengths=lengths)), "doc_id long, start long, n_tokens long, ids binary")
