"""Removal of word passages that occur earlier in the corpus, by prefix-partitioned suffix trees.

A passage is ``window`` words or more.  The suffixes that enter the trees begin
at anchors: in every window the run of ``PREFIX`` words with the smallest hash.
Equal windows have equal anchors, so each repeat of full length meets its other
copies at one, and only every eighth word or so begins a suffix.

1. Anchor prefixes that occur once in the corpus cannot lie in a repeat.  They are
   dropped by counts before any text moves.
2. The others divide the suffixes into groups.  A task sorts the suffixes of its
   groups and takes the common length of neighbours, which is the suffix tree of
   the group: a run of neighbours with ``d`` words in common is a node of depth
   ``d``.  A node and the equal words before its anchors make a repeat; where
   both together reach ``window`` words, all but its earliest place are marked.
3. A prefix with more suffixes than fit in memory is made longer, up to the whole
   window.  Such a node is a single repeat, whose earliest place is an aggregate
   that never gathers the group.

Documents are in order of ``doc_id``, then by place.  Repeats are judged on the
texts as they came, not on what is left of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.llm.batches import group_numbers, small, tidy, whole_groups
from reglens.llm.lineage import materialise
from reglens.llm.words import MIX, Words, runs, words_of

PREFIX = 6
LARGEST_GROUP = 200_000
NO_ID = -(1 << 63)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The anchors of all windows: word number, first and last window that it stands for, hash of its prefix."""
    prefix = runs(hashes, PREFIX)
    n = len(hashes) - window + 1
    if n <= 0:
        return (np.zeros(0, int),) * 3 + (np.zeros(0, np.uint64),)
    choices = window - PREFIX + 1
    least, reach = prefix, 1
    while reach < choices:
        step = min(reach, choices - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = np.zeros(n, np.int64)
    for k in range(choices - 1, -1, -1):
        np.copyto(anchor, np.arange(k, n + k), where=prefix[k:n + k] == least[:n])
    ends = np.repeat(words.first[1:], np.diff(words.first))[:n]
    whole = np.flatnonzero(np.arange(window, n + window) <= ends)
    if not len(whole):
        return (np.zeros(0, int),) * 3 + (np.zeros(0, np.uint64),)
    new = np.flatnonzero(np.diff(anchor[whole], prepend=-1) | (np.diff(whole, prepend=-1) > 1))
    last = whole[np.append(new[1:], len(whole)) - 1]
    return anchor[whole[new]], whole[new], last, prefix[anchor[whole[new]]]


def _owner(words: Words, numbers: np.ndarray) -> np.ndarray:
    """The text that each word number lies in."""
    return np.searchsorted(words.first, numbers, side="right") - 1


def _prefixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """``prefix`` and ``id`` of every anchor."""
    for batch in small(batches):
        words = words_of(batch.column("text"))
        anchor, _, _, prefix = anchors(words, words.hashes(), window)
        ids = batch.column("id").to_numpy()[_owner(words, anchor)]
        yield pa.RecordBatch.from_arrays([pa.array(prefix.view(np.int64)), pa.array(ids)], ["prefix", "id"])


def _chosen(batch: pa.RecordBatch, words: Words, window: int, column: str) -> tuple[np.ndarray, ...]:
    """The anchors whose prefix is listed for their document in ``column``, with their text's number."""
    anchor, first, last, prefix = anchors(words, words.hashes(), window)
    owner = _owner(words, anchor)
    lists = batch.column(column)
    listed = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
    wanted = lists.flatten().to_numpy().view(np.uint64)
    # Of a document and a prefix one number is made; that two of them agree by chance only costs a needless suffix.
    mix = lambda rows, values: values ^ (rows.astype(np.uint64) * MIX[1])
    chosen = np.isin(mix(owner, prefix), mix(listed, wanted))
    return anchor[chosen], first[chosen], last[chosen], prefix[chosen], owner[chosen]


def _suffixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each chosen anchor with the words of all windows that it stands for."""
    for batch in small(batches):
        words = words_of(batch.column("text"))
        anchor, first, last, prefix, owner = _chosen(batch, words, window, "shared")
        begins, ends = words.start[first].tolist(), words.end[last + window - 1].tolist()
        whole = words.data.tobytes()
        yield pa.RecordBatch.from_arrays([
            pa.array(prefix.view(np.int64)), pa.array(batch.column("id").to_numpy()[owner]),
            pa.array(batch.column("copy").to_numpy()[owner]),
            pa.array((anchor - words.first[owner]).astype(np.int32)), pa.array((anchor - first).astype(np.int32)),
            pa.array([whole[a:b] for a, b in zip(begins, ends)], pa.binary())],
            ["prefix", "id", "copy", "anchor", "before", "words"])


def _later(order: np.ndarray, ids: np.ndarray, starts: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Of rows sorted by ``keys``, then document and place: which are not at the first place of their group."""
    group = group_numbers(*(k[order] for k in keys))
    first = np.searchsorted(group, group)
    return (ids[order] != ids[order][first]) | (starts[order] != starts[order][first])


def repeated_in_groups(table: pa.Table, window: int) -> np.ndarray:
    """Bits for each suffix: bit ``k`` is set if the window that begins ``k`` words before the anchor occurs earlier."""
    texts = table.column("words").combine_chunks()
    words = words_of(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
    hashes = np.append(words.hashes(), np.uint64(0))
    prefix, ids, anchor, before = (table.column(c).to_numpy() for c in ("prefix", "id", "anchor", "before"))
    at, end = words.first[:-1] + before, words.first[1:]
    after = [hashes[np.where(at + k < end, at + k, -1)] for k in range(window)]
    order = np.lexsort((*after[::-1], prefix))
    common = np.zeros(len(order), np.int64)
    same = prefix[order][1:] == prefix[order][:-1]
    for column in after:
        same &= column[order][1:] == column[order][:-1]
        common[1:] += same
    node, marks, left = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), np.zeros(len(order), np.uint64)
    last = end - window - words.first[:-1]
    for k in range(window - PREFIX + 1):
        if k:
            left = (left ^ hashes[np.where(before >= k, at - k, -1)]) * MIX[0]
            left ^= left >> np.uint64(31)
        node[order] = np.cumsum(common < window - k)
        mine = np.flatnonzero((before >= k) & (before - k <= last))
        starts = anchor[mine] - k
        by_place = np.lexsort((starts, ids[mine], left[mine], node[mine]))
        later = _later(by_place, ids[mine], starts, node[mine], left[mine])
        marks[mine[by_place[later]]] |= 1 << k
    return marks


def _marks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["prefix"]):
        marks = repeated_in_groups(table, window)
        found = table.select(["id", "copy", "anchor"]).append_column("marks", pa.array(marks)).filter(
            pa.array(marks != 0))
        yield from found.to_batches()


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of the anchors with very common prefixes, known by its own 20 words."""
    for batch in small(batches):
        words = words_of(batch.column("text"))
        _, first, last, prefix, owner = _chosen(batch, words, window, "common")
        count = last - first + 1
        start = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner = np.repeat(owner, count)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(prefix, count).view(np.int64)), pa.array(runs(words.hashes(), window)[start].view(np.int64)),
            pa.array(batch.column("id").to_numpy()[owner]), pa.array(batch.column("copy").to_numpy()[owner]),
            pa.array((start - words.first[owner]).astype(np.int32))], ["prefix", "whole", "id", "copy", "anchor"])


def _cut(text: str, keep: np.ndarray) -> str:
    """The text without the words that are not to be kept; white space stays, but for that between removed words."""
    data, pieces, at = text.encode(), [], 0
    spans = [word.span() for word in WORD.finditer(data)]
    for first, end in np.flatnonzero(np.diff(keep, prepend=True, append=True)).reshape(-1, 2).tolist():
        pieces.append(data[at:spans[first][0]])
        at = spans[end - 1][1]
    return b"".join([*pieces, data[at:]]).decode()


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        counts = np.diff(words_of(batch.column("text")).first)
        kept, removed = batch.column("text").to_pylist(), np.zeros(len(counts), np.int64)
        for row, (copy, found) in enumerate(zip(batch.column("copy").to_pylist(), batch.column("found").to_pylist())):
            keep = np.ones(counts[row], bool)
            for mark in found or ():
                for k in range(window) if mark["copy"] == copy else ():
                    if mark["marks"] >> k & 1:
                        keep[mark["anchor"] - k:mark["anchor"] - k + window] = False
            if not keep.all():
                kept[row] = _cut(kept[row], keep)
                removed[row] = len(keep) - keep.sum()
        new = {"text": pa.array(kept, pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed)}
        yield pa.RecordBatch.from_arrays([batch.column("row"), *new.values()], ["row", *new])


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text",
                   largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Take out every word covered by a window of ``window`` words that also begins earlier.

    The rest of ``text`` stays as it is, white space included, and so does a text
    without repeats; ``n_words`` and ``n_removed`` are added (and replace columns
    of these names).  Rows that share an id count as one document, so that equal
    passages at one place of both stay; a null id comes before all others.  All
    rows are returned, also those of which no word is left.
    """
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("copy"), F.col(text).alias("text"), F.struct(*others).alias("row"))
    prefixes = rows.select("id", "text").mapInArrow(tidy(partial(_prefixes, window=window)), "prefix long, id long")
    repeated = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common = F.col("n") > largest_group
    lists = materialise(prefixes.join(repeated, "prefix").groupBy("id").agg(
        F.collect_set(F.when(~common, F.col("prefix"))).alias("shared"),
        F.collect_set(F.when(common, F.col("prefix"))).alias("common")))
    suffixes = rows.join(lists, "id", "left").mapInArrow(tidy(partial(_suffixes, window=window)),
        "prefix long, id long, copy long, anchor int, before int, words binary")
    marks_type = "id long, copy long, anchor int, marks long"
    marks = suffixes.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(
        tidy(partial(_marks, window=window)), marks_type)
    if not lists.where(F.size("common") > 0).isEmpty():
        windows = rows.join(lists, "id", "left").mapInArrow(
            tidy(partial(_windows, window=window)), "prefix long, whole long, id long, copy long, anchor int")
        first = windows.groupBy("prefix", "whole").agg(F.min(F.struct("id", "anchor")).alias("first"))
        marks = marks.unionByName(windows.join(first, ["prefix", "whole"]).where(
            F.struct("id", "anchor") > F.col("first")).select("id", "copy", "anchor", F.lit(1).cast("long").alias("marks")))
    found = marks.groupBy("id").agg(F.collect_list(F.struct("copy", "anchor", "marks")).alias("found"))
    joined = rows.join(found, "id", "left")
    schema = joined.select("row", "text", F.lit(0).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_removed")).schema
    left = joined.mapInArrow(tidy(partial(_remove, window=window)), schema)
    return left.select(*(F.col("row")[c].alias(c) if c != text else F.col("text").alias(c)
                         for c in docs.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed")
