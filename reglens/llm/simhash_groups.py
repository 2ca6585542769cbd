"""Near-duplicate groups by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits.  To find every pair at most ``distance`` bits apart
without comparing all pairs, the bits are divided into parts and each part gets
its own threshold; the thresholds add up to ``distance - parts + 1``.  By the
generalised pigeonhole principle such a pair differs in some part by no more
than that part's threshold.  Bits that vary together go into one part, which
leaves the other parts more telling, and the thresholds are those that make the
fewest candidates, as estimated on a sample.  The sample only sets the cost: any
division finds all pairs.

Documents with one fingerprint are one node from the start, and what leaves a
bucket is a tree of links and not all its pairs, so neither large groups of
copies nor dense groups of near copies multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.llm.batches import group_numbers, small, tidy, whole_groups
from reglens.llm.lineage import materialise
from reglens.operators.components import connected_components

SAMPLE = 4_096
LARGEST_BUCKET = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles: each bit as in over half of their XXH64 hashes, else 0."""
    words = text.encode().lower().split()
    n = max(len(words) - shingle + 1, min(len(words), 1))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if n > 1 else iter([b" ".join(words)][:n])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    ones = sum((np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                .sum(axis=0, dtype=np.int64) for at in range(0, n, 65_536)), np.zeros(64, np.int64))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(tidy(run), "doc_id long, fingerprint long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the 64 columns of ``bits`` into equal parts, each grown around one bit by correlation."""
    centred = bits - bits.mean(axis=0)
    norm = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    like = np.abs(centred.T @ centred / np.outer(norm, norm))
    free, found = list(range(bits.shape[1])), []
    for left in range(parts, 0, -1):
        part = [free.pop(0)]
        while len(part) < round((len(free) + len(part)) / left):
            part.append(free.pop(int(np.argmax(like[np.ix_(free, part)].sum(axis=1)))))
        found.append(part)
    return found


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds, one for each part, with sum ``total`` and the least cost; ``costs[i][e + 1]`` is that of ``e``.

    A threshold of -1 leaves a part out.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for k, c in enumerate(cost):
                option = (so_far + c, [*chosen, k - 1])
                if spent + k - 1 not in step or option < step[spent + k - 1]:
                    step[spent + k - 1] = option
        best = step
    return best[total]


def near_shares(bits: np.ndarray, distance: int) -> np.ndarray:
    """The shares of pairs of rows that differ in at most 0, 1, ... ``distance`` bits; compares a block of rows at a time."""
    ones, near = bits.sum(axis=1), np.zeros(distance + 1, np.int64)
    for at in range(0, len(bits), 256):
        apart = ones[at:at + 256, None] + ones - 2 * bits[at:at + 256] @ bits.T
        near += [(apart <= e).sum() for e in range(distance + 1)]
    return (near - len(bits)) / max(1, len(bits) ** 2 - len(bits))


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts with their thresholds that make the fewest candidates among ``rows`` fingerprints.

    The cost of a threshold is the rows it sends (a fingerprint visits every
    value within the threshold) plus the pairs that would then be compared.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    plans = []
    for parts in range(2, distance + 2):
        divided = correlated_parts(bits, parts) if len(sample) > 1 else [list(range(k, 64, parts)) for k in range(parts)]
        costs = []
        for part in divided:
            own = bits[:, part]
            near = near_shares(own, distance)
            visits = [sum(comb(len(part), k) for k in range(e + 1)) for e in range(distance + 1)]
            costs.append([0.0, *(rows * 100.0 * v + rows * rows * p for v, p in zip(visits, near))])
        plans.append((*allocate(costs, distance - parts + 1), divided))
    _, thresholds, divided = min(plans)
    return [(part, e) for part, e in zip(divided, thresholds) if e >= 0]


def link_bucket(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``distance`` bits inside each group of sorted rows: a star for each cluster."""
    prints = prints.view(np.uint64)  # of signed numbers bitwise_count takes the absolute value
    n = len(group)
    end = np.searchsorted(group, group, side="right")
    root, left, step = np.arange(n), np.arange(n), 0

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    while True:
        step += 1
        left = left[left + step < end[left]]
        if not len(left):
            break
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
        near = near[root[near] != root[near + step]]
        for i, j in zip(near.tolist(), (near + step).tolist()):
            i, j = sorted((top(i), top(j)))
            root[j] = i
        while len(near) and (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def link_fingerprints(distinct: DataFrame, distance: int, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``distance`` bits apart.

    Buckets of more than ``largest_bucket`` rows are cut into blocks, and each
    pair of blocks is a task's work of its own.
    """
    sample = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).toPandas()["fingerprint"]
    parts = plan_parts(sample.to_numpy("<i8"), distinct.count(), distance)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [[np.array([sum(1 << part[k] for k in flipped) for flipped in combinations(range(len(part)), size)],
                           np.uint64) for size in range(e + 1)] for part, e in parts]
        for batch in small(batches, 10_000):
            prints = batch.column(0).to_numpy().view(np.uint64)
            for number, (part, _) in enumerate(parts):
                own = prints & np.uint64(sum(1 << k for k in part))
                for mask in np.concatenate(masks[number]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), number, np.int32)), pa.array((own ^ mask).view(np.int64)),
                         pa.array(prints.view(np.int64))], ["part", "value", "fingerprint"])

    rows = materialise(distinct.select("fingerprint").mapInArrow(tidy(buckets), "part int, value long, fingerprint long"))
    large = rows.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > largest_bucket)
    blocks = F.coalesce(F.ceil(F.col("n") / largest_bucket), F.lit(1))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = rows.join(large, ["part", "value"], "left").withColumn("blocks", blocks).withColumn(
        "mine", mine).withColumn("other", other).select(
        F.xxhash64("part", "value", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell"]):
            prints = table.column("fingerprint").to_numpy()
            a, b = link_bucket(group_numbers(table.column("cell").to_numpy()), prints, distance)
            yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(tidy(link), "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id",
                          text: str = "text", largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest document reachable over links of at most
    ``distance`` bits, the document itself included.  Documents without words
    have fingerprint zero and are linked like any other.  Documents without an
    id take part, and get a null component only where nothing they reach has an
    id.  Repeated rows give repeated results; an empty table gives none.
    """
    prints = materialise(fingerprints(docs, shingle, doc_id, text))
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    found = connected_components(link_fingerprints(distinct, distance, largest_bucket))
    rooted = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Exactly one row of each group of near duplicates: that of the smallest ``doc_id``.

    Rows without an id come after all others.  Where rows share an id or have
    none, they are numbered first, so that each of them is a document of its own.
    """
    own, rows = "doc_id", docs
    total, different = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if total > different:
        own, order = "_row", F.asc_nulls_last("doc_id")
        rows = materialise(docs.repartitionByRange(order).sortWithinPartitions(order).withColumn(
            own, F.monotonically_increasing_id()))
    groups = group_near_duplicates(rows, shingle, distance, doc_id=own)
    later = groups.where(F.col("doc_id") > F.col("component_id")).select(F.col("doc_id").alias(own))
    return rows.join(later, own, "left_anti").select(docs.columns)
