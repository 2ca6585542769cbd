"""Approximate nearest neighbours by an inverted multi-index.

The two halves of a vector are quantised separately, each by its own small
codebook, and a pair of centroids names a cell.  So few centroids make many
cells.  A query visits cells in the order of their summed distance, which a heap
over the two sorted lists of centroids yields one by one, until the cells visited
hold the wanted share of all vectors.  The vectors in them are then ranked by
their exact inner products.

Vectors without structure need a large share; clustered ones need little.  The
work is dealt out in blocks of vectors by blocks of queries, both of bounded
size: small cells share a block and large ones are cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglens.llm.batches import small
from reglens.llm.lineage import materialise

VECTORS_AT_ONCE, QUERIES_AT_ONCE = 4_096, 1_024
#: Queries that share one copy of a block of vectors.
QUERIES_A_TASK = 16_384
#: Scores of one pair may differ by this much between matrix products.
ROUNDING = 1e-9


@dataclass
class MultiIndex:
    """Codebooks of the two halves, the vectors in each cell, and the blocks that cells are stored in."""

    books: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    block: np.ndarray
    slices: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        a, b = (_nearest(half, book) for half, book in zip(_halves(vectors), self.books))
        return a * len(self.books[1]) + b

    def visited(self, query: np.ndarray, wanted: float) -> list[int]:
        """Cells by ascending summed distance (least inner product lost) until they hold ``wanted`` vectors."""
        far = [-book @ half for half, book in zip(_halves(query), self.books)]
        first, second = (np.argsort(d, kind="stable") for d in far)
        a, b = far[0][first].tolist(), far[1][second].tolist()
        queue, seen, found = [(a[0] + b[0], 0, 0)], 0, []
        while queue and seen < wanted:
            _, i, j = heapq.heappop(queue)
            cell = int(first[i]) * len(b) + int(second[j])
            if self.counts[cell]:
                found.append(cell)
                seen += self.counts[cell]
            if j + 1 < len(b):
                heapq.heappush(queue, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(queue, (a[i + 1] + b[0], i + 1, 0))
        return found


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[-1] + 1) // 2
    return vectors[..., :middle], vectors[..., middle:]


def _nearest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book ** 2).sum(axis=1) - 2 * rows @ book.T, axis=1)


def codebook(rows: np.ndarray, size: int, steps: int = 15, seed: int = 7) -> np.ndarray:
    """Centroids of ``rows`` by Lloyd's steps; one that nothing is near stays where it is."""
    rows = np.unique(rows, axis=0)
    book = rows[np.random.default_rng(seed).permutation(len(rows))[:size]].copy()
    for _ in range(steps):
        near = _nearest(rows, book)
        count = np.bincount(near, minlength=len(book))
        for k in np.flatnonzero(count):
            book[k] = rows[near == k].mean(axis=0)
    return book


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``v`` of the rows that can be compared: with an id, finite, complete and not zero.

    Rows that share an id count once, with the smallest vector.
    """
    complete = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("v"))
    return rows.where(F.col("vec_id").isNotNull() & complete & F.exists("v", lambda x: x != 0)).groupBy("vec_id").agg(
        F.min("v").alias("v"))


def build(vectors: DataFrame, centroids: int, sample: int) -> tuple[MultiIndex | None, DataFrame]:
    """The index and all ``vectors`` with their cells; the codebooks come from at most ``sample`` of them."""
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["v"]
    if not len(drawn):
        return None, vectors.withColumn("cell", F.lit(0))
    width = int(drawn.map(len).mode()[0])
    rows = np.stack([v for v in drawn if len(v) == width]).astype(np.float64)
    index = MultiIndex(tuple(codebook(half, centroids) for half in _halves(rows)), *[np.zeros(0, int)] * 3)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(index.cells(_matrix(batch.column("v"))).astype(np.int32)))

    kind = vectors.schema["v"].dataType.simpleString()
    placed = materialise(vectors.where(F.size("v") == width).mapInArrow(place, f"vec_id long, v {kind}, cell int"))
    counts = np.zeros(len(index.books[0]) * len(index.books[1]), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        counts[cell] = n
    slices = np.maximum(1, -(-counts // VECTORS_AT_ONCE))
    block, filled = np.zeros(len(counts), np.int64), 0
    for cell, n in enumerate(counts.tolist()):
        new = cell > 0 and (filled + n > VECTORS_AT_ONCE)
        block[cell] = block[cell - 1] + new if cell else 0
        filled = n if new else filled + n
    # A cut cell has its block for itself, as whatever comes next no longer fits.
    return MultiIndex(index.books, counts, block, slices), placed


def _rank_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a block for each query, among the cells that it visits."""
    found: list[tuple[np.ndarray, ...]] = []
    if vectors.num_rows and queries.num_rows:
        rows, asked = _matrix(vectors.column("v").combine_chunks()), _matrix(queries.column("v").combine_chunks())
        ids, asking = vectors.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
        cell = vectors.column("cell").to_numpy()
        lists = queries.column("cells").combine_chunks()
        visitor = np.repeat(np.arange(len(asking)), lists.value_lengths().to_numpy())
        visited = lists.flatten().to_numpy()
        scores = np.full((len(asking), len(ids)), -np.inf)
        for c in np.unique(cell):
            inside, who = np.flatnonzero(cell == c), visitor[visited == c]
            scores[np.ix_(who, inside)] = asked[who] @ rows[inside].T
        scores[asking[:, None] == ids[None, :]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asking), -np.inf)
        q, v = np.nonzero((scores >= least[:, None] - ROUNDING) & (scores > -np.inf))
        # Summed in one fixed order, so that equal vectors have equal scores.
        exact = np.zeros(len(q))
        for d in range(rows.shape[1]):
            exact += asked[q, d] * rows[v, d]
        found.append((asking[q], ids[v], exact))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _rank_blocks(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """As :func:`_rank_block`, for a bounded number of queries at a time."""
    starts = range(0, max(1, queries.num_rows), QUERIES_AT_ONCE)
    return pa.concat_tables([_rank_block(vectors, queries.slice(at, QUERIES_AT_ONCE), k) for at in starts])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.6, centroids: int = 64,
            sample: int = 20_000, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product that are found for each query, nearest first.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query is never its own neighbour.  With fewer than ``k``
    others, all of them are returned, and an empty table gives none.  Vectors that are null,
    zero, incomplete or not finite take no part, nor do those of another length
    than most.  ``share`` of all vectors are compared with each query.
    """
    rows = usable(vectors, vec_id, vector)
    # Of equal vectors only the first k, and one more for a query among them, can be in a result.
    same = Window.partitionBy("v").orderBy("vec_id")
    rows = materialise(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"))
    index, placed = build(rows, centroids, sample)
    if index is None:
        return placed.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    # Few vectors are compared whole: a query itself is among them, and k others are wanted.
    wanted = max(share * index.counts.sum(), k + 1)
    asked = usable(queries, vec_id, vector).where(F.size("v") == sum(b.shape[1] for b in index.books))
    parts = max(1, -(-asked.count() // QUERIES_A_TASK))

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            piece = batch.column("vec_id").to_numpy() % index.slices[cell]
            yield batch.append_column("block", pa.array(index.block[cell])).append_column("piece", pa.array(piece))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            taken, blocks, pieces, cells = [], [], [], []
            for number, query in enumerate(_matrix(batch.column("v"))):
                visited = np.array(index.visited(query, wanted))
                own = index.block[visited]
                for block in np.unique(own):
                    inside = visited[own == block]
                    for piece in range(int(index.slices[inside].max())):
                        taken.append(number), blocks.append(block), pieces.append(piece), cells.append(inside)
            chosen = batch.take(pa.array(taken, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array(blocks, pa.int64()), pa.array(pieces, pa.int64()),
                 pa.array(cells, pa.list_(pa.int32()))], ["query_id", "v", "block", "piece", "cells"])

    kind = rows.schema["v"].dataType.simpleString()
    keys = ["block", "piece", "part"]
    left = placed.mapInArrow(stored, f"vec_id long, v {kind}, cell int, block long, piece long").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = asked.mapInArrow(visits, f"query_id long, v {kind}, block long, piece long, cells array<int>").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: _rank_blocks(a, b, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
