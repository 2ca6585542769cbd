"""Ranked lexical search of many items at once, by dense blocked matrix products.

The terms of a bounded set of items make a compact vocabulary.  A tile of it
holds each item's term weights, and a tile of documents the impact of each term
on each of them.  Their product adds up the scores of all items and documents of
the tile.  All numbers are whole, and a tile is so narrow that no partial sum
reaches 2^53, so float64 holds every one exactly and the order of the additions
does not matter.

A term counts the more the fewer documents have it, and the more often a document
repeats it, less so in long documents.  All of this is integer arithmetic but for
the logarithm in the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglens.llm.batches import small
from reglens.llm.lineage import materialise
from reglens.llm.words import LETTERS_AND_DIGITS, words_of

#: Characters of items whose terms are sent to every task at a time; more items are searched in several passes.
CHARACTERS_AT_ONCE = 2_000_000
TERMS_A_TILE, DOCUMENTS_A_TILE, ITEMS_A_TILE = 4_096, 1_024, 1_024
#: No impact of a term on a document is larger.
LARGEST_IMPACT = 1_000_000
FOUND = "item_id long, doc_id long, score long"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term in order, and the number of the text that has it."""
    words = words_of(texts, LETTERS_AND_DIGITS, lower=True)
    return words.hashes(), np.repeat(np.arange(len(texts)), np.diff(words.first))


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Of each document the number of all terms, and which terms of the sorted ``vocabulary`` it has how often."""
    for batch in small(batches):
        hashes, owner = _terms(batch.column(1))
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        pairs, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
        cuts = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.bincount(owner, minlength=batch.num_rows)),
             pa.ListArray.from_arrays(cuts, pa.array(pairs % len(vocabulary), pa.int32())),
             pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])


def best_of(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows of each item with the highest scores; of equal scores those of the smaller documents."""
    found = found.sort_values(["item_id", "score", "doc_id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("item_id", sort=False).cumcount() < k]


@dataclass
class ItemTerms:
    """The weight of each term that an item has: numbers of the item and the term, by item, and the weight."""

    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def tile(self, first: int, last: int) -> ItemTerms:
        """The items from ``first`` up to ``last``, numbered from 0."""
        inside = slice(*np.searchsorted(self.item, [first, last]))
        return ItemTerms(self.item[inside] - first, self.term[inside], self.weight[inside])


def score_tile(asked: ItemTerms, items: int, term: np.ndarray, owner: np.ndarray, impact: np.ndarray, documents: int) -> np.ndarray:
    """The scores of documents (columns) for items (rows), from the impact of each ``term`` on the document ``owner``."""
    used = np.intersect1d(asked.term, term)
    widest = min(TERMS_A_TILE, (1 << 53) // (LARGEST_IMPACT * max(1, int(asked.weight.max(initial=1)))))
    scores = np.zeros((items, documents), np.int64)
    for first in range(0, len(used), widest):
        vocabulary = used[first:first + widest]
        tiles = []
        for rows, row, column, value in ((items, asked.item, asked.term, asked.weight), (documents, owner, term, impact)):
            place = np.minimum(np.searchsorted(vocabulary, column), len(vocabulary) - 1)
            known = vocabulary[place] == column
            tiles.append(np.zeros((rows, len(vocabulary))))
            tiles[-1][row[known], place[known]] = value[known]
        scores += (tiles[0] @ tiles[1].T).astype(np.int64)
    return scores


def _search(batches: Iterator[pa.RecordBatch], ids: np.ndarray, asked: ItemTerms, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of a partition for each item."""
    best = pd.DataFrame({"item_id": ids[:0], "doc_id": ids[:0], "score": ids[:0]})
    for batch in small(batches, DOCUMENTS_A_TILE):
        term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        owner = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        impact = 1_000_000_000 * times // (1_000 * times + 8 * batch.column("m").to_numpy()[owner])
        documents, found = batch.column("doc_id").to_numpy(), [best]
        for first in range(0, len(ids), ITEMS_A_TILE):
            here = ids[first:first + ITEMS_A_TILE]
            scores = score_tile(asked.tile(first, first + len(here)), len(here), term, owner, impact, len(documents))
            # All that tie with the k-th score stay, as their ids decide.
            least = np.partition(scores, -k, axis=1)[:, -k] if len(documents) > k else np.zeros(len(here), np.int64)
            item, document = np.nonzero(scores >= np.maximum(least, 1)[:, None])
            found.append(pd.DataFrame({"item_id": here[item], "doc_id": documents[document], "score": scores[item, document]}))
        best = best_of(pd.concat(found), k)
    yield pa.RecordBatch.from_pandas(best, preserve_index=False)


def _pass(docs: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """Search all documents for items that are few enough for every task."""
    hashes, owner = _terms(pa.array(items["text"], pa.string()))
    ids, row = np.unique(items["item_id"].to_numpy(np.int64), return_inverse=True)
    vocabulary, term = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], FOUND)
    counted = materialise(docs.mapInArrow(partial(_count_terms, vocabulary=vocabulary),
                                          "doc_id long, n long, terms array<int>, times array<int>"))
    texts, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[having["term"]] = having["count"]
    weight = np.array([floor(1_000 * log((2 * texts + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    item, term = np.unique(np.stack([row[owner], term]), axis=1)
    # Documents of average length have 100 here, empty ones 10; decimals hold the product at any size.
    damping = F.expr(f"100 - 90 + (cast(90 * n as decimal(19, 0)) * cast({texts} as decimal(18, 0))) div {max(1, length)}")
    return counted.where("doc_id is not null and size(terms) > 0").select(
        "doc_id", "terms", "times", damping.alias("m")).mapInArrow(
        partial(_search, ids=ids, asked=ItemTerms(item, term, weight[term]), k=k), FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
           text: str = "text", characters: int = CHARACTERS_AT_ONCE) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Only documents that share a term with the item are found; equal scores go by
    ascending ``doc_id``.  An item's terms count once each, also if several rows
    have its id.  Null texts have no terms.  Documents without an id count in the
    statistics but are never found; items without an id are not searched for.
    Repeated documents are found as often as they occur.  Empty tables find nothing.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).where(
        "item_id is not null and text is not null")
    passes = max(1, -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // characters))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = reduce(DataFrame.unionByName, (_pass(docs, asked.where(part == n).toPandas(), k) for n in range(passes)))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
