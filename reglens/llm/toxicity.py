"""Toxicity of texts by a support vector machine on a gapped subsequence kernel.

Two words are alike if they share subsequences of four characters, where every
character left out between them weakens the match: ``idiot``, ``id.iot`` and
``idxiot`` stay close.  The kernel is approximated by Nyström landmarks.  As a
landmark is a sum of subsequences, the trained machine folds into one weight for
each subsequence, and a word is scored by adding up the weights of its own.

Labels belong to whole sentences or texts, and one insult is enough.  So the
machine learns from the strongest word of each text: it starts from the
subsequences that toxic texts have more of, then trains and chooses again.
Letters spelled out one by one are read as one word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.llm.batches import give_back, small, tidy

TABLE = 1 << 20
DECAY = 0.6
#: Places of the second to fourth character after the first, with at most two characters left out.
GAPS = [(a, b, c) for c in range(3, 6) for b in range(2, c) for a in range(1, b)]
LONGEST_UNIT = 24
KEPT_WORDS = 200_000
SPELLED = re.compile(r"(?<!\w)\w(?:[ .*_-]\w){3,}(?!\w)")
EDGES = ".,;:!?\"'()[]{}<>«»„“”…"
STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def units(text: str) -> list[str]:
    """The words of a text in lower case, then the words that it spells out letter by letter."""
    text = text.lower()
    return text.split() + [re.sub(r"[ .*_-]", "", found) for found in SPELLED.findall(text)]


def _pieces(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Marked words, the long ones in overlapping pieces, and the number of each piece's word."""
    found, owner = [], []
    for number, word in enumerate(words):
        word = f"\x02{word.strip(EDGES)}\x03"
        for at in range(0, max(1, len(word) - LONGEST_UNIT // 2), LONGEST_UNIT // 2):
            found.append(word[at:at + LONGEST_UNIT])
            owner.append(number)
    return found, np.array(owner, np.int64)


def _subsequences(pieces: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: the number of each subsequence in the table, its piece and its weight."""
    codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(p) for p in pieces], np.int64)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    hashed = [codes * step for step in STEPS]
    for a, b, c in GAPS:
        at = np.flatnonzero(left > c)
        mixed = hashed[0][at] ^ hashed[1][at + a] ^ (hashed[2][at + b] >> 1) ^ (hashed[3][at + c] >> 2)
        mixed = (mixed ^ (mixed >> 15)) * STEPS[1]
        yield (mixed >> 12).astype(np.int64), piece[at], DECAY ** (c - 3)


def _norms(pieces: list[str]) -> np.ndarray:
    """The length of each piece as a vector, its subsequences counted one by one."""
    sizes = np.array([len(p) for p in pieces])
    return np.sqrt(sum(DECAY ** (2 * (c - 3)) * np.maximum(0, sizes - c) for _, _, c in GAPS)) + 1e-9


def score_words(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The weight of each word's subsequences over its length as a vector; of pieces of a word the largest."""
    scores = np.full(len(words), -np.inf)
    for at in range(0, len(words), 50_000):
        pieces, owner = _pieces(words[at:at + 50_000])
        total = np.zeros(len(pieces))
        for number, piece, weight in _subsequences(pieces):
            total += weight * np.bincount(piece, weights[number], len(pieces))
        np.maximum.at(scores, owner + at, total / _norms(pieces))
    return scores


def _vectors(words: list[str], columns: np.ndarray) -> np.ndarray:
    """Words as rows over the chosen subsequences."""
    pieces = [f"\x02{w.strip(EDGES)}\x03"[:LONGEST_UNIT] for w in words]
    place = np.full(TABLE, -1)
    place[columns] = np.arange(len(columns))
    rows = np.zeros((len(pieces), len(columns)), np.float32)
    for number, piece, weight in _subsequences(pieces):
        known = place[number] >= 0
        np.add.at(rows, (piece[known], place[number[known]]), weight)
    return rows / _norms(pieces)[:, None].astype(np.float32)


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost[inside]
        new = np.linalg.solve(np.eye(len(w)) + (xi * ci[:, None]).T @ xi, (xi * ci[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the line that turns a text's strongest word into a probability."""

    weights: np.ndarray
    slope: float
    shift: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def score(self, texts: list[str]) -> np.ndarray:
        """A probability for each text; a text without words has that of a harmless one."""
        split = [units(t) for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, score_words(new, self.weights).tolist()))
        most = np.array([max(map(self.known.__getitem__, words), default=0.0) for words in split])
        return 1 / (1 + np.exp(-np.clip(self.slope * most + self.shift, -30, 30)))


def train(texts: list[str], labels: list[int], landmarks: int = 400, rounds: int = 6, cost: float = 10.0) -> ToxicityModel:
    """Fit the machine to labelled sentences or texts; with one kind of label only, every score is its share."""
    y = np.array(labels, bool)
    if y.all() or not y.any():
        return ToxicityModel(np.zeros(TABLE, np.float32), 0.0, 30.0 if len(y) and y.all() else -30.0)
    numbers: dict[str, int] = {}
    bags = [np.array(sorted({numbers.setdefault(w, len(numbers)) for w in units(t)}), np.int64) for t in texts]
    words = list(numbers)
    counts = np.zeros((2, len(words)))
    for bag, toxic in zip(bags, y):
        counts[int(toxic), bag] += 1
    # A word speaks for toxicity if far more toxic than clean texts have it, or words like it.
    contrast = counts[1] / y.sum() - 3 * counts[0] / (~y).sum()
    # Some insults stand beside stronger ones only; those that many toxic and hardly any clean texts have count anyway.
    telling = np.flatnonzero((counts[1] >= max(5, 0.08 * y.sum())) & (
        counts[1] / y.sum() > 20 * (counts[0] + 0.5) / (~y).sum()))
    start = np.zeros(TABLE)
    for at in range(0, len(words), 50_000):
        pieces, owner = _pieces(words[at:at + 50_000])
        share = contrast[at + owner] / _norms(pieces)
        for number, piece, weight in _subsequences(pieces):
            start += np.bincount(number, weight * share[piece], TABLE)
    scores = score_words(words, start)
    # What clean texts say cannot be what makes a text toxic.
    open_to = counts[0] / (~y).sum() <= 0.05 * counts[1] / y.sum()
    bags_open = [bag[open_to[bag]] if toxic else bag for bag, toxic in zip(bags, y)]
    filled = [k for k, bag in enumerate(bags_open) if len(bag)]
    best = lambda k, n: bags_open[k][np.argsort(-scores[bags_open[k]], kind="stable")[:n]]
    weights = start
    for _ in range(rounds):
        toxic = np.concatenate([np.repeat(telling, counts[1, telling].astype(int)),
                                *(best(k, 1) for k in filled if y[k])])
        clean = np.unique(np.concatenate([best(k, 2) for k in filled if not y[k]] or [np.zeros(0, np.int64)]))
        clean = clean[np.argsort(-scores[clean], kind="stable")][:4_000]
        kinds, times = np.unique(toxic, return_counts=True)
        chosen = np.concatenate([kinds[np.argsort(-times, kind="stable")][:landmarks // 2],
                                 clean[np.linspace(0, len(clean) - 1, min(len(clean), landmarks // 2)).astype(int)]])
        marks = [words[i] for i in dict.fromkeys(chosen.tolist())]
        pieces = [f"\x02{w.strip(EDGES)}\x03"[:LONGEST_UNIT] for w in marks]
        columns = np.unique(np.concatenate([number for number, _, _ in _subsequences(pieces)]))
        basis = _vectors(marks, columns)
        values, axes = np.linalg.eigh((basis @ basis.T).astype(np.float64))
        good = values > 1e-6 * values.max()
        to_space = axes[:, good] / np.sqrt(values[good])
        rows = np.concatenate([kinds, clean])
        x = np.concatenate([_vectors([words[i] for i in rows[at:at + 500]], columns) @ basis.T
                            for at in range(0, len(rows), 500)]) @ to_space
        sign = np.concatenate([np.ones(len(kinds)), -np.ones(len(clean))])
        each = np.concatenate([times / times.sum(), np.full(len(clean), 1 / max(1, len(clean)))]) * cost * len(rows) / 2
        w = _support_vectors(np.column_stack([x, np.ones(len(x))]), sign, each)
        weights = np.zeros(TABLE)
        weights[columns] = basis.T @ (to_space @ w[:-1])
        scores = score_words(words, weights)
    most = np.array([scores[bag].max() if len(bag) else 0.0 for bag in bags])
    slope, shift = _logistic(most, y)
    return ToxicityModel(weights.astype(np.float32), slope, shift)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a slightly damped logistic fit in which both labels weigh the same."""
    rows = np.column_stack([x, np.ones(len(x))])
    each = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum()) * len(y)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        pull = rows.T @ (each * (y - p)) - 0.01 * w
        w += np.linalg.solve((rows * (each * p * (1 - p) + 1e-9)[:, None]).T @ rows + 0.01 * np.eye(2), pull)
    return float(w[0]), float(w[1])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, most_texts: int = 6_000, longest_text: int = 200_000) -> ToxicityModel:
    """Train on labelled documents that are not held out.

    A fixed number is enough to learn from: at most ``most_texts`` documents,
    chosen by a hash of their id among those of up to ``longest_text``
    characters, reach the driver.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    rows = docs.select("doc_id", "text").where(F.length("text") <= longest_text).join(F.broadcast(chosen), "doc_id")
    rows = rows.toPandas().sort_values("doc_id", kind="stable")
    texts, toxic = rows["text"].tolist(), rows["toxic"].tolist()
    del rows
    model = train(texts, toxic)
    del texts
    give_back()
    return model


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        texts = [t or "" for t in batch.column("_text").to_pylist()]
        yield batch.drop_columns(["_text"]).append_column("score", pa.array(model.score(texts), pa.float64()))


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row, in place of columns of these names.

    Only the text counts.  A null text scores as an empty one, and equal texts
    score alike.  An empty table stays empty.
    """
    rows = docs.drop("score", "predicted").withColumn("_text", F.col(text))
    schema = rows.drop("_text").withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(tidy(partial(_score, model=model)), schema).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
