"""Lexical search, spelling variants and language-model scores against plain versions, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reglens.llm import count_filter, lexical_search, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, item_id long, word string, n long"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Nulls, empty, very long and repeated texts, ties and letters beyond ASCII."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices(["ka", "Lo", "mi", "É", "te", "7", "ß"], k=rng.randint(1, 3)))
    texts = [None, "", " \t", "--", "ka", "KA mi", "É é ß", *(" ".join(word() for _ in range(rng.randint(3, 60))) for _ in range(40))]
    texts += texts[-5:] * 3 + [" ".join(word() for _ in range(20_000))]
    return [(k, text, 1, "x", 2) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(5)


def best_documents(docs: list[tuple], items: dict[int, set[str]], k: int) -> set[tuple]:
    """Every document scored for every item, in whole numbers."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counts = [(doc, Counter(terms(text))) for doc, text, *_ in docs]
    number, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    having, found = Counter(t for _, c in counts for t in c), set()
    for item, asked in items.items():
        weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * having[t] + 1))) for t in asked}
        scores = []
        for doc, c in counts:
            damping = 10 + 90 * c.total() * number // length
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * damping)) for t in asked if t in c)
            scores += [(-score, doc)] if score and doc is not None else []
        found |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("characters", [1_000_000, 20])
def test_lexical_search_scores_every_document(spark, docs, texts, characters):
    asked = [(5, "ka mi, lo"), (5, "TE te"), (6, "É"), (7, "unheard of"), (8, None), (None, "ka"), (9, "ßka lo7")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    extra = docs.union(spark.createDataFrame([(None, "ka ka ka", 1, "x", 2)], DOCS))
    got = lexical_search.search(extra, items, k=4, characters=characters)
    want = best_documents([*texts, (None, "ka ka ka")], {5: {"ka", "mi", "lo", "te"}, 6: {"É"}, 9: {"ßka", "lo7"}}, k=4)
    assert len(want) == 12 and {tuple(r) for r in got.collect()} == want


def test_lexical_search_of_nothing(docs):
    assert lexical_search.search(docs.limit(0), docs.select("item_id", "text")).isEmpty()
    assert lexical_search.search(docs, docs.select("item_id", "text").limit(0)).isEmpty()


def test_narrow_tiles_add_up_to_the_same_scores(monkeypatch):
    rng = np.random.default_rng(2)
    item, term = np.nonzero(rng.random((7, 50)) < 0.3)
    asked = lexical_search.ItemTerms(item, term, rng.integers(1, 30_000, 50)[term])
    document, column = np.nonzero(rng.random((9, 50)) < 0.4)
    impact = rng.integers(1, 1_000_000, len(column))
    whole = lexical_search.score_tile(asked, 7, column, document, impact, 9)
    monkeypatch.setattr(lexical_search, "TERMS_A_TILE", 3)
    assert (lexical_search.score_tile(asked, 7, column, document, impact, 9) == whole).all()
    first = {t: w for i, t, w in zip(asked.item, asked.term, asked.weight) if i == 0}
    assert whole[0, 0] == sum(first.get(c, 0) * v for d, c, v in zip(document, column, impact) if d == 0)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_are_all_found(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abeé", k=rng.randint(3, 6))): rng.choice([1, 3, 40, 500, 6_000]) for _ in range(400)}
    rows = [(w, n, 0) for w, n in counts.items()] + [(None, 5, 0), ("abcd", None, 0), ("aaaaa", 0, 0)]
    got = spelling_variants.group_variants(spark.createDataFrame(rows, "word string, n long, near long"))
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert {tuple(r) for r in got.collect()} == {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert any(form[w] and form[form[w]] for w in counts)
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_words_are_whole_runs_of_letters(spark):
    rows = spark.createDataFrame([(1, "Straße, STRASSE-Ünder x1straße"), (2, None), (3, ""), (4, "straße")], "doc_id long, text string")
    words = spelling_variants.count_words(spelling_variants.word_runs(rows), shortest=6, least=2)
    assert [tuple(r) for r in words.collect()] == [("straße", 3)]


def test_count_filter_misses_nothing():
    rng = np.random.default_rng(5)
    grams = rng.choice(1 << 32, 40_000, replace=False).astype("<u4")
    counts = np.minimum(rng.zipf(1.6, 20_000), 10**6)
    held = count_filter.CountFilter.of(grams[:20_000], counts)
    levels = count_filter.levels_of(counts)
    assert (held.levels(grams[:20_000]) >= levels).all() and (held.levels(grams[:20_000]) == levels).mean() > 0.98
    assert (held.levels(grams[20_000:]) > 0).mean() < 0.01
    middle = count_filter.counts_of(levels)
    assert (middle[counts <= 3] == counts[counts <= 3]).all() and (np.abs(middle / counts - 1) <= 0.5).all()


@pytest.mark.parametrize("segment", [8_000_000, 3_000])
@pytest.mark.parametrize("order", [2, 3])
def test_scores_are_those_of_exact_counts(docs, texts, order, segment):
    blocks = count_filter.pack(docs, train="doc_id % 3 != 0")
    model = count_filter.fit(blocks, order=order, segment=segment)
    assert (model.parts > 1) == (segment < 10_000)
    got = {r["doc_id"]: tuple(r)[1:] for r in count_filter.score(blocks, model, segment=segment).collect()}
    split = {d: [None, *re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for d, t, *_ in texts}
    counts = Counter(tuple(s[max(0, k - size + 1):k + 1]) for d, s in split.items() if d % 3
                     for size in range(1, order + 1) for k in range(max(1, size - 1), len(s)))
    single = {g: n for g, n in counts.items() if len(g) == 1}
    total, seen = sum(single.values()), len(single)
    rounded = lambda n: float(count_filter.counts_of(count_filter.levels_of(np.array([n]))[0])) if n else 0.0
    assert (model.tokens, model.distinct) == (total, seen)
    close = 0
    for doc, tokens in split.items():
        base, sums = 0.0, np.zeros(len(count_filter.STRENGTHS))
        for k in range(1, len(tokens)):
            p = (single.get((tokens[k],), 0) + 1) / (total + seen + 1)
            base += math.log10(p)
            mixed = np.full(len(sums), p)
            for size in range(2, min(order, k + 1) + 1):
                gram = tuple(tokens[k - size + 1:k + 1])
                before = single.get(gram[:1], 0) if size == 2 else rounded(counts[gram[:-1]])
                if before:
                    share = min(1.0, rounded(counts[gram]) / before)
                    mixed = count_filter.STRENGTHS * share + (1 - count_filter.STRENGTHS) * mixed
            sums += np.log10(mixed)
        want = sums.max() + math.log10(np.mean(10 ** (sums - sums.max())))
        n_tokens, n_known, base_score, score = got[doc]
        assert (n_tokens, n_known) == (len(tokens) - 1, sum((t,) in single for t in tokens[1:]))
        assert base_score == pytest.approx(base, rel=1e-9) and score >= base - math.log10(len(sums)) - 1e-9
        close += abs(score - want) <= 0.02 * abs(want) + 0.05
    # A filter gives a few n-grams too large a count.
    assert close >= 0.9 * len(split)


def test_scores_without_training_texts(docs):
    blocks = count_filter.pack(docs, train="false")
    scores = count_filter.score(blocks, count_filter.fit(blocks)).collect()
    assert len(scores) == docs.count() and {(r["n_known"], r["base_score"], r["score"]) for r in scores} == {(0, 0.0, 0.0)}
    empty = count_filter.pack(docs.limit(0), train="true")
    assert count_filter.score(empty, count_filter.fit(empty)).isEmpty()
    assert count_filter.score(blocks, count_filter.fit(empty)).count() == docs.count()
