"""Spelling variants: words that one edit parts from a far more common word.

All pairs of a large vocabulary cannot be compared.  So each letter is reduced to
one of a few symbols.  If one inserted, deleted or replaced letter parts two
words, then one edit at most parts their reduced forms.  Reduced words have few
neighbours, as their alphabet is small: all of them are written out and joined to
the reduced vocabulary.  The words behind each match are then compared in full,
so that what the reduction confuses costs work but never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglens.llm.lineage import materialise

#: Runs of letters, those of Latin-1 included.
LETTERS = r"[A-Za-zÀ-ÿ]"
SYMBOLS = "0123"
#: Every letter's symbol, dealt so that common letters part.
REDUCED = {letter: SYMBOLS[n % len(SYMBOLS)] for n, letter in enumerate("etaoinshrdlucmfwypvbgkjqxz")}


def lower(words: Column) -> Column:
    """Small letters for A to Z and no others."""
    return F.translate(words, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reduce_word(word: Column) -> Column:
    """Each letter's symbol; whatever is no letter from a to z has the last one."""
    plain = F.translate(word, "".join(REDUCED), "".join(REDUCED.values()))
    return F.regexp_replace(plain, f"[^{SYMBOLS}]", SYMBOLS[-1])


def neighbourhood(reduced: Column) -> Column:
    """A reduced word and all strings of symbols that one edit makes of it, each once."""
    cut = F.sequence(F.lit(0), F.length(reduced))

    def edited(put: str, left_out: int) -> Column:
        return F.transform(cut, lambda at: F.concat(
            F.substr(reduced, F.lit(1), at), F.lit(put), F.substr(reduced, at + 1 + left_out)))

    # At the last place nothing is left to replace or delete: an insertion once more, and the word itself.
    return F.array_distinct(F.concat(edited("", 1), *(edited(s, left_out) for s in SYMBOLS for left_out in (0, 1))))


def near_pairs(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` with their counts ``n`` and ``near_n``: all pairs that one edit parts, both ways round.

    ``words`` has each ``word`` once, with its count ``n``.
    """
    # A reduced word goes by a 32-bit hash: two that share one only make more pairs to compare.
    reduced = reduce_word(F.col("word"))
    codes = F.array_distinct(F.transform(neighbourhood(reduced), lambda r: F.hash(r)))
    # Being neighbours is mutual, so the half that leads to larger hashes finds every pair.
    half = words.withColumn("code", F.hash(reduced)).select(
        "word", "n", "code", F.explode(F.filter(codes, lambda c: c >= F.col("code"))).alias("other"))
    held = words.select(F.hash(reduced).alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    once = (F.col("code") != F.col("other")) | (F.col("word") < F.col("near"))
    pairs = half.join(held, "other").where(once & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each ``word`` with its count ``n``, its standard ``form`` and the ``root`` of its group.

    The form is the most frequent of the words that one edit parts from it (of
    equal ones the first in code-point order), if that is at least ``ratio`` times
    as frequent; else it is null.  ``n_near`` counts those words, and ``form_n``
    is the form's count.  The root is reached by following forms, and is the word
    itself where there is none.  Rows of one word count together.  Null words are
    left out, as are those whose count is null or not positive.  ``ratio`` must be
    larger than 1, as forms could lead in circles otherwise.
    """
    if ratio <= 1:
        raise ValueError("ratio must be larger than 1")
    words = materialise(words.where("word is not null and n > 0").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    near = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    chosen = F.col("best.near_n") >= ratio * F.col("n")
    formed = materialise(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"),
        F.when(chosen, F.col("best.near_n")).alias("form_n")))
    # Counts grow at each step, so there are no circles; every round doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_runs(docs: DataFrame, shortest: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``shortest`` letters in the whole texts, in small letters."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", lower(F.col("word")))


def count_words(runs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``shortest`` code points that occur ``least`` times or more."""
    return runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
