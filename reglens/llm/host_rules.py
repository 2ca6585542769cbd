"""Document quality rules with verdicts on whole hosts.

Each text is measured by itself.  The share of failing documents of a host is
then shrunk towards the share of all hosts by a beta prior fitted to the host
rates, so that a host with few documents is judged mostly by the prior and a
host with many by its own record.  Documents of a host whose shrunk rate is too
high go, whatever their own measures say.

Everything is built from DataFrame functions.  The text is read once and never
shuffled: only its measures are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglens.llm.lineage import materialise

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(starts: Column, width: int) -> Column:
    """Positions covered by windows of ``width`` at the ascending ``starts``."""
    new = lambda seen, at: F.least(F.lit(width), at - seen["last"])
    zero = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(starts, zero, lambda seen, at: F.struct(at.alias("last"), (seen["n"] + new(seen, at)).alias("n")),
                       lambda seen: seen["n"])


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``words``."""
    hashes = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))).otherwise(
        F.array().cast("array<bigint>"))

    def from_sorted(pairs: Column) -> Column:
        same = lambda pair, k: F.coalesce(F.get(pairs, k)["h"] == pair["h"], F.lit(False))
        twice = F.filter(pairs, lambda pair, k: same(pair, k - 1) | same(pair, k + 1))
        return _covered(F.array_sort(F.transform(twice, lambda pair: pair["i"])), 3)

    def from_hashes(found: Column) -> Column:
        pairs = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _bind(F.array_sort(pairs), from_sorted))

    return _bind(hashes, from_hashes)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows found twice or more).
    Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, SPACES), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = _bind(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    without = lambda chars: F.length(F.translate(body, chars, ""))
    return docs.withColumns({
        "_words": measured,
        "word_chars": without(" \t\n\x0b\x0c\r").cast("long"),
        "n_symbols": (F.length(body) - without(SYMBOLS)).cast("long"),
        "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({"n_words": F.col("_words.n").cast("long"),
                    "n_repeat_words": F.col("_words.repeated").cast("long")}).drop("_words")


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host: documents, failures and the failure rate shrunk by a beta prior.

    The prior's mean is the failure rate of all documents and its strength
    follows from how much the host rates differ (method of moments).  With one
    host, or hosts that all agree, it counts as much as ``1e6`` documents.
    """
    hosts = judged.groupBy(host).agg(F.count(F.lit(1)).alias("host_docs"),
                                     F.sum(F.col(failed).cast("long")).alias("host_failed"))
    rate = F.col("host_failed") / F.col("host_docs")
    spread = F.coalesce(F.var_pop(rate), F.lit(0.0))
    total = hosts.agg((F.sum("host_failed") / F.sum("host_docs")).alias("_mean"), spread.alias("_spread"))
    strength = F.least(F.lit(1e6), F.greatest(F.lit(1.0), F.try_divide(
        F.col("_mean") * (1 - F.col("_mean")), F.col("_spread")) - 1))
    prior = total.select("_mean", F.coalesce(strength, F.lit(1e6)).alias("_strength"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        host, "host_docs", "host_failed",
        ((F.col("host_failed") + F.col("_mean") * F.col("_strength"))
         / (F.col("host_docs") + F.col("_strength"))).alias("host_rate"))


def apply_host_rules(docs: DataFrame, host: str = "source", text: str = "text", min_words: int = 50,
                     max_repeated: float = 0.5, max_host_rate: float = 0.5) -> DataFrame:
    """Judge every document by its own rules and by the record of its host.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated windows.  ``kept``: the base rules hold
    and the host's shrunk failure rate is at most ``max_host_rate``.  Documents
    without a host share one record.  Repeated rows are judged as they come, one
    result each; an empty table gives an empty result.  Returns all columns but
    the text.
    """
    measured = measure(docs, text).drop(text).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (F.col("n_repeat_words") > F.lit(max_repeated) * F.col("n_words")))
    judged = materialise(measured)
    rates = host_rates(judged.select(F.col(host).alias("_host"), "base_failed"), "_host", "base_failed")
    mine = judged.drop("host_docs", "host_failed", "host_rate", "kept")
    return mine.join(rates, mine[host].eqNullSafe(rates["_host"]), "left").drop("_host").withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
