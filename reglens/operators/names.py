"""Name search over the register and linking of listed issuers to register entities.

A hit contains the search text as whole words, ignoring case: bounded by the
start, the end or a character that is neither a letter nor a digit.  Linking
many issuers to a large register never pairs every issuer with every entity:
names are split into words, each search is blocked on its rarest word, and
only entities holding that word are checked with the exact rule.  Every word
of a whole-word match is itself a whole word of the name, so the blocking
loses no hit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reglens.operators.register import ENTITIES_SQL

#: Characters that are neither a letter nor a digit separate words.
WORD_SPLIT = r"[^\p{L}\p{N}]+"
#: Suffixes removed from a listed name, in this order, before searching.
ISSUER_SUFFIXES = (" ASA", " S.A.", " plc")


def whole_word_pattern(search: Column) -> Column:
    """A Java regex matching ``search`` literally as whole words."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(search, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))


def contains_words(name: Column, search: Column) -> Column:
    """True when upper-cased ``name`` contains upper-cased ``search`` as whole words."""
    return F.regexp_like(F.upper(name), whole_word_pattern(F.upper(search)))


def search_entities(entities: DataFrame, name: str | None = None, org_ids: Sequence[str] | None = None,
                    legal_forms: Sequence[str] | None = None, min_emp: int | None = None,
                    max_emp: int | None = None, limit: int = 1000) -> DataFrame:
    """Entities passing every given filter, exact name matches first, then by org_id.

    No Unicode normalisation is applied: a decomposed letter differs from a
    composed one.
    """
    cond = F.lit(True)
    if name is not None:
        cond = cond & contains_words(F.col("name"), F.lit(name))
    if org_ids is not None:
        cond = cond & F.col("org_id").isin(*org_ids)
    if legal_forms is not None:
        cond = cond & F.col("legal_form").isin(*legal_forms)
    emp = F.coalesce(F.col("employees"), F.lit(0))
    if min_emp is not None:
        cond = cond & (emp >= min_emp)
    if max_emp is not None:
        cond = cond & (emp <= max_emp)
    exact = (F.upper(F.col("name")) == F.upper(F.lit(name))) if name is not None else F.lit(False)
    return (
        entities.where(cond)
        .select("org_id", "name", "legal_form", "employees", F.coalesce(exact, F.lit(False)).alias("exact"))
        .orderBy(F.desc("exact"), "org_id")
        .limit(limit)
    )


def strip_suffixes(name: Column, suffixes: Sequence[str] = ISSUER_SUFFIXES) -> Column:
    """Remove each suffix in turn when the name ends with it (case-sensitive)."""
    out = name
    for suffix in suffixes:
        out = F.when(
            out.endswith(suffix), F.substring(out, F.lit(1), F.length(out) - len(suffix))
        ).otherwise(out)
    return out


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.upper(text), WORD_SPLIT), lambda w: F.length(w) > 0))


def link_issuers(issuers: DataFrame, entities: DataFrame, k: int = 5) -> DataFrame:
    """Link each issuer to a register entity by name; say whether the link is exact.

    Hits rank exact (whole name equal ignoring case) first, then by org_id;
    the first ``k`` are kept and the first of them is the link.
    """
    searches = issuers.select("ticker", "name", strip_suffixes(F.col("name")).alias("search"))
    entity_words = entities.select("org_id", F.explode(_words(F.col("name"))).alias("word"))
    word_freq = entity_words.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    search_words = searches.select("ticker", F.explode(_words(F.col("search"))).alias("word"))
    rarest = (
        search_words.join(word_freq, "word", "left")
        .groupBy("ticker")
        .agg(F.min_by("word", F.struct(F.coalesce(F.col("freq"), F.lit(0)), F.col("word"))).alias("word"))
    )
    candidates = rarest.join(entity_words, "word", "inner").select("ticker", "org_id").distinct()
    ent = entities.select("org_id", F.col("name").alias("register_name"), "legal_form")
    hits = (
        candidates.join(searches, "ticker").join(ent, "org_id")
        .where(contains_words(F.col("register_name"), F.col("search")))
        .withColumn("_exact", F.upper(F.col("register_name")) == F.upper(F.col("name")))
    )
    w = Window.partitionBy("ticker").orderBy(F.desc("_exact"), F.asc("org_id"))
    kept = hits.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.lit(k))
    summary = kept.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.max("_exact").alias("exact"),
        F.min_by(F.struct("org_id", "register_name", "legal_form"), F.col("_rank")).alias("first"),
    )
    out = issuers.select("ticker", "name").join(summary, "ticker", "left")
    return out.select(
        "ticker", "name",
        F.coalesce(F.col("n_hits"), F.lit(0)).cast("int").alias("n_hits"),
        F.coalesce(F.col("exact"), F.lit(False)).alias("exact"),
        F.col("first.org_id").alias("org_id"),
        F.col("first.register_name").alias("register_name"),
        F.col("first.legal_form").alias("legal_form"),
    ).orderBy("ticker")


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the search and linking queries return.
# A whole-word match is written with padding: a non-letter-non-digit (or the
# added space at either end) on both sides of the search text.

_BOUND = r"[^\p{L}\p{N}]"

SEARCH_ENTITIES_SQL = ENTITIES_SQL + rf"""
SELECT org_id, name, legal_form, employees, coalesce(upper(name) = upper('fisk'), false) AS exact
FROM entities
WHERE regexp_matches(' ' || upper(name) || ' ', '{_BOUND}' || regexp_escape(upper('fisk')) || '{_BOUND}')
  AND legal_form IN ('AS', 'ASA') AND coalesce(employees, 0) >= 10
ORDER BY exact DESC, org_id LIMIT 1000
"""

LINK_ISSUERS_SQL = ENTITIES_SQL + rf"""
, s1 AS (SELECT ticker, name, CASE WHEN ends_with(name, ' ASA') THEN left(name, length(name) - 4) ELSE name END AS q
         FROM issuers),
s2 AS (SELECT ticker, name, CASE WHEN ends_with(q, ' S.A.') THEN left(q, length(q) - 5) ELSE q END AS q FROM s1),
s3 AS (SELECT ticker, name, CASE WHEN ends_with(q, ' plc') THEN left(q, length(q) - 4) ELSE q END AS q FROM s2),
hits AS (
  SELECT i.ticker, e.org_id, e.name AS register_name, e.legal_form, upper(e.name) = upper(i.name) AS exact
  FROM s3 i JOIN entities e
    ON regexp_matches(' ' || upper(e.name) || ' ', '{_BOUND}' || regexp_escape(upper(i.q)) || '{_BOUND}')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY exact DESC, org_id) AS k FROM hits),
kept AS (SELECT * FROM ranked WHERE k <= 5),
summary AS (
  SELECT ticker, count(*) AS n_hits, bool_or(exact) AS exact,
         arg_min({{'o': org_id, 'n': register_name, 'f': legal_form}}, k) AS first
  FROM kept GROUP BY ticker)
SELECT i.ticker, i.name, CAST(coalesce(s.n_hits, 0) AS INTEGER) AS n_hits, coalesce(s.exact, false) AS exact,
       s.first.o AS org_id, s.first.n AS register_name, s.first.f AS legal_form
FROM issuers i LEFT JOIN summary s USING (ticker) ORDER BY i.ticker
"""
