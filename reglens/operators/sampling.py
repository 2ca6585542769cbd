"""Deterministic samples and capped, labelled extracts of the register.

Rules and strata are short configuration lists, so they are joined to the
entities as a broadcast table whose size is the length of that list.  Per-rule
quotas use a row number below a literal bound, which Spark turns into a
per-partition top-k before the shuffle (``WindowGroupLimit``): each task
sends at most ``bound`` rows per rule, however many companies match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reglens import DEFAULT_NOW
from reglens.operators.register import ENTITIES_SQL


@dataclass(frozen=True)
class Rule:
    """A sampling rule: companies of ``legal_form`` with employees in [min_emp, max_emp]."""

    name: str
    legal_form: str
    min_emp: int | None = None
    max_emp: int | None = None
    quota: int | None = None


#: The harvest sample's rules in priority order (name, legal form, min, max, quota).
DEFAULT_RULES = (
    Rule("asa-alle", "ASA"),
    Rule("as-250plus", "AS", 250, None, 385),
    Rule("as-50-249", "AS", 50, 249, 400),
    Rule("as-10-49", "AS", 10, 49, 400),
    Rule("as-1-9", "AS", 1, 9, 300),
    Rule("as-0", "AS", None, 0, 300),
)

#: Labelled strata of the source-profiling extracts (label, legal form, min, max, cap).
PROFILING_STRATA = (
    Rule("AS 0", "AS", 0, 0, 150),
    Rule("AS 1-9", "AS", 1, 9, 150),
    Rule("AS 10-49", "AS", 10, 49, 150),
    Rule("AS 50-249", "AS", 50, 249, 150),
    Rule("AS 250+", "AS", 250, None, 150),
    Rule("ASA", "ASA", None, None, 500),
    Rule("ENK", "ENK", None, None, 150),
    Rule("NUF", "NUF", None, None, 150),
    Rule("SA", "SA", None, None, 150),
)


def rules_frame(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """The rules as a DataFrame with their list position as ``rule_index``."""
    rows = [(i, r.name, r.legal_form, r.min_emp, r.max_emp, r.quota) for i, r in enumerate(rules)]
    return spark.createDataFrame(
        rows, "rule_index int, rule string, rule_form string, min_emp int, max_emp int, quota int"
    )


def match_rules(entities: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (entity, rule) pair where the form matches exactly and employees are in range.

    NULL employees count as 0; a missing bound is open.
    """
    emp = F.coalesce(F.col("employees"), F.lit(0))
    cond = (
        (F.col("legal_form") == F.col("rule_form"))
        & (F.col("min_emp").isNull() | (emp >= F.col("min_emp")))
        & (F.col("max_emp").isNull() | (emp <= F.col("max_emp")))
    )
    return entities.select("org_id", "legal_form", "employees").join(F.broadcast(rules), cond, "inner")


def first_per_group(df: DataFrame, group: str, order: Sequence[Column], cap: Column, bound: int) -> DataFrame:
    """Rows whose rank within ``group`` by ``order`` is at most ``cap`` (itself at most ``bound``)."""
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= F.lit(bound)).where(F.col("_rank") <= cap).drop("_rank")


def capped_matches(matched: DataFrame, order: Sequence[Column], rules: Sequence[Rule]) -> DataFrame:
    """Per rule the first ``quota`` matches in ``order``; rules without quota keep all."""
    quotas = [r.quota for r in rules if r.quota is not None]
    uncapped = matched.where(F.col("quota").isNull())
    if not quotas:
        return uncapped
    capped = first_per_group(matched.where(F.col("quota").isNotNull()), "rule_index", order,
                             F.col("quota"), max(quotas))
    return capped.unionByName(uncapped)


def stratified_sample(entities: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                      now: datetime = DEFAULT_NOW) -> DataFrame:
    """The harvest sample: per rule the first ``quota`` matches in md5 order; first rule wins.

    Matches are ordered by (lower-case hex md5 of org_id, org_id), so the
    sample is repeatable and does not depend on partitioning.  The quota
    applies before overlaps are removed, so a later rule that loses members
    is not refilled; adding a rule or raising a quota never removes a company.
    """
    spark = entities.sparkSession
    matched = match_rules(entities, rules_frame(spark, rules))
    chosen = capped_matches(matched, [F.md5(F.col("org_id")), F.col("org_id")], rules)
    first_rule = chosen.groupBy("org_id").agg(F.min_by(F.col("rule"), F.col("rule_index")).alias("rule"))
    return first_rule.select(
        "org_id", F.col("rule").alias("stratum"), "rule", F.lit(now).cast("timestamp").alias("selected_at")
    )


def sample_sizes(sample: DataFrame, by: str = "rule") -> DataFrame:
    """Number of sampled companies per rule (or stratum)."""
    return sample.groupBy(by).agg(F.count(F.lit(1)).alias("n")).orderBy(by)


def profiling_strata(entities: DataFrame, strata: Sequence[Rule] = PROFILING_STRATA) -> DataFrame:
    """Capped, labelled extracts stacked without de-duplication: (stratum, org_id).

    Within each stratum matches are ordered by org_id and the first cap kept.
    """
    spark = entities.sparkSession
    matched = match_rules(entities, rules_frame(spark, strata))
    capped = capped_matches(matched, [F.col("org_id")], strata)
    return capped.select(F.col("rule").alias("stratum"), "org_id")


def head_per_group(df: DataFrame, group: str, order: str, n: int, uncapped: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows per group by ``order``; groups in ``uncapped`` keep every row."""
    free = df.where(F.col(group).isin(*uncapped)) if uncapped else None
    limited_src = df.where(~F.col(group).isin(*uncapped)) if uncapped else df
    limited = first_per_group(limited_src, group, [F.col(order)], F.lit(n), n)
    return limited.unionByName(free) if free is not None else limited


#: Named filters of the population counts: legal forms counted exactly.
POPULATION_FORMS = ("AS", "ASA", "ENK", "ANS", "DA", "NUF", "SA", "STI", "FLI", "KS", "SAM", "KOMM")
#: Employee bands of AS companies (label, min, max), inclusive.
POPULATION_AS_BANDS = (("AS 0", 0, 0), ("AS 1-9", 1, 9), ("AS 10-49", 10, 49), ("AS 50-249", 50, 249),
                       ("AS 250+", 250, None))


def population_counts(entities: DataFrame) -> DataFrame:
    """Entities matching each named filter, zeros kept, in one pass."""
    emp = F.coalesce(F.col("employees"), F.lit(0))
    measures = [F.count_if(F.col("legal_form") == form).alias(form) for form in POPULATION_FORMS]
    for label, lo, hi in POPULATION_AS_BANDS:
        cond = (F.col("legal_form") == "AS") & (emp >= lo)
        if hi is not None:
            cond = cond & (emp <= hi)
        measures.append(F.count_if(cond).alias(label))
    labels = list(POPULATION_FORMS) + [b[0] for b in POPULATION_AS_BANDS]
    wide = entities.agg(*measures)
    return wide.unpivot([], labels, "label", "n").select("label", F.col("n").cast("bigint"))


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the sampling queries return.

_RULES_VALUES = """
rules(rule_index, rule, rule_form, min_emp, max_emp, quota) AS (VALUES
  (0, 'asa-alle', 'ASA', NULL, NULL, NULL), (1, 'as-250plus', 'AS', 250, NULL, 385),
  (2, 'as-50-249', 'AS', 50, 249, 400), (3, 'as-10-49', 'AS', 10, 49, 400),
  (4, 'as-1-9', 'AS', 1, 9, 300), (5, 'as-0', 'AS', NULL, 0, 300))"""

_STRATA_VALUES = """
strata(rule_index, stratum, rule_form, min_emp, max_emp, cap) AS (VALUES
  (0, 'AS 0', 'AS', 0, 0, 150), (1, 'AS 1-9', 'AS', 1, 9, 150), (2, 'AS 10-49', 'AS', 10, 49, 150),
  (3, 'AS 50-249', 'AS', 50, 249, 150), (4, 'AS 250+', 'AS', 250, NULL, 150), (5, 'ASA', 'ASA', NULL, NULL, 500),
  (6, 'ENK', 'ENK', NULL, NULL, 150), (7, 'NUF', 'NUF', NULL, NULL, 150), (8, 'SA', 'SA', NULL, NULL, 150))"""

SAMPLE_CTE = f""",{_RULES_VALUES},
matched AS (
  SELECT e.org_id, r.* FROM entities e JOIN rules r ON e.legal_form = r.rule_form
    AND (r.min_emp IS NULL OR coalesce(e.employees, 0) >= r.min_emp)
    AND (r.max_emp IS NULL OR coalesce(e.employees, 0) <= r.max_emp)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rule_index ORDER BY md5(org_id), org_id) AS rn FROM matched),
sample AS (
  SELECT org_id, arg_min(rule, rule_index) AS stratum, arg_min(rule, rule_index) AS rule,
         TIMESTAMPTZ '2026-08-21 12:00:00+00' AS selected_at
  FROM ranked WHERE quota IS NULL OR rn <= quota GROUP BY org_id)
"""

STRATA_CTE = f""",{_STRATA_VALUES},
smatched AS (
  SELECT s.stratum, e.org_id, row_number() OVER (PARTITION BY s.rule_index ORDER BY e.org_id) AS rn, s.cap
  FROM entities e JOIN strata s ON e.legal_form = s.rule_form
    AND (s.min_emp IS NULL OR coalesce(e.employees, 0) >= s.min_emp)
    AND (s.max_emp IS NULL OR coalesce(e.employees, 0) <= s.max_emp)),
profiling AS (SELECT stratum, org_id FROM smatched WHERE rn <= cap)
"""

SAMPLE_BUILD_SQL = ENTITIES_SQL + SAMPLE_CTE + "SELECT * FROM sample ORDER BY org_id"
SAMPLE_SIZES_SQL = ENTITIES_SQL + SAMPLE_CTE + "SELECT rule, count(*)::BIGINT AS n FROM sample GROUP BY rule ORDER BY rule"
PROFILING_STRATA_SQL = ENTITIES_SQL + STRATA_CTE + "SELECT stratum, org_id FROM profiling ORDER BY stratum, org_id"
POPULATION_COUNTS_SQL = ENTITIES_SQL + """
SELECT label, n FROM (
  SELECT count_if(legal_form = 'AS')::BIGINT AS "AS", count_if(legal_form = 'ASA')::BIGINT AS "ASA",
    count_if(legal_form = 'ENK')::BIGINT AS "ENK", count_if(legal_form = 'ANS')::BIGINT AS "ANS",
    count_if(legal_form = 'DA')::BIGINT AS "DA", count_if(legal_form = 'NUF')::BIGINT AS "NUF",
    count_if(legal_form = 'SA')::BIGINT AS "SA", count_if(legal_form = 'STI')::BIGINT AS "STI",
    count_if(legal_form = 'FLI')::BIGINT AS "FLI", count_if(legal_form = 'KS')::BIGINT AS "KS",
    count_if(legal_form = 'SAM')::BIGINT AS "SAM", count_if(legal_form = 'KOMM')::BIGINT AS "KOMM",
    count_if(legal_form = 'AS' AND coalesce(employees, 0) = 0)::BIGINT AS "AS 0",
    count_if(legal_form = 'AS' AND coalesce(employees, 0) BETWEEN 1 AND 9)::BIGINT AS "AS 1-9",
    count_if(legal_form = 'AS' AND coalesce(employees, 0) BETWEEN 10 AND 49)::BIGINT AS "AS 10-49",
    count_if(legal_form = 'AS' AND coalesce(employees, 0) BETWEEN 50 AND 249)::BIGINT AS "AS 50-249",
    count_if(legal_form = 'AS' AND coalesce(employees, 0) >= 250)::BIGINT AS "AS 250+"
  FROM entities) UNPIVOT (n FOR label IN ("AS", "ASA", "ENK", "ANS", "DA", "NUF", "SA", "STI", "FLI", "KS", "SAM",
  "KOMM", "AS 0", "AS 1-9", "AS 10-49", "AS 50-249", "AS 250+"))
"""
