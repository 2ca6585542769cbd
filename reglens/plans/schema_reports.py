"""Schema discovery over raw register documents: key paths and their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.functions.key_paths import json_key_paths, paths_by_key
from reglens.operators.maintenance import latest_per_key
from reglens.operators.responses import ACCOUNTS, is_valid_json, statement_texts


def register_key_paths(docs: DataFrame) -> DataFrame:
    """One row per distinct (org_id, path) of the documents ``(org_id, raw)``, in that order.

    The documents are sorted, not their paths, which are many times as many rows.
    Each company's paths then follow from its documents, one company at a time.
    """
    ordered = docs.select("org_id", "raw").repartitionByRange("org_id").sortWithinPartitions("org_id")
    return ordered.mapInArrow(paths_by_key, "org_id string, path string")


def field_coverage(docs: DataFrame) -> DataFrame:
    """Share of distinct documents holding each path, highest first.

    Every distinct document counts, also one without an organisation number;
    the denominator includes those that yield no path.
    """
    paths = docs.select(F.explode(json_key_paths(F.col("raw"))).alias("path"))
    total = docs.agg(F.count(F.lit(1)).alias("_docs"))
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.crossJoin(total)
        .select("path", "n", (F.col("n") / F.col("_docs")).alias("share"))
        .orderBy(F.desc("share"), F.asc("path"))
    )


def accounts_field_coverage(responses: DataFrame) -> DataFrame:
    """Share of accounts statements that hold each path, from each company's latest answer with any.

    Statements are taken as the source delivers them, dated or not, and equal ones count each.
    """
    body = F.col("body")
    given = responses.where((F.col("source") == ACCOUNTS) & F.col("transport_error").isNull()
                            & F.col("http_status").between(200, 299) & is_valid_json(body))
    answers = given.select("org_id", "fetched_at", "attempt_id", statement_texts(body).alias("docs")).where(
        F.size("docs") > 0)
    latest = latest_per_key(answers, ["org_id"], F.struct("fetched_at", "attempt_id"), ["org_id", "docs"])
    return field_coverage(latest.select("org_id", F.explode("docs").alias("raw")))


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over ``register_raw`` stating the key-path rules node by node with
# ``json_tree``: a scalar or null gives its path; an empty array gives path[];
# an empty object gives its path unless it sits in a list; a non-empty list
# whose items are all empty objects gives its own path.

KEY_PATH_NODES_SQL = r"""
WITH docs AS (SELECT DISTINCT raw FROM register_raw),
d AS (SELECT md5(raw) AS doc, raw->>'$.organisasjonsnummer' AS org_id, raw FROM docs),
nodes AS (
  SELECT d.doc, d.org_id, t.id, t.parent, t.type,
    regexp_replace(regexp_replace(regexp_replace(t.fullkey, '^\$\.?', ''), '\[[0-9]+\]', '[]', 'g'), '"', '', 'g')
      AS np
  FROM d, json_tree(d.raw) t),
kid_counts AS (SELECT doc, parent, count(*) AS c FROM nodes WHERE parent IS NOT NULL GROUP BY ALL),
n2 AS (
  SELECT n.*, coalesce(k.c, 0) AS n_kids, p.type AS parent_type
  FROM nodes n LEFT JOIN kid_counts k ON k.doc = n.doc AND k.parent = n.id
  LEFT JOIN nodes p ON p.doc = n.doc AND p.id = n.parent),
other_kids AS (
  SELECT doc, parent, count(*) FILTER (WHERE NOT (type = 'OBJECT' AND n_kids = 0)) AS other
  FROM n2 WHERE parent IS NOT NULL GROUP BY ALL),
emitted AS (
  SELECT n.doc, n.org_id,
    CASE WHEN n.type NOT IN ('OBJECT', 'ARRAY') THEN n.np
         WHEN n.type = 'OBJECT' AND n.n_kids = 0 AND n.parent_type = 'OBJECT' THEN n.np
         WHEN n.type = 'ARRAY' AND n.n_kids = 0 THEN n.np || '[]'
         WHEN n.type = 'ARRAY' AND n.n_kids > 0 AND coalesce(o.other, 0) = 0 THEN n.np END AS path
  FROM n2 n LEFT JOIN other_kids o ON o.doc = n.doc AND o.parent = n.id),
key_paths AS (SELECT DISTINCT doc, org_id, path FROM emitted WHERE path IS NOT NULL AND path <> '')
"""

REGISTER_KEY_PATHS_SQL = KEY_PATH_NODES_SQL + "SELECT DISTINCT org_id, path FROM key_paths ORDER BY org_id, path"

REGISTER_FIELD_COVERAGE_SQL = KEY_PATH_NODES_SQL + """
SELECT path, count(DISTINCT doc)::BIGINT AS n, count(DISTINCT doc) / (SELECT count(*) FROM docs) AS share
FROM key_paths GROUP BY path ORDER BY share DESC, path
"""
