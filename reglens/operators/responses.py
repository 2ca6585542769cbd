"""Landed harvest responses: parse bodies and label each outcome ok, empty or failed.

A response row is one final outcome of one request.  Parsing is a narrow,
per-row projection: no shuffle is needed until outcomes are grouped by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reglens.functions.lenient import is_ascii_digits
from reglens.schemas import ROLES_DOC, STATEMENT

ACCOUNTS = "regnskap"
ROLES = "roller"
FILING_YEARS = "aarsregnskap_aar"

OK, EMPTY, FAILED = "ok", "empty", "failed"

JSON_SPACE = " \t\r\n"

_STRINGS = T.ArrayType(T.StringType())


def without_leading_space(body: Column) -> Column:
    """A body without the white space that JSON allows before a document."""
    return F.ltrim(body, F.lit(JSON_SPACE))


def is_valid_json(body: Column) -> Column:
    """True when the body is one well-formed JSON document of any size (NULL bodies are not).

    The parser stops after a document and does not see what follows, so the
    body is read as the only element of a list and as the only value of an
    object: text after it breaks at least one of the two.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _STRINGS, strict)
    valued = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "map<string,string>", strict)
    return F.coalesce((F.size(listed) == 1) & (F.size(valued) == 1), F.lit(False))


def statement_texts(body: Column) -> Column:
    """The statements of an accounts body as JSON texts: a bare object is a one-element list."""
    text = without_leading_space(body)
    return (
        F.when(text.startswith("["), F.from_json(body, _STRINGS))
        .when(text.startswith("{"), F.array(body))
    )


def parse_statements(body: Column) -> Column:
    """``array<struct<raw, s>>``: each statement's text beside its parsed fields."""
    return F.transform(
        statement_texts(body),
        lambda t: F.struct(t.alias("raw"), F.from_json(t, STATEMENT).alias("s")),
    )


def _dated(stmt: Column) -> Column:
    return F.coalesce(F.length(stmt["s"]["regnskapsperiode"]["tilDato"]) > 0, F.lit(False))


def parse_groups(body: Column) -> Column:
    """The role groups of a roles body, NULL unless the body is a JSON object."""
    return F.when(without_leading_space(body).startswith("{"), F.from_json(body, ROLES_DOC)["rollegrupper"])


def count_roles(groups: Column) -> Column:
    """Roles over all groups; a group without a role list counts 0."""
    return F.aggregate(
        F.coalesce(groups, F.array().cast(ROLES_DOC["rollegrupper"].dataType)),
        F.lit(0),
        lambda acc, g: acc + F.coalesce(F.size(g["roller"]), F.lit(0)),
    )


def parse_year_list(body: Column) -> Column:
    """The elements of a filing-year list body as text, NULL unless the body is a list."""
    return F.when(without_leading_space(body).startswith("["), F.from_json(body, _STRINGS))


def year_elements(elements: Column) -> Column:
    """Distinct elements made of ASCII digits only."""
    return F.array_distinct(F.filter(elements, lambda e: F.coalesce(is_ascii_digits(e), F.lit(False))))


def classify(responses: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Label every response ok, empty or failed, with its error and row count.

    Order of the rules: a transport error fails; 404 and 410 are empty; any
    other code outside 200-299 fails with ``HTTP <code>``; a 2xx body that is
    NULL or not JSON fails.  Otherwise the source decides: accounts are ok
    when some statement has a period end, roles when the group list is
    non-empty, filing years when some element is an all-digit year.  Anything
    else is empty.  ``n_rows`` counts the rows the response yields (0 unless
    ok).  Exact repeats (same ``attempt_id``) are not removed here; see
    :func:`distinct_outcomes`.

    With ``keep_parsed`` the parsed body is kept in ``_stmts``, ``_groups`` and
    ``_years`` so that flattening does not parse it again.
    """
    src, code, body = F.col("source"), F.col("http_status"), F.col("body")
    stmts = F.when(src == ACCOUNTS, parse_statements(body))
    groups = F.when(src == ROLES, parse_groups(body))
    years = F.when(src == FILING_YEARS, year_elements(parse_year_list(body)))
    parsed = responses.select(
        "*",
        is_valid_json(body).alias("_valid"),
        stmts.alias("_stmts"),
        groups.alias("_groups"),
        years.alias("_years"),
    )
    rows_if_ok = (
        F.when(src == ACCOUNTS, F.size(F.filter(F.col("_stmts"), _dated)))
        .when(src == ROLES, F.when(F.size("_groups") > 0, count_roles(F.col("_groups"))))
        .when(src == FILING_YEARS, F.size("_years"))
    )
    source_ok = (
        F.when(src == ACCOUNTS, rows_if_ok > 0)
        .when(src == ROLES, F.size("_groups") > 0)
        .when(src == FILING_YEARS, rows_if_ok > 0)
    )
    transport = F.col("transport_error").isNotNull()
    gone = code.isin(404, 410)
    non_2xx = code.isNull() | ~code.between(200, 299)
    bad_body = ~F.col("_valid")
    status = (
        F.when(transport, F.lit(FAILED))
        .when(gone, F.lit(EMPTY))
        .when(non_2xx, F.lit(FAILED))
        .when(bad_body, F.lit(FAILED))
        .when(F.coalesce(source_ok, F.lit(False)), F.lit(OK))
        .otherwise(F.lit(EMPTY))
    )
    error = (
        F.when(transport, F.col("transport_error"))
        .when(gone, F.lit(None).cast("string"))
        .when(non_2xx, F.concat(F.lit("HTTP "), F.coalesce(code.cast("string"), F.lit("status missing"))))
        .when(body.isNull(), F.lit("empty response body"))
        .when(bad_body, F.lit("malformed JSON body"))
    )
    labelled = parsed.select(
        "*", status.alias("status"), error.alias("_error"), rows_if_ok.alias("_rows_if_ok")
    )
    out_cols = [
        "attempt_id", "source", "org_id", "fetched_at", "status", "http_status",
        F.col("_error").alias("error"),
        F.when(F.col("status") == OK, F.col("_rows_if_ok")).otherwise(F.lit(0)).cast("int").alias("n_rows"),
    ]
    if keep_parsed:
        out_cols += ["body", "_stmts", "_groups", "_years"]
    return labelled.select(*out_cols)


def distinct_outcomes(classified: DataFrame) -> DataFrame:
    """One row per ``attempt_id``: a response landed twice is the same outcome.

    Run on the narrow classified rows, after the bodies are dropped, so the
    shuffle moves only a few small columns.
    """
    return classified.dropDuplicates(["attempt_id"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every landed response labelled, one row per ``attempt_id``."""
    return distinct_outcomes(classify(responses))


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over a ``responses`` view: every response labelled, as a WITH
# clause (``outcomes``, one row per attempt_id).

OUTCOMES_SQL = """
WITH resp AS (SELECT DISTINCT ON (attempt_id) * FROM responses),
parsed AS (
  SELECT attempt_id,
    CASE source
      WHEN 'regnskap' THEN
        CASE json_type(body)
          WHEN 'ARRAY' THEN len(list_filter(CAST(body AS JSON[]),
            lambda s: json_type(s) = 'OBJECT' AND coalesce(length(s->>'$.regnskapsperiode.tilDato'), 0) > 0))
          WHEN 'OBJECT' THEN CASE WHEN coalesce(length(body->>'$.regnskapsperiode.tilDato'), 0) > 0 THEN 1 ELSE 0 END
          ELSE 0 END
      WHEN 'roller' THEN
        CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.rollegrupper') = 'ARRAY'
                  AND json_array_length(body, '$.rollegrupper') > 0
          THEN list_sum(list_transform(CAST(json_extract(body, '$.rollegrupper') AS JSON[]),
                 lambda g: CASE WHEN json_type(g, '$.roller') = 'ARRAY' THEN json_array_length(g, '$.roller') ELSE 0 END))
          END
      WHEN 'aarsregnskap_aar' THEN
        CASE WHEN json_type(body) = 'ARRAY'
          THEN len(list_distinct(list_filter(from_json(body, '["VARCHAR"]'), lambda y: regexp_full_match(y, '[0-9]+'))))
          ELSE 0 END
    END AS n_if_ok,
    CASE source WHEN 'roller' THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rollegrupper') = 'ARRAY'
                                   AND json_array_length(body, '$.rollegrupper') > 0
                ELSE NULL END AS roles_ok
  FROM resp
  WHERE transport_error IS NULL AND http_status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)),
outcomes AS (
  SELECT r.attempt_id, r.source, r.org_id, r.fetched_at,
    CASE WHEN r.transport_error IS NOT NULL THEN 'failed'
         WHEN r.http_status IN (404, 410) THEN 'empty'
         WHEN r.http_status IS NULL OR r.http_status NOT BETWEEN 200 AND 299 THEN 'failed'
         WHEN p.attempt_id IS NULL THEN 'failed'
         WHEN r.source = 'roller' AND coalesce(p.roles_ok, false) THEN 'ok'
         WHEN r.source IN ('regnskap', 'aarsregnskap_aar') AND p.n_if_ok > 0 THEN 'ok'
         ELSE 'empty' END AS status,
    r.http_status,
    CASE WHEN r.transport_error IS NOT NULL THEN r.transport_error
         WHEN r.http_status IN (404, 410) THEN NULL
         WHEN r.http_status IS NULL THEN 'HTTP status missing'
         WHEN r.http_status NOT BETWEEN 200 AND 299 THEN 'HTTP ' || r.http_status
         WHEN r.body IS NULL THEN 'empty response body'
         WHEN p.attempt_id IS NULL THEN 'malformed JSON body' END AS error,
    p.n_if_ok
  FROM resp r LEFT JOIN parsed p USING (attempt_id)),
outcomes_final AS (
  SELECT attempt_id, source, org_id, fetched_at, status, http_status, error,
         CAST(CASE WHEN status = 'ok' THEN n_if_ok ELSE 0 END AS INTEGER) AS n_rows
  FROM outcomes)
"""

CLASSIFY_RESPONSES_SQL = OUTCOMES_SQL + "SELECT * FROM outcomes_final ORDER BY attempt_id"
