"""Source profiling: probe the latest answer of each sources for capped, labelled register extracts.

The profiling strata stack capped extracts of the register; each probe takes
a company's latest landed response from one source and profiles it.  The
latest response per company is an aggregate (``max_by``), so a company with
many retries is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reglens.functions.lenient import share
from reglens.operators.maintenance import latest_per_key
from reglens.operators.responses import (ACCOUNTS, FILING_YEARS, ROLES, is_valid_json, statement_texts,
                                         without_leading_space)
from reglens.operators.register import ENTITIES_SQL
from reglens.operators.sampling import STRATA_CTE, head_per_group
from reglens.schemas import ROLES_DOC_KEYED, STATEMENT

#: First companies per stratum examined by each probe.
ACCOUNTS_PROBE_CAP = 100
ACCOUNTS_PROBE_UNCAPPED = ("ASA",)
ROLES_PROBE_CAP = 40
FILINGS_PROBE_CAP = 15

KEY_FIGURES = ["revenue", "operating_result", "net_result", "assets", "equity", "debt"]


def capped_strata(strata: DataFrame, n: int = ROLES_PROBE_CAP, uncapped: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` companies per stratum by org_id."""
    return head_per_group(strata, "stratum", "org_id", n, uncapped)


def latest_response(responses: DataFrame, source: str, companies: DataFrame) -> DataFrame:
    """Each company's latest response from ``source`` by (fetched_at, attempt_id)."""
    wanted = responses.where(F.col("source") == source).join(
        companies.select("org_id").distinct(), "org_id", "left_semi"
    )
    cols = ["org_id", "fetched_at", "attempt_id", "http_status", "transport_error", "body"]
    return latest_per_key(wanted.select(*cols), ["org_id"], F.struct("fetched_at", "attempt_id"), cols)


def _is_2xx(code: Column) -> Column:
    return F.coalesce(code.between(200, 299), F.lit(False)) & F.col("transport_error").isNull()


def accounts_probe(strata: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per probed company: found, statement count, HTTP error, first statement's figures."""
    companies = capped_strata(strata, ACCOUNTS_PROBE_CAP, ACCOUNTS_PROBE_UNCAPPED)
    latest = latest_response(responses, ACCOUNTS, companies)
    good = _is_2xx(F.col("http_status")) & is_valid_json(F.col("body"))
    texts = F.when(good, statement_texts(F.col("body")))
    parsed = latest.select(
        "org_id", "http_status", texts.alias("_texts"),
    ).select(
        "org_id", "http_status",
        F.coalesce(F.size("_texts"), F.lit(0)).alias("_n"),
        F.from_json(F.try_element_at(F.col("_texts"), F.lit(1)), STATEMENT).alias("s"),
    )
    joined = companies.join(parsed, "org_id", "left")
    found = F.coalesce(F.col("_n"), F.lit(0)) > 0
    s = F.col("s")
    ek, res = s["egenkapitalGjeld"], s["resultatregnskapResultat"]
    fields = {
        "period_start": s["regnskapsperiode"]["fraDato"],
        "period_end": s["regnskapsperiode"]["tilDato"],
        "currency": s["valuta"],
        "layout": s["oppstillingsplan"],
        "is_small": s["regnkapsprinsipper"]["smaaForetak"],
        "accounting_rules": s["regnkapsprinsipper"]["regnskapsregler"],
        "unaudited": s["revisjon"]["ikkeRevidertAarsregnskap"],
        "is_parent": s["virksomhet"]["morselskap"],
        "revenue": res["driftsresultat"]["driftsinntekter"]["sumDriftsinntekter"],
        "operating_result": res["driftsresultat"]["driftsresultat"],
        "net_result": res["aarsresultat"],
        "assets": s["eiendeler"]["sumEiendeler"],
        "equity": ek["egenkapital"]["sumEgenkapital"],
        "debt": ek["gjeldOversikt"]["sumGjeld"],
        "equity_and_debt": ek["sumEgenkapitalGjeld"],
    }
    code = F.col("http_status")
    http_error = F.when(~code.between(200, 299) & ~code.isin(404, 410), code)
    out = joined.select(
        "stratum", "org_id", found.alias("found"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_statements"),
        http_error.cast("int").alias("http_error"),
        *[F.when(found, v).alias(k) for k, v in fields.items()],
    )
    return out.select(
        "*",
        (F.col("assets") - F.col("equity_and_debt")).alias("balance_gap"),
        (F.col("equity_and_debt") - (F.col("equity") + F.col("debt"))).alias("sum_gap"),
    )


def accounts_hit_rates(probe: DataFrame) -> DataFrame:
    """Per stratum: probed companies, hit rate and API errors, highest hit rate first."""
    return (
        probe.groupBy("stratum").agg(
            F.count(F.lit(1)).alias("n"),
            share(F.col("found")).alias("hit_rate"),
            F.count("http_error").alias("api_errors"),
        ).orderBy(F.desc("hit_rate"), "stratum")
    )


def api_error_companies(probe: DataFrame) -> DataFrame:
    """Probed companies whose latest answer was an HTTP error."""
    return probe.where(F.col("http_error").isNotNull()).select("stratum", "org_id", "http_error").orderBy("org_id")


def reconciliation_summary(probe: DataFrame) -> DataFrame:
    """One row: hits, hits with a balance gap, share above one krone, largest absolute gap."""
    hits = probe.where(F.col("found"))
    gap = F.abs(F.col("balance_gap"))
    return hits.agg(
        F.count(F.lit(1)).alias("n_found"),
        F.count("balance_gap").alias("n_with_balance"),
        F.avg(F.when(gap.isNotNull(), F.when(gap > 1, F.lit(1.0)).otherwise(F.lit(0.0)))).alias("share_over_1"),
        F.max(gap).alias("max_abs_gap"),
    )


def statements_per_response(probe: DataFrame) -> DataFrame:
    """Probe rows per statement count, misses included."""
    return probe.groupBy("n_statements").agg(F.count(F.lit(1)).alias("n")).orderBy("n_statements")


def probe_layout_counts(probe: DataFrame) -> DataFrame:
    """Layouts among hits, NULL kept as its own value and sorted last among ties."""
    return (
        probe.where(F.col("found")).groupBy("layout").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("layout"))
    )


def probe_key_figure_coverage(probe: DataFrame) -> DataFrame:
    """Share of hits carrying each of six key figures."""
    hits = probe.where(F.col("found"))
    wide = hits.agg(*[
        F.try_divide(F.count(c).cast("double"), F.count(F.lit(1)).cast("double")).alias(c) for c in KEY_FIGURES
    ])
    return wide.unpivot([], KEY_FIGURES, "field", "share")


_KEYED_GROUPS = ROLES_DOC_KEYED["rollegrupper"].dataType


def roles_probe(strata: DataFrame, responses: DataFrame) -> DataFrame:
    """Profile each capped company's latest roles answer; anything but a valid 2xx object counts as ``{}``."""
    companies = capped_strata(strata, ROLES_PROBE_CAP)
    latest = latest_response(responses, ROLES, companies)
    good = _is_2xx(F.col("http_status")) & is_valid_json(F.col("body")) & without_leading_space(F.col("body")).startswith("{")
    groups = F.coalesce(F.when(good, F.from_json("body", ROLES_DOC_KEYED)["rollegrupper"]),
                        F.array().cast(_KEYED_GROUPS))
    parsed = latest.select("org_id", groups.alias("g"))
    roles = F.flatten(F.transform(F.col("g"), lambda grp: F.coalesce(grp["roller"], F.array().cast(
        _KEYED_GROUPS.elementType["roller"].dataType))))
    codes = F.transform(F.col("g"), lambda grp: F.coalesce(grp["type"]["kode"], F.lit("?")))
    person_roles = F.filter(F.col("_roles"), lambda r: F.map_contains_key(r, "person"))
    birth = F.filter(
        F.col("_persons"),
        lambda r: F.coalesce(
            F.length(F.from_json(r["person"], T.StructType([T.StructField("fodselsdato", T.StringType())]))
                     ["fodselsdato"]) > 0,
            F.lit(False)),
    )
    profiled = parsed.select("org_id", "g", roles.alias("_roles"), codes.alias("_codes")).select(
        "org_id", "g", "_roles", "_codes", person_roles.alias("_persons")
    ).select(
        "org_id",
        (F.size("g") > 0).alias("found"),
        F.size("g").alias("n_groups"),
        F.array_join(F.array_sort("_codes"), ",").alias("group_codes"),
        F.size("_roles").alias("n_roles"),
        F.size("_persons").alias("n_person"),
        F.size(F.filter(F.col("_roles"), lambda r: F.map_contains_key(r, "enhet"))).alias("n_entity"),
        F.size(birth).alias("n_with_birth_date"),
    )
    joined = companies.join(profiled, "org_id", "left")
    zero = F.lit(0)
    return joined.select(
        "stratum", "org_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        F.coalesce(F.col("n_groups"), zero).cast("int").alias("n_groups"),
        F.coalesce(F.col("group_codes"), F.lit("")).alias("group_codes"),
        *[F.coalesce(F.col(c), zero).cast("int").alias(c) for c in ("n_roles", "n_person", "n_entity", "n_with_birth_date")],
    )


def roles_hit_rates(probe: DataFrame) -> DataFrame:
    """Per stratum: probed companies, hit rate, mean roles (misses count 0)."""
    return probe.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        share(F.col("found")).alias("hit_rate"),
        F.avg("n_roles").alias("mean_roles"),
    ).orderBy("stratum")


def top_role_combinations(probe: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` most common group-code combinations among hits."""
    return (
        probe.where(F.col("found")).groupBy("group_codes").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "group_codes").limit(k)
    )


def birth_date_coverage(probe: DataFrame) -> DataFrame:
    """One row: person roles with a birth date over all person roles (a ratio of sums)."""
    persons = probe.where(F.col("n_person") > 0)
    return persons.agg(
        F.try_divide(F.sum("n_with_birth_date").cast("double"), F.sum("n_person").cast("double")).alias("share")
    )


def filings_probe(strata: DataFrame, responses: DataFrame) -> DataFrame:
    """Span of the latest (unfiltered) filing-year list for the first companies of each stratum."""
    companies = capped_strata(strata, FILINGS_PROBE_CAP)
    latest = latest_response(responses, FILING_YEARS, companies)
    good = _is_2xx(F.col("http_status")) & is_valid_json(F.col("body")) & without_leading_space(F.col("body")).startswith("[")
    years = F.coalesce(F.when(good, F.from_json("body", T.ArrayType(T.StringType()))),
                       F.array().cast(T.ArrayType(T.StringType())))
    parsed = latest.select("org_id", years.alias("y")).select(
        "org_id", F.size("y").alias("n_years"), F.array_min("y").alias("first_year"), F.array_max("y").alias("last_year")
    )
    joined = companies.join(parsed, "org_id", "left")
    return joined.select(
        "stratum", "org_id", F.coalesce(F.col("n_years"), F.lit(0)).cast("int").alias("n_years"),
        "first_year", "last_year",
    )


def filings_by_stratum(probe: DataFrame) -> DataFrame:
    """Per stratum: companies, share with any filing year, mean and max years, oldest year."""
    return probe.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        share(F.col("n_years") > 0).alias("share_with_pdf"),
        F.avg("n_years").alias("mean_years"),
        F.max("n_years").alias("max_years"),
        F.min("first_year").alias("oldest"),
    ).orderBy("stratum")


def named_site() -> Column:
    """Whether an entity's document gives a website: a string that is not empty, and no other kind of value."""
    site = F.from_json("raw", "hjemmeside variant")["hjemmeside"]
    text = F.when(F.schema_of_variant(site) == "STRING", F.try_variant_get(site, "$", "string"))
    return F.coalesce(F.length(text) > 0, F.lit(False))


def profile_entities(strata: DataFrame, entities: DataFrame) -> DataFrame:
    """Entity fields per profiling row; a website counts only as a non-empty string.

    ``entities`` has its documents (``raw``) or already the column ``named_site``.
    """
    site = F.col("named_site") if "named_site" in entities.columns else named_site()
    ent = entities.select(
        "org_id", "name", "legal_form", "industry_code", "employees", "has_employee_record", "founded_on",
        "last_accounts_year", "bankrupt", "in_liquidation",
        site.alias("has_website"),
    )
    return strata.join(ent, "org_id", "inner").select("stratum", *ent.columns)


def stratum_profile(profiled: DataFrame) -> DataFrame:
    """Per stratum: size and shares with industry code, employee record, filed accounts, bankrupt.

    The employee-record and bankrupt shares skip NULL flags, the others count
    every row.
    """
    return profiled.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        share(F.col("industry_code").isNotNull()).alias("share_industry"),
        F.avg(F.col("has_employee_record").cast("double")).alias("share_employee_record"),
        share(F.col("last_accounts_year").isNotNull()).alias("share_accounts"),
        F.avg(F.col("bankrupt").cast("double")).alias("share_bankrupt"),
    ).orderBy("stratum")


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the profiling views return.

CAPPED_STRATA_SQL = ENTITIES_SQL + STRATA_CTE + """
, capped AS (SELECT stratum, org_id, row_number() OVER (PARTITION BY stratum ORDER BY org_id) AS k FROM profiling)
SELECT stratum, org_id FROM capped WHERE k <= 40 ORDER BY stratum, org_id
"""

PROFILE_ENTITIES_SQL = ENTITIES_SQL + STRATA_CTE + """
, prof AS (
  SELECT p.stratum, e.org_id, e.name, e.legal_form, e.industry_code, e.employees, e.has_employee_record,
         e.founded_on, e.last_accounts_year, e.bankrupt, e.in_liquidation,
         coalesce(json_type(e.raw, '$.hjemmeside') = 'VARCHAR' AND length(e.raw->>'$.hjemmeside') > 0, false)
           AS has_website
  FROM profiling p JOIN entities e USING (org_id))
SELECT * FROM prof ORDER BY stratum, org_id
"""

STRATUM_PROFILE_SQL = ENTITIES_SQL + STRATA_CTE + """
, prof AS (SELECT p.stratum, e.* FROM profiling p JOIN entities e USING (org_id))
SELECT stratum, count(*)::BIGINT AS n,
  avg(CASE WHEN industry_code IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_industry,
  avg(has_employee_record::INTEGER)::DOUBLE AS share_employee_record,
  avg(CASE WHEN last_accounts_year IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_accounts,
  avg(bankrupt::INTEGER)::DOUBLE AS share_bankrupt
FROM prof GROUP BY stratum ORDER BY stratum
"""


def _latest_sql(alias: str, source: str) -> str:
    return f"""
{alias} AS (
  SELECT org_id, arg_max({{'code': http_status, 'te': transport_error, 'body': body}}, (fetched_at, attempt_id)) AS w
  FROM (SELECT DISTINCT ON (attempt_id) * FROM responses WHERE source = '{source}') GROUP BY org_id),
{alias}_ok AS (
  SELECT org_id, w.body AS body FROM {alias}
  WHERE w.te IS NULL AND w.code BETWEEN 200 AND 299 AND w.body IS NOT NULL AND json_valid(w.body))"""


def _num(path: str) -> str:
    return (f"CASE WHEN json_type(s, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(s->>'{path}' AS DOUBLE) END")


def _flag(path: str) -> str:
    return f"CASE WHEN json_type(s, '{path}') = 'BOOLEAN' THEN CAST(s->>'{path}' AS BOOLEAN) END"


_RANKED = """
ranked AS (SELECT stratum, org_id, row_number() OVER (PARTITION BY stratum ORDER BY org_id) AS k FROM profiling)"""

ACCOUNTS_PROBE_CTE = ENTITIES_SQL + STRATA_CTE + f""",{_RANKED},
probe_co AS (SELECT stratum, org_id FROM ranked WHERE stratum = 'ASA' OR k <= 100),{_latest_sql("alat", "regnskap")},
alists AS (
  SELECT org_id, CASE json_type(body) WHEN 'ARRAY' THEN CAST(body AS JSON[])
                                      WHEN 'OBJECT' THEN [CAST(body AS JSON)] END AS stmts
  FROM alat_ok),
afirst AS (SELECT org_id, len(stmts) AS n, stmts[1] AS s FROM alists),
aprobe AS (
  SELECT c.stratum, c.org_id, coalesce(f.n, 0) > 0 AS found, CAST(coalesce(f.n, 0) AS INTEGER) AS n_statements,
    CASE WHEN l.w.code NOT BETWEEN 200 AND 299 AND l.w.code NOT IN (404, 410) THEN l.w.code END AS http_error,
    s->>'$.regnskapsperiode.fraDato' AS period_start, s->>'$.regnskapsperiode.tilDato' AS period_end,
    s->>'$.valuta' AS currency, s->>'$.oppstillingsplan' AS layout,
    {_flag('$.regnkapsprinsipper.smaaForetak')} AS is_small,
    s->>'$.regnkapsprinsipper.regnskapsregler' AS accounting_rules,
    {_flag('$.revisjon.ikkeRevidertAarsregnskap')} AS unaudited,
    {_flag('$.virksomhet.morselskap')} AS is_parent,
    {_num('$.resultatregnskapResultat.driftsresultat.driftsinntekter.sumDriftsinntekter')} AS revenue,
    {_num('$.resultatregnskapResultat.driftsresultat.driftsresultat')} AS operating_result,
    {_num('$.resultatregnskapResultat.aarsresultat')} AS net_result,
    {_num('$.eiendeler.sumEiendeler')} AS assets,
    {_num('$.egenkapitalGjeld.egenkapital.sumEgenkapital')} AS equity,
    {_num('$.egenkapitalGjeld.gjeldOversikt.sumGjeld')} AS debt,
    {_num('$.egenkapitalGjeld.sumEgenkapitalGjeld')} AS equity_and_debt
  FROM probe_co c LEFT JOIN afirst f USING (org_id) LEFT JOIN alat l USING (org_id)),
accounts_probe AS (
  SELECT *, assets - equity_and_debt AS balance_gap, equity_and_debt - (equity + debt) AS sum_gap FROM aprobe)
"""

ACCOUNTS_PROBE_SQL = ACCOUNTS_PROBE_CTE + "SELECT * FROM accounts_probe ORDER BY stratum, org_id"

ACCOUNTS_HIT_RATES_SQL = ACCOUNTS_PROBE_CTE + """
SELECT stratum, count(*)::BIGINT AS n, avg(CASE WHEN found THEN 1.0 ELSE 0.0 END)::DOUBLE AS hit_rate,
       count(http_error)::BIGINT AS api_errors
FROM accounts_probe GROUP BY stratum ORDER BY hit_rate DESC, stratum
"""

API_ERROR_COMPANIES_SQL = ACCOUNTS_PROBE_CTE + """
SELECT stratum, org_id, http_error FROM accounts_probe WHERE http_error IS NOT NULL ORDER BY org_id
"""

RECONCILIATION_SUMMARY_SQL = ACCOUNTS_PROBE_CTE + """
SELECT count(*)::BIGINT AS n_found, count(balance_gap)::BIGINT AS n_with_balance,
  avg(CASE WHEN balance_gap IS NULL THEN NULL WHEN abs(balance_gap) > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_over_1,
  max(abs(balance_gap)) AS max_abs_gap
FROM accounts_probe WHERE found
"""

STATEMENTS_PER_RESPONSE_SQL = ACCOUNTS_PROBE_CTE + """
SELECT n_statements, count(*)::BIGINT AS n FROM accounts_probe GROUP BY n_statements ORDER BY n_statements
"""

PROBE_LAYOUT_COUNTS_SQL = ACCOUNTS_PROBE_CTE + """
SELECT layout, count(*)::BIGINT AS n FROM accounts_probe WHERE found GROUP BY layout
ORDER BY n DESC, layout NULLS LAST
"""

PROBE_KEY_FIGURE_COVERAGE_SQL = ACCOUNTS_PROBE_CTE + """
SELECT field, share FROM (
  SELECT count(revenue) / count(*) AS revenue, count(operating_result) / count(*) AS operating_result,
         count(net_result) / count(*) AS net_result, count(assets) / count(*) AS assets,
         count(equity) / count(*) AS equity, count(debt) / count(*) AS debt
  FROM accounts_probe WHERE found)
UNPIVOT (share FOR field IN (revenue, operating_result, net_result, assets, equity, debt))
"""

ROLES_PROBE_CTE = ENTITIES_SQL + STRATA_CTE + f""",{_RANKED},
rprobe_co AS (SELECT stratum, org_id FROM ranked WHERE k <= 40),{_latest_sql("rlat", "roller")},
rgroups AS (
  SELECT org_id, CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.rollegrupper') = 'ARRAY'
                      THEN CAST(json_extract(body, '$.rollegrupper') AS JSON[]) ELSE [] END AS g
  FROM rlat_ok),
rparts AS (
  SELECT org_id, g,
    list_transform(g, lambda x: coalesce(x->>'$.type.kode', '?')) AS codes,
    flatten(list_transform(g, lambda x: CASE WHEN json_type(x, '$.roller') = 'ARRAY'
                                             THEN CAST(x->'$.roller' AS JSON[]) ELSE [] END)) AS roles
  FROM rgroups),
rprof AS (
  SELECT org_id, len(g) > 0 AS found, len(g) AS n_groups, array_to_string(list_sort(codes), ',') AS group_codes,
    len(roles) AS n_roles,
    len(list_filter(roles, lambda r: json_type(r) = 'OBJECT' AND list_contains(json_keys(r), 'person'))) AS n_person,
    len(list_filter(roles, lambda r: json_type(r) = 'OBJECT' AND list_contains(json_keys(r), 'enhet'))) AS n_entity,
    len(list_filter(roles, lambda r: json_type(r) = 'OBJECT' AND list_contains(json_keys(r), 'person')
                                     AND coalesce(length(r->>'$.person.fodselsdato'), 0) > 0)) AS n_with_birth_date
  FROM rparts),
roles_probe AS (
  SELECT c.stratum, c.org_id, coalesce(p.found, false) AS found, CAST(coalesce(p.n_groups, 0) AS INTEGER) AS n_groups,
    coalesce(p.group_codes, '') AS group_codes, CAST(coalesce(p.n_roles, 0) AS INTEGER) AS n_roles,
    CAST(coalesce(p.n_person, 0) AS INTEGER) AS n_person, CAST(coalesce(p.n_entity, 0) AS INTEGER) AS n_entity,
    CAST(coalesce(p.n_with_birth_date, 0) AS INTEGER) AS n_with_birth_date
  FROM rprobe_co c LEFT JOIN rprof p USING (org_id))
"""

ROLES_PROBE_SQL = ROLES_PROBE_CTE + "SELECT * FROM roles_probe ORDER BY stratum, org_id"

ROLES_HIT_RATES_SQL = ROLES_PROBE_CTE + """
SELECT stratum, count(*)::BIGINT AS n, avg(CASE WHEN found THEN 1.0 ELSE 0.0 END)::DOUBLE AS hit_rate,
       avg(n_roles)::DOUBLE AS mean_roles
FROM roles_probe GROUP BY stratum ORDER BY stratum
"""

TOP_ROLE_COMBINATIONS_SQL = ROLES_PROBE_CTE + """
SELECT group_codes, count(*)::BIGINT AS n FROM roles_probe WHERE found GROUP BY group_codes
ORDER BY n DESC, group_codes LIMIT 12
"""

BIRTH_DATE_COVERAGE_SQL = ROLES_PROBE_CTE + """
SELECT sum(n_with_birth_date) / nullif(sum(n_person), 0) AS share FROM roles_probe WHERE n_person > 0
"""

FILINGS_PROBE_CTE = ENTITIES_SQL + STRATA_CTE + f""",{_RANKED},
fprobe_co AS (SELECT stratum, org_id FROM ranked WHERE k <= 15),{_latest_sql("flat", "aarsregnskap_aar")},
flists AS (SELECT org_id, CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["VARCHAR"]') END AS y FROM flat_ok),
filings_probe AS (
  SELECT c.stratum, c.org_id, CAST(coalesce(len(f.y), 0) AS INTEGER) AS n_years,
         list_min(f.y) AS first_year, list_max(f.y) AS last_year
  FROM fprobe_co c LEFT JOIN flists f USING (org_id))
"""

FILINGS_PROBE_SQL = FILINGS_PROBE_CTE + "SELECT * FROM filings_probe ORDER BY stratum, org_id"

FILINGS_BY_STRATUM_SQL = FILINGS_PROBE_CTE + """
SELECT stratum, count(*)::BIGINT AS n, avg(CASE WHEN n_years > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_with_pdf,
       avg(n_years)::DOUBLE AS mean_years, max(n_years) AS max_years, min(first_year) AS oldest
FROM filings_probe GROUP BY stratum ORDER BY stratum
"""
