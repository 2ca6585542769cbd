"""Apply landed harvest responses to the accounts, roles and filing-year tables.

Each ``apply_*`` function takes the current table(s) and a batch of landed
responses and returns the next contents.  Only ok responses write; empty and
failed ones change nothing.  Within a batch responses apply in
``(fetched_at, attempt_id)`` order, so replaying a batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglens.functions.lenient import strict_date
from reglens.operators.maintenance import latest_per_key, replace_scopes, upsert
from reglens.operators.responses import ACCOUNTS, FILING_YEARS, OK, ROLES, classify

ACCOUNTS_KEY = ["org_id", "fiscal_year", "accounts_type"]
DEFAULT_ACCOUNTS_TYPE = "SELSKAP"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def check_balance(assets: Column, equity: Column, debt: Column, tolerance: float = 0.001) -> tuple[Column, Column]:
    """Balance gap ``assets - (equity + debt)`` and whether it is material.

    The flag is set when ``|gap| / max(|assets|, 1)`` exceeds ``tolerance``
    strictly; a NULL input gives a NULL gap and no flag.
    """
    gap = assets - (equity + debt)
    flag = F.coalesce(F.abs(gap) / F.greatest(F.abs(assets), F.lit(1.0)) > F.lit(tolerance), F.lit(False))
    return gap, flag


def statement_columns(s: Column) -> list[Column]:
    """The typed accounts columns of one parsed statement ``s``."""
    ek = s["egenkapitalGjeld"]
    res = s["resultatregnskapResultat"]
    assets = s["eiendeler"]["sumEiendeler"]
    equity = ek["egenkapital"]["sumEgenkapital"]
    debt = ek["gjeldOversikt"]["sumGjeld"]
    gap, flag = check_balance(assets, equity, debt)
    period_end = s["regnskapsperiode"]["tilDato"]
    return [
        F.substring(period_end, 1, 4).try_cast("smallint").alias("fiscal_year"),
        F.coalesce(F.nullif(s["regnskapstype"], F.lit("")), F.lit(DEFAULT_ACCOUNTS_TYPE)).alias("accounts_type"),
        s["id"].alias("accounts_id"),
        s["journalnr"].alias("journal_no"),
        strict_date(s["regnskapsperiode"]["fraDato"]).alias("period_start"),
        strict_date(period_end).alias("period_end"),
        s["valuta"].alias("currency"),
        s["oppstillingsplan"].alias("layout"),
        s["avviklingsregnskap"].alias("is_liquidation"),
        s["regnkapsprinsipper"]["smaaForetak"].alias("is_small"),
        s["regnkapsprinsipper"]["regnskapsregler"].alias("accounting_rules"),
        s["revisjon"]["ikkeRevidertAarsregnskap"].alias("unaudited"),
        s["virksomhet"]["morselskap"].alias("is_parent"),
        res["driftsresultat"]["driftsinntekter"]["sumDriftsinntekter"].alias("revenue"),
        res["driftsresultat"]["driftsresultat"].alias("operating_result"),
        res["ordinaertResultatFoerSkattekostnad"].alias("pretax_result"),
        res["aarsresultat"].alias("net_result"),
        assets.alias("assets"),
        s["eiendeler"]["anleggsmidler"]["sumAnleggsmidler"].alias("fixed_assets"),
        s["eiendeler"]["omloepsmidler"]["sumOmloepsmidler"].alias("current_assets"),
        equity.alias("equity"),
        ek["egenkapital"]["innskuttEgenkapital"]["sumInnskuttEgenkaptial"].alias("paid_in_equity"),
        ek["egenkapital"]["opptjentEgenkapital"]["sumOpptjentEgenkapital"].alias("retained_equity"),
        debt.alias("debt"),
        ek["gjeldOversikt"]["kortsiktigGjeld"]["sumKortsiktigGjeld"].alias("short_term_debt"),
        ek["gjeldOversikt"]["langsiktigGjeld"]["sumLangsiktigGjeld"].alias("long_term_debt"),
        ek["sumEgenkapitalGjeld"].alias("equity_and_debt"),
        gap.alias("balance_gap"),
        flag.alias("balance_flag"),
    ]


def _ok_responses(responses: DataFrame, source: str) -> DataFrame:
    """The ok responses of one source with their parsed bodies; those classified with them are not parsed again."""
    parsed = responses if "_stmts" in responses.columns else classify(
        responses.where(F.col("source") == source), keep_parsed=True)
    return parsed.where((F.col("source") == source) & (F.col("status") == OK))


def accounts_rows(responses: DataFrame) -> DataFrame:
    """One row per dated statement of every ok accounts response.

    ``org_id`` comes from the request, not the payload.  Rows carry the
    write order ``(fetched_at, attempt_id, pos)``, ``pos`` being the
    statement's place in its list.
    """
    exploded = _ok_responses(responses, ACCOUNTS).select(
        "org_id", "fetched_at", "attempt_id", F.posexplode("_stmts").alias("pos", "st")
    ).where(F.length(F.col("st")["s"]["regnskapsperiode"]["tilDato"]) > 0)
    s = F.col("st")["s"]
    return exploded.select(
        "org_id", *statement_columns(s), F.col("st")["raw"].alias("raw"), "fetched_at", "attempt_id", "pos"
    )


def apply_accounts(current: DataFrame, responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Next accounts table: statements upserted by (org_id, fiscal_year, accounts_type).

    With ``columns``, only those columns (and the key) are carried through
    the upsert, so a report that needs a few figures does not shuffle the
    raw statement text.
    """
    rows = accounts_rows(responses)
    if columns is not None:
        keep = list(dict.fromkeys(ACCOUNTS_KEY + list(columns)))
        current = current.select(*keep)
        rows = rows.select(*keep, *[c for c in ("fetched_at", "attempt_id", "pos") if c not in keep])
    return upsert(current, rows, ACCOUNTS_KEY, ["fetched_at", "attempt_id", "pos"])


def _winning_ok(responses: DataFrame, source: str, scope: dict[str, Column], carried: list[str]) -> DataFrame:
    """Per scope, the last ok response by (fetched_at, attempt_id), with only the ``carried`` forms of its body."""
    scoped = _ok_responses(responses, source).select(
        *(c.alias(name) for name, c in scope.items()), "attempt_id", "fetched_at", *carried)
    return latest_per_key(scoped, list(scope), F.struct("fetched_at", "attempt_id"), [*scope, "fetched_at", *carried])


def person_name(person: Column) -> Column:
    """Non-empty first, middle and last names joined by one space; NULL when none."""
    parts = [F.nullif(person["navn"][p], F.lit("")) for p in ("fornavn", "mellomnavn", "etternavn")]
    return F.nullif(F.concat_ws(" ", *parts), F.lit(""))


def _code_or_unknown(code: Column) -> Column:
    return F.coalesce(F.nullif(code, F.lit("")), F.lit("?"))


def role_slices(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """Per (org_id, snapshot_date) the last ok roles response: the slice it defines."""
    scope = {"org_id": F.col("org_id"), "snapshot_date": utc_date(F.col("fetched_at"))}
    return _winning_ok(responses, ROLES, scope, ["_groups", "body"] if with_body else ["_groups"])


def roles_from_slices(slices: DataFrame) -> DataFrame:
    """Role rows of each slice: one per element of ``rollegrupper[].roller[]``."""
    groups = slices.select("org_id", "snapshot_date", "fetched_at", F.explode("_groups").alias("g"))
    roles = groups.select(
        "org_id", "snapshot_date", "fetched_at", F.col("g")["type"]["kode"].alias("_group"),
        F.explode(F.col("g")["roller"]).alias("r"),
    )
    r = F.col("r")
    return roles.select(
        "org_id",
        "snapshot_date",
        _code_or_unknown(F.col("_group")).alias("role_group"),
        _code_or_unknown(r["type"]["kode"]).alias("role_type"),
        r["rekkefolge"].alias("position"),
        r["person"].isNotNull().alias("is_person"),
        person_name(r["person"]).alias("person_name"),
        strict_date(r["person"]["fodselsdato"]).alias("birth_date"),
        r["person"]["erDoed"].alias("is_deceased"),
        r["enhet"]["organisasjonsnummer"].alias("holder_org_id"),
        F.when(F.size(r["enhet"]["navn"]) > 0, F.array_join(r["enhet"]["navn"], " ")).alias("holder_name"),
        r["fratraadt"].alias("resigned"),
        "fetched_at",
    )


def apply_roles(roles: DataFrame, roles_raw: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next (roles, roles_raw): each (company, UTC day) slice with an ok response is replaced.

    The scope comes from the responses, not from the flattened rows, so a
    response with groups but no roles clears that day's slice.
    """
    slices = role_slices(responses, with_body=True)
    keys = ["org_id", "snapshot_date"]
    new_roles = roles_from_slices(slices)
    new_raw = slices.select("org_id", "snapshot_date", F.col("body").alias("raw"), "fetched_at")
    return (
        replace_scopes(roles, new_roles, slices, keys),
        replace_scopes(roles_raw, new_raw, slices, keys),
    )


def filing_year_winners(responses: DataFrame) -> DataFrame:
    """Per company, its last ok filing-year response."""
    return _winning_ok(responses, FILING_YEARS, {"org_id": F.col("org_id")}, ["_years"])


def filing_year_rows(winners: DataFrame) -> DataFrame:
    """The years of each winning list, each year once, however it is written."""
    years = F.array_distinct(F.transform("_years", lambda y: y.try_cast("smallint")))
    rows = winners.select("org_id", F.explode(years).alias("fiscal_year"), "fetched_at")
    return rows.where(F.col("fiscal_year").isNotNull())


def apply_filing_years(current: DataFrame, responses: DataFrame) -> DataFrame:
    """Next filing-year table: a company's latest non-empty list replaces all its years.

    Empty and failed answers delete nothing.
    """
    winners = filing_year_winners(responses)
    return replace_scopes(current, filing_year_rows(winners), winners, ["org_id"])


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over a ``responses`` view: the accounts table after every landed
# accounts response is applied, as a WITH clause that report SQL continues from.


def _num(path: str) -> str:
    return (f"CASE WHEN json_type(s, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(s->>'{path}' AS DOUBLE) END")


def _bool(path: str) -> str:
    return f"CASE WHEN json_type(s, '{path}') = 'BOOLEAN' THEN CAST(s->>'{path}' AS BOOLEAN) END"


ACCOUNTS_SQL = f"""
WITH acc_resp AS (
  SELECT DISTINCT ON (attempt_id) attempt_id, org_id, fetched_at, body FROM responses
  WHERE source = 'regnskap' AND transport_error IS NULL AND http_status BETWEEN 200 AND 299
    AND body IS NOT NULL AND json_valid(body)),
acc_lists AS (
  SELECT attempt_id, org_id, fetched_at,
    CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON[])
         WHEN json_type(body) = 'OBJECT' THEN [CAST(body AS JSON)] END AS stmts
  FROM acc_resp),
acc_stmts AS (
  SELECT attempt_id, org_id, fetched_at, unnest(stmts) AS s, generate_subscripts(stmts, 1) AS pos FROM acc_lists),
acc_rows AS (
  SELECT org_id, fetched_at, attempt_id, pos, s,
    s->>'$.regnskapsperiode.tilDato' AS til,
    {_num('$.eiendeler.sumEiendeler')} AS assets,
    {_num('$.egenkapitalGjeld.egenkapital.sumEgenkapital')} AS equity,
    {_num('$.egenkapitalGjeld.gjeldOversikt.sumGjeld')} AS debt
  FROM acc_stmts WHERE json_type(s) = 'OBJECT'),
acc_keyed AS (
  SELECT org_id, TRY_CAST(left(til, 4) AS SMALLINT) AS fiscal_year,
    coalesce(nullif(s->>'$.regnskapstype', ''), 'SELSKAP') AS accounts_type,
    CASE WHEN json_type(s, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(s->>'$.id' AS BIGINT) END AS accounts_id,
    CASE WHEN regexp_full_match(s->>'$.regnskapsperiode.fraDato', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN TRY_CAST(s->>'$.regnskapsperiode.fraDato' AS DATE) END AS period_start,
    CASE WHEN regexp_full_match(til, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(til AS DATE) END AS period_end,
    s->>'$.valuta' AS currency,
    s->>'$.oppstillingsplan' AS layout,
    s->>'$.regnkapsprinsipper.regnskapsregler' AS accounting_rules,
    {_bool('$.regnkapsprinsipper.smaaForetak')} AS is_small,
    assets, equity, debt,
    {_num('$.egenkapitalGjeld.sumEgenkapitalGjeld')} AS equity_and_debt,
    {_num('$.resultatregnskapResultat.driftsresultat.driftsinntekter.sumDriftsinntekter')} AS revenue,
    {_num('$.resultatregnskapResultat.aarsresultat')} AS net_result,
    assets - (equity + debt) AS balance_gap,
    coalesce(abs(assets - (equity + debt)) / greatest(abs(assets), 1) > 0.001, false) AS balance_flag,
    fetched_at, attempt_id, pos
  FROM acc_rows WHERE length(til) > 0),
accounts AS (
  SELECT unnest(arg_max(a, (a.fetched_at, a.attempt_id, a.pos))) FROM acc_keyed a
  GROUP BY a.org_id, a.fiscal_year, a.accounts_type)
"""

ACCOUNTS_HARVEST_SQL = ACCOUNTS_SQL + """
SELECT org_id, fiscal_year, accounts_type, accounts_id, period_end, currency, assets, equity, debt,
       equity_and_debt, revenue, net_result, balance_gap, balance_flag, fetched_at
FROM accounts ORDER BY org_id, fiscal_year, accounts_type
"""

#: DuckDB SQL over a ``responses`` view: all role slices, as a WITH clause (``roles``).
ROLES_SQL = """
WITH role_resp AS (
  SELECT DISTINCT ON (attempt_id) attempt_id, org_id, fetched_at, body FROM responses
  WHERE source = 'roller' AND transport_error IS NULL AND http_status BETWEEN 200 AND 299
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.rollegrupper') = 'ARRAY' AND json_array_length(body, '$.rollegrupper') > 0),
role_slices AS (
  SELECT org_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date,
         arg_max({'f': fetched_at, 'b': body}, (fetched_at, attempt_id)) AS w
  FROM role_resp GROUP BY ALL),
role_groups AS (
  SELECT org_id, snapshot_date, w.f AS fetched_at, unnest(CAST(json_extract(w.b, '$.rollegrupper') AS JSON[])) AS g
  FROM role_slices),
role_items AS (
  SELECT org_id, snapshot_date, fetched_at, g->>'$.type.kode' AS gk, unnest(CAST(g->'$.roller' AS JSON[])) AS r
  FROM role_groups WHERE json_type(g, '$.roller') = 'ARRAY'),
roles AS (
  SELECT org_id, snapshot_date,
    coalesce(nullif(gk, ''), '?') AS role_group,
    coalesce(nullif(r->>'$.type.kode', ''), '?') AS role_type,
    CASE WHEN json_type(r, '$.rekkefolge') IN ('BIGINT', 'UBIGINT') THEN CAST(r->>'$.rekkefolge' AS INTEGER) END
      AS position,
    coalesce(json_type(r, '$.person') = 'OBJECT', false) AS is_person,
    nullif(concat_ws(' ', nullif(r->>'$.person.navn.fornavn', ''), nullif(r->>'$.person.navn.mellomnavn', ''),
                     nullif(r->>'$.person.navn.etternavn', '')), '') AS person_name,
    r->>'$.enhet.organisasjonsnummer' AS holder_org_id,
    CASE WHEN json_array_length(r, '$.enhet.navn') > 0
      THEN array_to_string(from_json(r->'$.enhet.navn', '["VARCHAR"]'), ' ') END AS holder_name,
    CASE WHEN json_type(r, '$.fratraadt') = 'BOOLEAN' THEN CAST(r->>'$.fratraadt' AS BOOLEAN) END AS resigned,
    fetched_at
  FROM role_items)
"""

ROLES_HARVEST_SQL = ROLES_SQL + """
SELECT org_id, snapshot_date, role_group, role_type, position, is_person, person_name, holder_org_id, holder_name,
       resigned, fetched_at
FROM roles ORDER BY org_id, snapshot_date, role_group, role_type, position
"""

#: DuckDB SQL over a ``responses`` view: the filing-years table, as a WITH clause (``filing_years``).
FILING_YEARS_SQL = """
WITH fy_resp AS (
  SELECT DISTINCT ON (attempt_id) attempt_id, org_id, fetched_at,
    list_distinct(list_filter(from_json(body, '["VARCHAR"]'), lambda y: regexp_full_match(y, '[0-9]+'))) AS years
  FROM responses
  WHERE source = 'aarsregnskap_aar' AND transport_error IS NULL AND http_status BETWEEN 200 AND 299
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
fy_win AS (
  SELECT org_id, arg_max({'f': fetched_at, 'y': years}, (fetched_at, attempt_id)) AS w
  FROM fy_resp WHERE len(years) > 0 GROUP BY org_id),
filing_years AS (
  SELECT DISTINCT org_id, TRY_CAST(unnest(w.y) AS SMALLINT) AS fiscal_year, w.f AS fetched_at FROM fy_win)
"""

FILING_YEARS_HARVEST_SQL = FILING_YEARS_SQL + "SELECT * FROM filing_years ORDER BY org_id, fiscal_year"
