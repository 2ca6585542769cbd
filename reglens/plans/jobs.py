"""Load jobs: keep the stored tables current from landed data, with run records.

Order of a full load: seed dimensions, register, sample, accounts, roles,
filing years, exchange rates.  Each job writes its tables through the
:class:`~reglens.sources.store.TableStore` (new version, checks, commit) and
records one run: running, then ok, failed with its error, or aborted.  A
harvest writes its data tables first and the fetch ledger last, so an
interrupted harvest is retried rather than skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reglens import DEFAULT_NOW, schemas
from reglens.operators import harvest as hv
from reglens.operators.ledger import due_for_fetch, fold_ledger
from reglens.operators.maintenance import upsert
from reglens.operators.harvest import ACCOUNTS_SQL, FILING_YEARS_SQL, ROLES_SQL
from reglens.operators.register import ENTITIES_SQL, distinct_documents, flatten_entities
from reglens.operators.responses import ACCOUNTS, FAILED, FILING_YEARS, ROLES, classify, distinct_outcomes
from reglens.operators.sampling import DEFAULT_RULES, SAMPLE_CTE, Rule, stratified_sample
from reglens.session import shared_dir
from reglens.sources.fx_csv import DEFAULT_CURRENCIES, DEFAULT_START_YEAR, FX_RATES_SQL, apply_fx
from reglens.sources.register_dump import read_json_records
from reglens.sources.store import RunRecord, TableStore, buckets_in

REGISTER, SAMPLE, FX = "enheter", "utvalg", "valutakurs"

#: The six sources of the catalogue: (source, name, description, license, url).
SOURCES = (
    (REGISTER, "Entity register", "Core data on every registered entity, from the nightly bulk dump",
     "NLOD 2.0", None),
    (SAMPLE, "Harvest sample", "Configured sample of entities harvested company by company", "Derived", None),
    (ACCOUNTS, "Accounts register", "Key figures of the latest filed annual accounts; history accumulates",
     "NLOD", None),
    (ROLES, "Roles", "Board, managing director, auditor and other roles; one snapshot per day", "NLOD 2.0", None),
    (FILING_YEARS, "Annual-filing years", "Which years of filed annual accounts are available per company",
     "NLOD", None),
    (FX, "Exchange rates", "Daily mid rates in NOK, to normalise accounts in foreign currency",
     "Free use with attribution", None),
)

TABLES = {
    "entities": schemas.ENTITIES, "sample": schemas.SAMPLE, "ledger": schemas.LEDGER,
    "outcomes": schemas.CLASSIFIED, "accounts": schemas.ACCOUNTS, "roles": schemas.ROLES,
    "roles_raw": schemas.ROLES_RAW, "filing_years": schemas.FILING_YEARS, "fx_rates": schemas.FX_RATES,
    "sources": schemas.SOURCES, "counties": schemas.COUNTIES,
}


def table(store: TableStore, name: str) -> DataFrame:
    """The current contents of a stored table (empty with its schema when never written)."""
    return store.read(name, TABLES[name])


def _span_checks(lo: F.Column, hi: F.Column) -> dict[str, F.Column]:
    """Date span of a table, observed while it is written."""
    return {"lo": lo, "hi": hi}


# ------------------------------------------------------------------ dimensions

def seed_dimensions(store: TableStore, counties: DataFrame) -> None:
    """Load the six sources and the county dimension; running it again changes nothing."""
    spark = store.spark
    src = spark.createDataFrame(list(SOURCES), schemas.SOURCES)
    store.replace("sources", upsert(table(store, "sources"), src.withColumn("_o", F.lit(0)), ["source"], ["_o"]))
    cty = counties.select("county_no", "name").withColumn("_o", F.lit(0))
    store.replace("counties", upsert(table(store, "counties"), cty, ["county_no"], ["_o"]))


# ------------------------------------------------------------------ register and sample

def _replace_entities(store: TableStore, run: RunRecord, register_raw: DataFrame, now: datetime) -> int:
    per_id = F.count(F.lit(1)).over(Window.partitionBy("org_id"))
    entities = flatten_entities(distinct_documents(register_raw), now).withColumn("_copies", per_id)
    checks = {
        "lo": F.min("registered_on"), "hi": F.max("registered_on"),
        "duplicate_ids": F.count_if(F.col("_copies") > 1),
        "missing_required": F.count_if(
            F.col("org_id").isNull() | F.col("name").isNull() | F.col("legal_form").isNull()
        ),
    }

    def accept(m: dict) -> str | None:
        if m["duplicate_ids"]:
            return f"{m['duplicate_ids']} rows share an org_id with a different document"
        if m["missing_required"]:
            return f"{m['missing_required']} rows lack org_id, name or legal_form"
        return None

    run.rows_written = store.replace("entities", entities, checks, accept, drop=("_copies",))
    run.min_date, run.max_date = store.last_metrics["lo"], store.last_metrics["hi"]
    return run.rows_written


def register_load(store: TableStore, register_raw: DataFrame, now: datetime = DEFAULT_NOW) -> int:
    """Replace the entities table from a landed dump, all or nothing.

    Identical documents count once.  Two different documents with one id,
    or a missing id, name or legal form, fail the load and keep the old
    table.  The checks are observed while the new version is written, so
    the data is read once.
    """
    with store.run(REGISTER) as run:
        return _replace_entities(store, run, register_raw, now)


def register_dump_load(store: TableStore, path: str, now: datetime = DEFAULT_NOW) -> int:
    """:func:`register_load` from the dump files under ``path``; one damaged file fails the whole load."""
    with store.run(REGISTER, {"path": path}) as run:
        return _replace_entities(store, run, read_json_records(store.spark, path), now)


def sample_build(store: TableStore, rules: tuple[Rule, ...] = DEFAULT_RULES, now: datetime = DEFAULT_NOW) -> int:
    """Replace the harvest sample; an empty register is an error."""
    with store.run(SAMPLE, {"rules": [r.name for r in rules]}) as run:
        entities = table(store, "entities")
        if entities.isEmpty():
            raise RuntimeError("the entities table is empty; load the register before sampling")
        rows = store.replace("sample", stratified_sample(entities, rules, now), _span_checks(
            hv.utc_date(F.min("selected_at")), hv.utc_date(F.max("selected_at"))))
        run.rows_written = rows
        run.min_date, run.max_date = store.last_metrics["lo"], store.last_metrics["hi"]
        return rows


# ------------------------------------------------------------------ harvests

def _update(store: TableStore, name: str, buckets: list[int], contents: Callable[[DataFrame], DataFrame],
            checks: dict[str, F.Column] | None = None) -> None:
    store.update(name, TABLES[name], buckets, contents, checks)


def _log_outcomes(store: TableStore, classified: DataFrame, buckets: list[int]) -> tuple[DataFrame, dict]:
    """Add the batch to the narrow outcome log.

    Returns this batch's outcomes (read back from the log) and its counts,
    observed while the log is written.  The log holds one row per
    attempt_id, so a replayed batch adds nothing and a late outcome takes
    its place by (fetched_at, attempt_id).
    """
    obs = Observation(f"outcomes_{uuid.uuid4().hex[:12]}")
    new = distinct_outcomes(classified.select(*schemas.CLASSIFIED.names)).observe(
        obs, F.sum("n_rows").alias("rows"), F.count_if(F.col("status") == FAILED).alias("err")
    )
    _update(store, "outcomes", buckets, lambda log: upsert(log, new.withColumn("_o", F.lit(0)), ["attempt_id"], ["_o"]))
    batch_ids = classified.select("attempt_id").distinct()
    log = store.read("outcomes", TABLES["outcomes"], buckets)
    return log.join(batch_ids, "attempt_id", "left_semi"), obs.get


def _refold(store: TableStore, outcomes: DataFrame, buckets: list[int]) -> None:
    """Refold the ledger rows of the keys touched by ``outcomes`` from all their outcomes; others stay."""
    touched = outcomes.select("source", "org_id").distinct()
    log = store.read("outcomes", TABLES["outcomes"], buckets)
    refold = fold_ledger(log.join(touched, ["source", "org_id"], "left_semi"), table(store, "entities"))
    _update(store, "ledger", buckets,
            lambda ledger: ledger.join(touched, ["source", "org_id"], "left_anti").unionByName(refold))


@dataclass(frozen=True)
class DuePolicy:
    """Apply only responses of sampled companies that are due, as a per-company harvest loop would.

    An empty sample is an error; nothing due means no run record.
    """

    now: datetime = DEFAULT_NOW
    fresh_days: int = 30
    force: bool = False
    limit: int | None = None


def _only_due(store: TableStore, mine: DataFrame, source: str, policy: DuePolicy) -> DataFrame:
    sample = table(store, "sample")
    if sample.isEmpty():
        raise RuntimeError("the harvest sample is empty; build the sample first")
    due = due_for_fetch(sample, table(store, "ledger"), table(store, "entities"), source, policy.now,
                        policy.fresh_days, policy.force, policy.limit)
    return mine.join(due.select("org_id"), "org_id", "left_semi")


#: Forms of a response body that a source's tables do not need.
_UNUSED = {ACCOUNTS: ("body", "_groups", "_years"), ROLES: ("_years",), FILING_YEARS: ("body", "_groups")}


def _harvest(store: TableStore, batch: DataFrame, source: str, write_data, span: dict[str, F.Column],
             due: DuePolicy | None = None) -> int:
    mine = batch.where(F.col("source") == source)
    if due is not None:
        mine = _only_due(store, mine, source, due)
    if mine.isEmpty():
        return 0
    with store.run(source) as run:
        shared_dir(store.spark)
        classified = classify(mine, keep_parsed=True).drop(*_UNUSED[source]).checkpoint()
        # Only the buckets of the companies in this batch are read and written again.
        buckets = buckets_in(classified)
        outcomes, stats = _log_outcomes(store, classified, buckets)
        write_data(classified, buckets, span)
        run.min_date, run.max_date = store.last_metrics.get("lo"), store.last_metrics.get("hi")
        _refold(store, outcomes, buckets)
        run.rows_written = int(stats.get("rows") or 0)
        run.error_count = int(stats.get("err") or 0)
        return run.rows_written


def accounts_harvest(store: TableStore, batch: DataFrame, due: DuePolicy | None = None) -> int:
    """Apply landed accounts responses: upsert statements by key, then update the ledger."""
    def write(mine: DataFrame, buckets: list[int], span) -> None:
        _update(store, "accounts", buckets, lambda accounts: hv.apply_accounts(accounts, mine), span)

    return _harvest(store, batch, ACCOUNTS, write, _span_checks(F.min("period_start"), F.max("period_end")), due)


def roles_harvest(store: TableStore, batch: DataFrame, due: DuePolicy | None = None) -> int:
    """Apply landed roles responses as dated snapshots, then update the ledger."""
    def write(mine: DataFrame, buckets: list[int], span) -> None:
        # The bodies first: a stop in between leaves roles that the next run replaces.
        _update(store, "roles_raw", buckets, lambda raw: hv.apply_roles(table(store, "roles"), raw, mine)[1])
        _update(store, "roles", buckets, lambda roles: hv.apply_roles(roles, table(store, "roles_raw"), mine)[0], span)

    return _harvest(store, batch, ROLES, write, _span_checks(F.min("snapshot_date"), F.max("snapshot_date")), due)


def filing_years_harvest(store: TableStore, batch: DataFrame, due: DuePolicy | None = None) -> int:
    """Apply landed filing-year lists, then update the ledger."""
    def write(mine: DataFrame, buckets: list[int], span) -> None:
        _update(store, "filing_years", buckets, lambda years: hv.apply_filing_years(years, mine), span)

    span = _span_checks(
        F.make_date(F.min("fiscal_year").cast("int"), F.lit(1), F.lit(1)),
        F.make_date(F.max("fiscal_year").cast("int"), F.lit(12), F.lit(31)),
    )
    return _harvest(store, batch, FILING_YEARS, write, span, due)


def fx_load(store: TableStore, fx_files: DataFrame, currencies=DEFAULT_CURRENCIES,
            start_year: int = DEFAULT_START_YEAR) -> int:
    """Upsert daily rates from landed CSV files into the rate history."""
    with store.run(FX, {"currencies": list(currencies), "start_year": start_year}) as run:
        rows = store.replace("fx_rates", apply_fx(table(store, "fx_rates"), fx_files, currencies, start_year),
                             _span_checks(F.min("date"), F.max("date")))
        run.rows_written = rows
        run.min_date, run.max_date = store.last_metrics["lo"], store.last_metrics["hi"]
        return rows


# ------------------------------------------------------------------ monitoring

def table_stats_of(entities: DataFrame, sample: DataFrame, accounts: DataFrame, roles: DataFrame,
                   filing_years: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Row count and date span of the six loaded tables; an empty table gives 0 rows and NULL dates."""
    parts = [
        entities.agg(F.lit(REGISTER).alias("source"), F.count(F.lit(1)).alias("rows"),
                     F.min("registered_on").alias("date_from"), F.max("registered_on").alias("date_to")),
        sample.agg(F.lit(SAMPLE).alias("source"), F.count(F.lit(1)).alias("rows"),
                   hv.utc_date(F.min("selected_at")).alias("date_from"),
                   hv.utc_date(F.max("selected_at")).alias("date_to")),
        accounts.agg(F.lit(ACCOUNTS).alias("source"), F.count(F.lit(1)).alias("rows"),
                     F.min("period_start").alias("date_from"), F.max("period_end").alias("date_to")),
        roles.agg(F.lit(ROLES).alias("source"), F.count(F.lit(1)).alias("rows"),
                  F.min("snapshot_date").alias("date_from"), F.max("snapshot_date").alias("date_to")),
        filing_years.agg(F.lit(FILING_YEARS).alias("source"), F.count(F.lit(1)).alias("rows"),
                         F.make_date(F.min("fiscal_year").cast("int"), F.lit(1), F.lit(1)).alias("date_from"),
                         F.make_date(F.max("fiscal_year").cast("int"), F.lit(12), F.lit(31)).alias("date_to")),
        fx_rates.agg(F.lit(FX).alias("source"), F.count(F.lit(1)).alias("rows"),
                     F.min("date").alias("date_from"), F.max("date").alias("date_to")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_stats(store: TableStore) -> DataFrame:
    """:func:`table_stats_of` over the stored tables."""
    return table_stats_of(*(table(store, n) for n in ("entities", "sample", "accounts", "roles",
                                                        "filing_years", "fx_rates")))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Newest run per source by start time, whatever its status."""
    cols = runs.columns
    return (
        runs.groupBy("source").agg(F.max_by(F.struct(*cols), F.struct("started_at", "run_id")).alias("r"))
        .select("r.*").orderBy("source")
    )


def recent_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """The last ``k`` runs across sources, newest first."""
    return runs.orderBy(F.desc("started_at"), F.desc("run_id")).limit(k)


def source_overview(sources: DataFrame, stats: DataFrame, runs: DataFrame) -> DataFrame:
    """The source catalogue with table size, date span and the newest run of each source."""
    last = latest_runs(runs).select(
        "source", F.col("status").alias("last_status"), F.col("started_at").alias("last_start"),
        F.col("finished_at").alias("last_finish"), F.col("rows_written").alias("last_rows"),
        F.col("error_count").alias("last_errors"),
    )
    return (
        sources.select("source", "name", "license", "url")
        .join(stats, "source", "left")
        .join(last, "source", "left")
        .orderBy("source")
    )


def full_load(store: TableStore, landed: dict[str, DataFrame], now: datetime = DEFAULT_NOW) -> DataFrame:
    """Run every load in order and return the per-source table stats.

    ``landed`` maps landed table names (``register_raw``, ``responses``,
    ``fx_files``, ``county_codes``) to DataFrames.  Running the whole job
    again on the same input leaves every table unchanged, apart from new
    run records.
    """
    seed_dimensions(store, landed["county_codes"])
    register_load(store, landed["register_raw"], now)
    sample_build(store, DEFAULT_RULES, now)
    responses = landed["responses"]
    accounts_harvest(store, responses)
    roles_harvest(store, responses)
    filing_years_harvest(store, responses)
    fx_load(store, landed["fx_files"])
    return table_stats(store)


def open_store(spark: SparkSession, root: str) -> TableStore:
    """A table store rooted at ``root`` (a shared folder the cluster can read)."""
    return TableStore(spark, root)


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables: the per-source stats of the tables a full load builds.

TABLE_STATS_SQL = (
    ENTITIES_SQL + SAMPLE_CTE
    + ACCOUNTS_SQL.replace("WITH acc_resp", ", acc_resp", 1)
    + ROLES_SQL.replace("WITH role_resp", ", role_resp", 1)
    + FILING_YEARS_SQL.replace("WITH fy_resp", ", fy_resp", 1)
    + FX_RATES_SQL.replace("WITH files", ", files", 1)
    + """
SELECT * FROM (
  SELECT 'enheter' AS source, count(*)::BIGINT AS rows, min(registered_on) AS date_from,
         max(registered_on) AS date_to FROM entities
  UNION ALL SELECT 'utvalg', count(*), CAST(min(selected_at) AT TIME ZONE 'UTC' AS DATE),
         CAST(max(selected_at) AT TIME ZONE 'UTC' AS DATE) FROM sample
  UNION ALL SELECT 'regnskap', count(*), min(period_start), max(period_end) FROM accounts
  UNION ALL SELECT 'roller', count(*), min(snapshot_date), max(snapshot_date) FROM roles
  UNION ALL SELECT 'aarsregnskap_aar', count(*), make_date(min(fiscal_year), 1, 1), make_date(max(fiscal_year), 12, 31)
         FROM filing_years
  UNION ALL SELECT 'valutakurs', count(*), min(date), max(date) FROM fx_rates)
ORDER BY source
"""
)

REGISTER_LOAD_SQL = ENTITIES_SQL + """
SELECT *, TIMESTAMPTZ '2026-08-21 12:00:00+00' AS fetched_at FROM entities ORDER BY org_id
"""
