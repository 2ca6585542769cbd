"""Load and streaming jobs run from a landing folder into a fresh table store.

Each function takes ``(spark, folder)``, runs the job with the landed tables
of ``folder`` into a new store under the session's shared folder
(``spark.checkpoint.dir``), and returns the resulting table read back from
the store.  Streaming jobs read the landed tables as file streams and keep
their checkpoints in the same run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglens import DEFAULT_NOW
from reglens.functions.display import number_text, percent_text
from reglens.operators.changes import change_actions, next_cursor, read_changes
from reglens.operators.register import entities_from_dump
from reglens.plans import jobs
from reglens.operators.register import ENTITIES_SQL
from reglens.plans.register_reports import ENTITIES_PER_COUNTY_SQL, entities_per_county
from reglens.schemas import LEDGER
from reglens.session import new_run_dir
from reglens.sources.export import export_table, read_export
from reglens.sources.landed import read_landed
from reglens.sources.store import TableStore
from reglens.streaming import change_feed, ledger_stream
from reglens.streaming.change_feed import CHANGE_PAGES_SCHEMA, EVENTS_SCHEMA, stream_landed

ACCOUNTS_COLUMNS = [
    "org_id", "fiscal_year", "accounts_type", "accounts_id", "period_end", "currency", "assets", "equity", "debt",
    "equity_and_debt", "revenue", "net_result", "balance_gap", "balance_flag", "fetched_at",
]
#: Landed files per micro-batch of the ledger stream; it bounds what one key's group holds in a batch.
FILES_PER_BATCH = 64

ROLES_COLUMNS = [
    "org_id", "snapshot_date", "role_group", "role_type", "position", "is_person", "person_name",
    "holder_org_id", "holder_name", "resigned", "fetched_at",
]


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def _landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_landed(spark, folder, name)


def _with_register(spark: SparkSession, folder: str, label: str) -> TableStore:
    store = _store(spark, label)
    jobs.register_load(store, _landed(spark, folder, "register_raw"), DEFAULT_NOW)
    return store


def _harvested(spark: SparkSession, folder: str, label: str) -> TableStore:
    store = _with_register(spark, folder, label)
    responses = _landed(spark, folder, "responses")
    jobs.accounts_harvest(store, responses)
    jobs.roles_harvest(store, responses)
    jobs.filing_years_harvest(store, responses)
    return store


def _full(spark: SparkSession, folder: str, label: str) -> TableStore:
    store = _store(spark, label)
    jobs.full_load(store, {n: _landed(spark, folder, n) for n in ("register_raw", "responses", "fx_files",
                                                                  "county_codes")})
    return store


# ------------------------------------------------------------------ batch loads

def register_load(spark, folder):
    """Load the register dump into a fresh store, all or nothing, and return the stored entities."""
    store = _with_register(spark, folder, "register-load")
    return jobs.table(store, "entities").orderBy("org_id")


def sample_build(spark, folder):
    """Load the register, build the harvest sample in the store and return it."""
    store = _with_register(spark, folder, "sample-build")
    jobs.sample_build(store)
    return jobs.table(store, "sample").orderBy("org_id")


def accounts_harvest(spark, folder):
    """Apply every landed accounts response and return the stored accounts table."""
    store = _with_register(spark, folder, "accounts-harvest")
    jobs.accounts_harvest(store, _landed(spark, folder, "responses"))
    return jobs.table(store, "accounts").select(*ACCOUNTS_COLUMNS).orderBy("org_id", "fiscal_year", "accounts_type")


def roles_harvest(spark, folder):
    """Apply every landed roles response as dated snapshots and return the stored roles."""
    store = _with_register(spark, folder, "roles-harvest")
    jobs.roles_harvest(store, _landed(spark, folder, "responses"))
    return jobs.table(store, "roles").select(*ROLES_COLUMNS).orderBy(
        "org_id", "snapshot_date", "role_group", "role_type", F.asc_nulls_last("position")
    )


def filing_years_harvest(spark, folder):
    """Apply every landed filing-year list and return the stored filing years."""
    store = _with_register(spark, folder, "filing-years-harvest")
    jobs.filing_years_harvest(store, _landed(spark, folder, "responses"))
    return jobs.table(store, "filing_years").orderBy("org_id", "fiscal_year")


def fetch_ledger(spark, folder):
    """Run the three harvests (data tables first, ledger last) and return the stored fetch ledger."""
    store = _harvested(spark, folder, "fetch-ledger")
    return jobs.table(store, "ledger").orderBy("source", "org_id")


def fx_load(spark, folder):
    """Load the landed exchange-rate files and return the stored rate history."""
    store = _store(spark, "fx-load")
    jobs.fx_load(store, _landed(spark, folder, "fx_files"))
    return jobs.table(store, "fx_rates").orderBy("currency", "date")


def full_load(spark, folder):
    """Run every load in order into a fresh store and return its per-source table stats."""
    store = _full(spark, folder, "full-load")
    return jobs.table_stats(store).orderBy("source")


def table_stats(spark, folder):
    """Row count and date span of the six tables a full load builds, computed without writing."""
    from reglens.plans import from_landing as fl
    return jobs.table_stats_of(
        fl.entities(spark, folder), fl.sample(spark, folder), fl.accounts(spark, folder), fl.roles(spark, folder),
        fl.filing_years(spark, folder), fl.fx_rates(spark, folder),
    ).orderBy("source")


def source_overview(spark, folder):
    """Run a full load and return the source catalogue with table stats and the newest run of each."""
    store = _full(spark, folder, "source-overview")
    return jobs.source_overview(jobs.table(store, "sources"), jobs.table_stats(store), store.runs())


def latest_runs(spark, folder):
    """Run a full load and return the newest run record per source."""
    store = _full(spark, folder, "latest-runs")
    return jobs.latest_runs(store.runs())


def recent_runs(spark, folder):
    """Run a full load and return its ten most recent run records."""
    store = _full(spark, folder, "recent-runs")
    return jobs.recent_runs(store.runs(), 10)


def export_entities(spark, folder):
    """Export the entities as Parquet, CSV and JSON and return the Parquet copy read back."""
    entities = entities_from_dump(_landed(spark, folder, "register_raw")).select(
        "org_id", "name", "legal_form", "employees", "founded_on", "has_website", "raw"
    )
    out = new_run_dir(spark, "export-entities")
    export_table(entities, out)
    return read_export(spark, out, entities.schema).orderBy("org_id")


def format_county_report(spark, folder):
    """Entities per county rendered as Norwegian number and percent text."""
    counts = entities_per_county(entities_from_dump(_landed(spark, folder, "register_raw")),
                                 _landed(spark, folder, "county_codes"))
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(total).select(
        "county", number_text(F.col("n")).alias("n_text"),
        percent_text(F.col("n") / F.col("_total")).alias("share_text"),
    ).orderBy(F.desc("n"), "county")


# ------------------------------------------------------------------ change feed

def register_change_apply(spark, folder):
    """Load the register, apply the change feed from cursor 0 and return the actions taken."""
    store = _with_register(spark, folder, "register-change-apply")
    events = read_changes(_landed(spark, folder, "change_pages"))
    return apply_register_changes(store, events)


def apply_register_changes(store: TableStore, events: DataFrame) -> DataFrame:
    """Decide per company whether to drop or refetch it, from the stored cursor on.

    The actions are written first, together with the cursor they lead to, then
    deleted companies leave the entities table, and only then is that cursor
    stored.  After a stop in between, the next call finishes the step from the
    stored actions, as the register may lack the deleted companies already.
    """
    cursor = int(store.read("change_cursor", "cursor long").agg(F.max("cursor")).first()[0] or 0)
    stored = "org_id string, action string, update_id long, target long"
    entities = jobs.table(store, "entities")
    target = store.read("change_actions", stored).agg(F.max("target")).first()[0]
    if target is None or target <= cursor:
        target = int(next_cursor(events, cursor).first()["cursor"])
        store.replace("change_actions", change_actions(events, entities, cursor).withColumn("target", F.lit(target)))
    actions = store.read("change_actions", stored)
    deletes = actions.where(F.col("action") == "delete").select("org_id")
    store.replace("entities", entities.join(deletes, "org_id", "left_anti"))
    store.replace("change_cursor", store.spark.createDataFrame([(target,)], "cursor long"))
    return actions.select("org_id", "action", "update_id").orderBy("org_id")


def _stream_dir(spark: SparkSession, label: str) -> str:
    return new_run_dir(spark, label)


def change_feed_ingest(spark, folder):
    """Stream the landed change pages into an events table, each update id once, and return it."""
    root = _stream_dir(spark, "change-feed-ingest")
    pages = stream_landed(spark, folder, "change_pages", CHANGE_PAGES_SCHEMA)
    change_feed.ingest_changes(pages, f"{root}/events", f"{root}/checkpoint")
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{root}/events").orderBy("update_id")


def change_type_counts_stream(spark, folder):
    """Stream the change pages into running per-type counts and return the final counts."""
    store = _store(spark, "change-type-counts-stream")
    pages = stream_landed(spark, folder, "change_pages", CHANGE_PAGES_SCHEMA)
    change_feed.count_change_types(pages, store, "change_type_counts", f"{store.root}/checkpoint")
    counts = store.read("change_type_counts", "change_type string, n long")
    return counts.where(F.col("change_type").isNotNull()).orderBy(F.desc("n"), "change_type")


def change_state_by_company(spark, folder):
    """Stream the change pages into per-company state and return the final state table."""
    store = _store(spark, "change-state-by-company")
    pages = stream_landed(spark, folder, "change_pages", CHANGE_PAGES_SCHEMA)
    change_feed.track_company_state(pages, store, "change_state", f"{store.root}/checkpoint")
    return store.read("change_state", change_feed_state_schema()).orderBy("org_id")


def change_feed_state_schema() -> str:
    """Schema of the per-company change state table."""
    return ("org_id string, n_events long, last_update_id long, last_changed_at timestamp, "
            "last_change_type string, deleted boolean")


def fetch_ledger_stream(spark, folder):
    """Stream the landed responses into the keyed ledger state and return the final ledger."""
    store = _store(spark, "fetch-ledger-stream")
    responses_schema = _landed(spark, folder, "responses").schema
    stream = stream_landed(spark, folder, "responses", responses_schema, FILES_PER_BATCH)
    entities = entities_from_dump(_landed(spark, folder, "register_raw"))
    ledger_stream.maintain_ledger(stream, entities, store, "ledger", f"{store.root}/checkpoint")
    return store.read("ledger", LEDGER).orderBy("source", "org_id")



# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the export and the county text report return.

EXPORT_ENTITIES_SQL = ENTITIES_SQL + """
SELECT org_id, name, legal_form, employees, founded_on, has_website, raw FROM entities ORDER BY org_id
"""

FORMAT_COUNTY_REPORT_SQL = ENTITIES_PER_COUNTY_SQL.replace(
    "SELECT county, count(*)::BIGINT AS n FROM wc GROUP BY county ORDER BY n DESC, county",
    """, counted AS (SELECT county, count(*)::BIGINT AS n FROM wc GROUP BY county)
SELECT county, replace(format('{:,}', n), ',', chr(8239)) AS n_text,
       replace(format('{:.1f}', n / (SELECT sum(n) FROM counted) * 100), '.', ',') || '%' AS share_text
FROM counted ORDER BY n DESC, county""",
)
