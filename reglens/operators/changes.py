"""The register change feed: events from landed pages and what they mean for the register.

The same functions serve a batch read and a stream of the landing table;
only the de-duplication differs (state kept across micro-batches).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglens.operators.register import ENTITIES_SQL
from reglens.schemas import CHANGE_PAGE

NEW, CHANGED, DELETED = "Ny", "Endring", "Sletting"
CHANGES_COLLECTION = "oppdaterteEnheter"
#: Page ids that one task orders when pages are assigned to fetches.
PAGES_ORDERED = 65_536
EVENT = CHANGE_PAGE["_embedded"].dataType[CHANGES_COLLECTION].dataType.elementType


def page_events(pages: DataFrame, since: datetime | None = None) -> DataFrame:
    """Change events of every page (no de-duplication): update_id, changed_at, org_id, change_type.

    A page without ``_embedded`` gives no events.  Late events are kept;
    nothing is dropped by event time, only by ``since`` when given.
    """
    records = unwrap_pages(pages, CHANGES_COLLECTION)
    e = F.from_json("raw", EVENT)
    events = records.select(e.alias("e")).select(
        F.col("e.oppdateringsid").alias("update_id"),
        F.col("e.dato").try_cast("timestamp").alias("changed_at"),
        F.col("e.organisasjonsnummer").alias("org_id"),
        F.col("e.endringstype").alias("change_type"),
    ).where(F.col("update_id").isNotNull())
    if since is not None:
        events = events.where(F.col("changed_at") >= F.lit(since).cast("timestamp"))
    return events


def read_changes(pages: DataFrame, since: datetime | None = None) -> DataFrame:
    """Each change event once (pages fetched twice repeat events)."""
    return page_events(pages, since).dropDuplicates(["update_id"])


def change_type_counts(events: DataFrame) -> DataFrame:
    """Events per non-NULL change type, largest first."""
    return (
        events.where(F.col("change_type").isNotNull())
        .groupBy("change_type").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "change_type")
    )


def change_state_by_company(events: DataFrame) -> DataFrame:
    """Per company: distinct events and the event with the largest update_id.

    Order follows update_id, not the event time, so a late event with a
    higher id wins.  ``max_by`` combines map-side, so a company with a large
    share of all events is not gathered into one task.
    """
    per = events.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max("update_id").alias("last_update_id"),
        F.max_by(F.struct("changed_at", "change_type"), "update_id").alias("_last"),
    )
    return per.select(
        "org_id", "n_events", "last_update_id",
        F.col("_last.changed_at").alias("last_changed_at"),
        F.col("_last.change_type").alias("last_change_type"),
        F.coalesce(F.col("_last.change_type") == DELETED, F.lit(False)).alias("deleted"),
    )


def change_actions(events: DataFrame, entities: DataFrame, cursor: int = 0) -> DataFrame:
    """Per company, the action its latest event after ``cursor`` calls for: delete or refetch.

    ``delete`` when it is a deletion of a company in the register; ``refetch``
    when the company is new or changed; other types, and deletions of
    unknown companies, give no row.
    """
    latest = (
        events.where(F.col("update_id") > F.lit(cursor))
        .groupBy("org_id")
        .agg(F.max_by("change_type", "update_id").alias("change_type"), F.max("update_id").alias("update_id"))
    )
    known = entities.select("org_id", F.lit(True).alias("_known"))
    joined = latest.join(known, "org_id", "left")
    action = (
        F.when((F.col("change_type") == DELETED) & F.col("_known").isNotNull(), F.lit("delete"))
        .when(F.col("change_type").isin(NEW, CHANGED), F.lit("refetch"))
    )
    return (
        joined.select("org_id", action.alias("action"), "update_id")
        .where(F.col("action").isNotNull())
        .orderBy("org_id")
    )


def next_cursor(events: DataFrame, cursor: int = 0) -> DataFrame:
    """One row: the largest update_id after ``cursor`` (the cursor itself when none)."""
    return events.where(F.col("update_id") > F.lit(cursor)).agg(
        F.coalesce(F.max("update_id"), F.lit(cursor).cast("bigint")).alias("cursor")
    )


def change_feed_lag(pages: DataFrame) -> DataFrame:
    """Per change type: events and the mean and largest delay (seconds) from event time to first fetch.

    An event repeated by a refetched page counts once, at its first fetch.
    """
    records = unwrap_pages(pages.select("page_id", "fetched_at", "body"), CHANGES_COLLECTION)
    fetched = pages.select("page_id", "fetched_at")
    events = records.join(fetched, "page_id").select(F.from_json("raw", EVENT).alias("e"), "fetched_at")
    first = events.where(F.col("e.oppdateringsid").isNotNull()).groupBy(
        F.col("e.oppdateringsid").alias("update_id")
    ).agg(
        F.min("fetched_at").alias("first_fetch"),
        F.first(F.col("e.dato").try_cast("timestamp")).alias("changed_at"),
        F.first("e.endringstype").alias("change_type"),
    )
    lag = F.unix_micros("first_fetch") - F.unix_micros("changed_at")
    return (
        first.where(F.col("change_type").isNotNull())
        .groupBy("change_type")
        .agg(F.count(F.lit(1)).alias("n"), (F.avg(lag) / 1e6).alias("mean_lag_s"), (F.max(lag) / 1e6).alias("max_lag_s"))
        .orderBy(F.desc("n"), "change_type")
    )


def entity_lifecycle(events: DataFrame, entities: DataFrame) -> DataFrame:
    """New and deleted companies per UTC month of the event and legal form.

    Companies that the register lacks, as deleted ones mostly are, count under
    a NULL form.  Events are counted per company before they meet the
    register, so a company with many events is one row in that join.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86_400).cast("int")), "month")
    counted = events.where(F.col("change_type").isin(NEW, DELETED)).groupBy(month.alias("month"), "org_id").agg(
        F.count_if(F.col("change_type") == NEW).alias("_new"), F.count_if(F.col("change_type") == DELETED).alias("_gone"))
    return (
        counted.join(entities.select("org_id", "legal_form"), "org_id", "left")
        .groupBy("month", "legal_form").agg(F.sum("_new").alias("n_new"), F.sum("_gone").alias("n_deleted"))
        .orderBy("month", "legal_form")
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the change-feed queries return.

CHANGE_EVENTS_SQL = """
WITH raw_events AS (
  SELECT unnest(from_json(json_extract(body, '$._embedded.oppdaterteEnheter'),
    '[{"oppdateringsid": "BIGINT", "dato": "VARCHAR", "organisasjonsnummer": "VARCHAR", "endringstype": "VARCHAR"}]'))
    AS e
  FROM change_pages),
events AS (
  SELECT DISTINCT ON (e.oppdateringsid) e.oppdateringsid AS update_id, TRY_CAST(e.dato AS TIMESTAMPTZ) AS changed_at,
         e.organisasjonsnummer AS org_id, e.endringstype AS change_type
  FROM raw_events WHERE e.oppdateringsid IS NOT NULL)
"""

CHANGE_FEED_INGEST_SQL = CHANGE_EVENTS_SQL + "SELECT * FROM events ORDER BY update_id"

CHANGE_TYPE_COUNTS_SQL = CHANGE_EVENTS_SQL + """
SELECT change_type, count(*)::BIGINT AS n FROM events WHERE change_type IS NOT NULL
GROUP BY change_type ORDER BY n DESC, change_type
"""

CHANGE_STATE_BY_COMPANY_SQL = CHANGE_EVENTS_SQL + """
, per AS (
  SELECT org_id, count(*)::BIGINT AS n_events, max(update_id) AS last_update_id,
         arg_max({'c': changed_at, 't': change_type}, update_id) AS last
  FROM events GROUP BY org_id)
SELECT org_id, n_events, last_update_id, last.c AS last_changed_at, last.t AS last_change_type,
       coalesce(last.t = 'Sletting', false) AS deleted
FROM per ORDER BY org_id
"""

REGISTER_CHANGE_APPLY_SQL = ENTITIES_SQL + CHANGE_EVENTS_SQL.replace("WITH raw_events", ", raw_events", 1) + """
, latest AS (
  SELECT org_id, arg_max({'t': change_type}, update_id).t AS change_type, max(update_id) AS update_id
  FROM events WHERE update_id > 0 GROUP BY org_id),
acted AS (
  SELECT l.org_id,
    CASE WHEN l.change_type = 'Sletting' AND e.org_id IS NOT NULL THEN 'delete'
         WHEN l.change_type IN ('Ny', 'Endring') THEN 'refetch' END AS action,
    l.update_id
  FROM latest l LEFT JOIN (SELECT DISTINCT org_id FROM entities) e USING (org_id))
SELECT org_id, action, update_id FROM acted WHERE action IS NOT NULL ORDER BY org_id
"""


def unwrap_pages(pages: DataFrame, collection: str) -> DataFrame:
    """Records of landed page envelopes: (page_id, pos, raw, total).

    Each record of ``_embedded.<collection>`` keeps its JSON text; ``total``
    is the envelope's ``page.totalElements``.  A page without the collection
    gives no rows.
    """
    envelope = F.from_json(
        "body", f"struct<_embedded: struct<`{collection}`: array<string>>, page: struct<totalElements: bigint>>"
    )
    parsed = pages.select("page_id", envelope.alias("env"))
    return parsed.select(
        "page_id",
        F.posexplode(F.col("env._embedded").getField(collection)).alias("pos", "raw"),
        F.col("env.page.totalElements").alias("total"),
    )


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Per fetch of the feed, what has landed of the pages and events that the source announced.

    A first page (number 0) starts a fetch, unless its body landed before; every
    page belongs to the fetch started last before it.  ``first_missing_page`` is
    where to resume.  Pages fetched twice change nothing; those without a number
    or before the first fetch are left out.

    Pages are put in order within ranges of ids, and the ranges among themselves,
    so no task orders them all.
    """
    page = F.from_json("body", f"struct<_embedded: struct<`{CHANGES_COLLECTION}`: array<struct<oppdateringsid: bigint>>>, "
                               "page: struct<number: int, totalPages: int, totalElements: bigint>>")
    numbered = pages.select("page_id", F.sha2("body", 256).alias("digest"), page.alias("p")).select(
        "page_id", "digest", "p.page.*", F.col(f"p._embedded.{CHANGES_COLLECTION}.oppdateringsid").alias("events")).where(
        F.col("number").isNotNull())
    start = F.struct(F.col("page_id").alias("fetch_id"), F.col("totalPages").alias("expected_pages"),
                     F.col("totalElements").alias("expected_events"))
    starts = numbered.where(F.col("number") == 0).groupBy("digest").agg(F.min(start).alias("start")).select(
        F.col("start.fetch_id").alias("page_id"), "start")
    ranged = numbered.join(starts, "page_id", "left").withColumn("range", F.floor(F.col("page_id") / PAGES_ORDERED))
    earlier = ranged.groupBy("range").agg(F.max("start").alias("last")).select(
        "range", F.max("last").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    so_far = F.max("start").over(Window.partitionBy("range").orderBy("page_id"))
    placed = ranged.withColumn("start", so_far).join(earlier, "range").withColumn("start", F.coalesce("start", "earlier"))
    # The page after each landed one is where a gap may begin.
    number = F.col("number").cast("long")
    things = F.concat(
        F.array(_thing(True, number, True), _thing(True, number + 1, False)),
        F.transform(F.coalesce("events", F.array().cast("array<bigint>")), lambda e: _thing(False, e, True)))
    once = placed.where(F.col("start").isNotNull()).select("start", F.inline(things)).where(
        F.col("value").isNotNull()).groupBy("start", "is_page", "value").agg(F.max("landed").alias("landed"))
    expected = F.col("is_page") & (F.col("value") < F.col("start.expected_pages"))
    found = once.groupBy("start").agg(
        F.count_if(expected & F.col("landed")).cast("int").alias("landed_pages"),
        F.count_if(~F.col("is_page")).alias("landed_events"),
        F.min(F.when(expected & ~F.col("landed"), F.col("value"))).cast("int").alias("first_missing_page"))
    return found.select(
        "start.fetch_id", "start.expected_pages", "landed_pages", "start.expected_events", "landed_events",
        "first_missing_page", (F.col("landed_events") >= F.col("start.expected_events")).alias("complete"))


def _thing(is_page: bool, value: F.Column, landed: bool) -> F.Column:
    """A page number or an event id of a fetch."""
    return F.struct(F.lit(is_page).alias("is_page"), value.alias("value"), F.lit(landed).alias("landed"))


#: Reference SQL (DuckDB) over ``change_pages`` for :func:`fetch_completeness`.
FETCH_COMPLETENESS_SQL = """
WITH numbered AS (
  SELECT page_id, body, CAST(body->>'$.page.number' AS INT) AS number, CAST(body->>'$.page.totalPages' AS INT) AS pages,
    CAST(body->>'$.page.totalElements' AS BIGINT) AS events
  FROM change_pages WHERE body->>'$.page.number' IS NOT NULL),
starts AS (
  SELECT page_id AS fetch_id, pages, events FROM numbered
  WHERE number = 0 QUALIFY row_number() OVER (PARTITION BY body ORDER BY page_id) = 1),
placed AS (SELECT s.*, n.number, n.body FROM numbered n ASOF JOIN starts s ON n.page_id >= s.fetch_id),
ids AS (
  SELECT fetch_id, count(DISTINCT id) AS n FROM (
    SELECT fetch_id, unnest(CAST(json_extract(body, '$._embedded.oppdaterteEnheter[*].oppdateringsid') AS BIGINT[])) AS id
    FROM placed) GROUP BY fetch_id),
missing AS (
  SELECT fetch_id, min(k) AS first FROM (SELECT fetch_id, unnest(range(pages)) AS k FROM starts) w
  WHERE NOT EXISTS (SELECT 1 FROM placed p WHERE p.fetch_id = w.fetch_id AND p.number = w.k) GROUP BY fetch_id)
SELECT fetch_id, any_value(pages) AS expected_pages,
  CAST(count(DISTINCT number) FILTER (WHERE number < pages) AS INT) AS landed_pages, any_value(events) AS expected_events,
  coalesce(any_value(ids.n), 0) AS landed_events, CAST(any_value(missing.first) AS INT) AS first_missing_page,
  coalesce(any_value(ids.n), 0) >= any_value(events) AS complete
FROM placed LEFT JOIN ids USING (fetch_id) LEFT JOIN missing USING (fetch_id) GROUP BY fetch_id
"""

CHANGE_FEED_LAG_SQL = """
WITH raw_events AS (
  SELECT fetched_at, unnest(from_json(json_extract(body, '$._embedded.oppdaterteEnheter'),
    '[{"oppdateringsid": "BIGINT", "dato": "VARCHAR", "organisasjonsnummer": "VARCHAR", "endringstype": "VARCHAR"}]'))
    AS e
  FROM change_pages),
first AS (
  SELECT e.oppdateringsid AS update_id, min(fetched_at) AS first_fetch, any_value(TRY_CAST(e.dato AS TIMESTAMPTZ)) AS changed_at,
         any_value(e.endringstype) AS change_type
  FROM raw_events WHERE e.oppdateringsid IS NOT NULL GROUP BY 1)
SELECT change_type, count(*)::BIGINT AS n,
       avg(epoch_us(first_fetch) - epoch_us(changed_at)) / 1e6 AS mean_lag_s,
       max(epoch_us(first_fetch) - epoch_us(changed_at)) / 1e6 AS max_lag_s
FROM first WHERE change_type IS NOT NULL GROUP BY change_type ORDER BY n DESC, change_type
"""

ENTITY_LIFECYCLE_SQL = ENTITIES_SQL + CHANGE_EVENTS_SQL.replace("WITH raw_events", ", raw_events", 1) + """
SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month, e.legal_form,
       count_if(change_type = 'Ny')::BIGINT AS n_new, count_if(change_type = 'Sletting')::BIGINT AS n_deleted
FROM events LEFT JOIN entities e USING (org_id) WHERE change_type IN ('Ny', 'Sletting')
GROUP BY ALL ORDER BY month NULLS FIRST, legal_form NULLS FIRST
"""
