"""Role reports over dated snapshots, role history and company-to-company links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglens.functions.lenient import share
from reglens.operators.components import connected_components
from reglens.operators.harvest import ROLES_SQL
from reglens.operators.maintenance import latest_per_key
from reglens.operators.register import ENTITIES_SQL
from reglens.operators.sampling import SAMPLE_CTE

BOARD_GROUP = "STYR"
DEPUTY_TYPE = "VARA"
PERSON_KIND = "Person"
ENTITY_KIND = "Juridisk enhet"
#: Auditors and accountants serve companies that have nothing else in common.
SERVICE_ROLES = ("REVI", "REGN")


def snapshot_dates(roles: DataFrame) -> DataFrame:
    """Snapshot dates with at least one role row, newest first."""
    return roles.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date"))


def newest_snapshot(roles: DataFrame) -> F.Column:
    """The newest snapshot date as a scalar subquery (evaluated once)."""
    return roles.agg(F.max("snapshot_date")).scalar()


def on_date(roles: DataFrame, date: F.Column | None = None) -> DataFrame:
    """Role rows of exactly one snapshot date (default: the newest); no as-of fill."""
    return roles.where(F.col("snapshot_date") == (date if date is not None else newest_snapshot(roles)))


def role_kpis(roles: DataFrame, date: F.Column | None = None) -> DataFrame:
    """One row: roles, companies with roles, share held by persons, share resigned."""
    day = on_date(roles, date)
    return day.agg(
        F.count(F.lit(1)).alias("n_roles"),
        F.count_distinct("org_id").alias("n_companies"),
        share(F.col("is_person")).alias("share_person"),
        share(F.col("resigned")).alias("share_resigned"),
    )


def role_type_counts(roles: DataFrame, date: F.Column | None = None) -> DataFrame:
    """Roles by group and type, largest first."""
    return (
        on_date(roles, date).groupBy("role_group", "role_type").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "role_group", "role_type")
    )


def role_holder_kinds(roles: DataFrame, date: F.Column | None = None) -> DataFrame:
    """Roles held by persons versus legal entities."""
    kind = F.when(F.col("is_person"), F.lit(PERSON_KIND)).otherwise(F.lit(ENTITY_KIND))
    return on_date(roles, date).groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("n")).orderBy("kind")


def board_sizes(roles: DataFrame, date: F.Column | None = None) -> DataFrame:
    """How many companies have each number of board members (deputies excluded, resigned kept)."""
    board = on_date(roles, date).where(
        (F.col("role_group") == BOARD_GROUP) & ~F.col("role_type").eqNullSafe(DEPUTY_TYPE)
    )
    per_company = board.groupBy("org_id").agg(F.count(F.lit(1)).alias("members"))
    return (
        per_company.groupBy("members").agg(F.count(F.lit(1)).alias("n_companies"))
        .orderBy("members")
    )


def roles_per_company(roles: DataFrame, sample: DataFrame, date: F.Column | None = None) -> DataFrame:
    """Mean roles per company with roles, per sample stratum."""
    day = on_date(roles, date).select("org_id").join(sample.select("org_id", "stratum"), "org_id", "inner")
    return (
        day.groupBy("stratum")
        .agg((F.count(F.lit(1)) / F.count_distinct("org_id")).alias("mean_roles"))
        .orderBy("stratum")
    )


def role_history(roles: DataFrame) -> DataFrame:
    """Validity intervals of each (company, group, type, holder) over the company's snapshots.

    A company's snapshot dates are numbered in order; a role's dates form
    runs of consecutive numbers (gaps and islands).  ``valid_to`` is the
    company's next snapshot after the run, NULL when the run reaches the
    last one.  Windows are per company, whose snapshots are few.
    """
    holder = F.coalesce(F.col("holder_org_id"), F.col("person_name"))
    occ = roles.select("org_id", "role_group", "role_type", holder.alias("holder"), "snapshot_date").distinct()
    dates = roles.select("org_id", "snapshot_date").distinct()
    numbered = dates.withColumn(
        "idx", F.row_number().over(Window.partitionBy("org_id").orderBy("snapshot_date"))
    )
    role_key = ["org_id", "role_group", "role_type", "holder"]
    with_idx = occ.join(numbered, ["org_id", "snapshot_date"], "inner")
    run_w = Window.partitionBy(*role_key).orderBy("idx")
    islands = with_idx.withColumn("_island", F.col("idx") - F.row_number().over(run_w))
    runs = islands.groupBy(*role_key, "_island").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("idx").alias("_last_idx")
    )
    nxt = numbered.select("org_id", (F.col("idx") - 1).alias("_last_idx"), F.col("snapshot_date").alias("valid_to"))
    return (
        runs.join(nxt, ["org_id", "_last_idx"], "left")
        .select(*role_key, "valid_from", "valid_to")
        .orderBy(*[F.asc_nulls_last(c) for c in role_key], "valid_from")
    )


def role_turnover(roles: DataFrame) -> DataFrame:
    """Per snapshot date: roles that began and roles that ended against each company's previous snapshot.

    Built on :func:`role_history`: a run starting on a date that is not the
    company's first snapshot is a new role; a run whose ``valid_to`` is the
    date is an ended one.
    """
    history = role_history(roles)
    first = roles.groupBy("org_id").agg(F.min("snapshot_date").alias("_first"))
    began = (
        history.join(first, "org_id").where(F.col("valid_from") > F.col("_first"))
        .groupBy(F.col("valid_from").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("began"))
    )
    ended = (
        history.where(F.col("valid_to").isNotNull())
        .groupBy(F.col("valid_to").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("ended"))
    )
    return (
        began.join(ended, "snapshot_date", "full")
        .select("snapshot_date", F.coalesce("began", F.lit(0)).alias("began"),
                F.coalesce("ended", F.lit(0)).alias("ended"))
        .orderBy("snapshot_date")
    )


def roles_over_time(roles: DataFrame) -> DataFrame:
    """Role figures in force on every snapshot date, from each company's latest snapshot up to then.

    A snapshot adds its own figures on its date and takes away those of the
    company's one before, so the figures of a date are the sum of all changes up
    to it.  Only one row a date is left when they are summed in order.
    """
    board = (F.col("role_group") == BOARD_GROUP) & ~F.col("role_type").eqNullSafe(DEPUTY_TYPE)
    snapshots = roles.groupBy("org_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_roles"), F.count_if("is_person").alias("persons"), F.count_if("resigned").alias("resigned"),
        F.count_if(board).alias("board")).withColumns({
            "n_companies": F.lit(1).cast("long"), "with_board": (F.col("board") > 0).cast("long")})
    figures = ["n_companies", "n_roles", "persons", "resigned", "board", "with_board"]
    of_company = Window.partitionBy("org_id").orderBy("snapshot_date")
    changes = snapshots.select("snapshot_date", *(
        (F.col(c) - F.lag(c, 1, 0).over(of_company)).alias(c) for c in figures))
    dates = changes.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_fetched"), *(F.sum(c).alias(c) for c in figures))
    up_to = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dates.select("snapshot_date", "n_fetched", *(F.sum(c).over(up_to).alias(c) for c in figures)).select(
        "snapshot_date", "n_fetched", "n_companies", "n_roles", (F.col("persons") / F.col("n_roles")).alias("share_person"),
        (F.col("resigned") / F.col("n_roles")).alias("share_resigned"),
        F.try_divide("board", "with_board").alias("mean_board")).orderBy("snapshot_date")


def holder_company_links(roles: DataFrame, entities: DataFrame) -> DataFrame:
    """Company-to-company links from roles held by legal entities, with register presence."""
    links = roles.where(F.col("holder_org_id").isNotNull()).groupBy(
        "org_id", "holder_org_id", "role_group", "role_type"
    ).agg(F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"))
    reg = entities.select(F.col("org_id").alias("_reg_id"), F.col("name").alias("holder_register_name"))
    joined = links.join(reg, links["holder_org_id"] == reg["_reg_id"], "left")
    return joined.select(
        "org_id", "holder_org_id", "role_group", "role_type", "first_seen", "last_seen",
        F.col("_reg_id").isNotNull().alias("holder_in_register"), "holder_register_name",
    ).orderBy("org_id", "holder_org_id", "role_group", "role_type")


def company_groups(roles: DataFrame) -> DataFrame:
    """Groups of companies joined by roles they hold in one another, through chains of any length.

    Roles of each company's latest snapshot count, unless resigned or those of
    an auditor or accountant.  A group is named by its smallest id.  The set of
    holders gathered for a company and day comes from one response.
    """
    held = F.nullif("holder_org_id", F.lit(""))
    links = (held != F.col("org_id")) & ~F.coalesce("resigned", F.lit(False)) & ~F.col("role_type").isin(*SERVICE_ROLES)
    of_day = roles.groupBy("org_id", "snapshot_date").agg(F.collect_set(F.when(links, held)).alias("holders"))
    latest = latest_per_key(of_day, ["org_id"], F.col("snapshot_date"), ["org_id", "holders"])
    members = connected_components(latest.select("org_id", F.explode("holders").alias("holder")), "org_id", "holder")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n_companies"))
    return members.join(sizes, "component").select(
        F.col("node").alias("org_id"), F.col("component").alias("group_id"), "n_companies")


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the role reports return.

_NEWEST = "(SELECT max(snapshot_date) FROM roles)"
_WITH_ALL = ENTITIES_SQL + SAMPLE_CTE + ROLES_SQL.replace("WITH role_resp", ", role_resp", 1)

ROLES_OVER_TIME_SQL = ROLES_SQL + """, dates AS (SELECT DISTINCT snapshot_date AS day FROM roles),
latest AS (
  SELECT day, org_id, max(snapshot_date) AS snapshot_date FROM dates JOIN roles ON snapshot_date <= day GROUP BY day, org_id),
in_force AS (
  SELECT l.day, l.snapshot_date, r.org_id, r.is_person, r.resigned,
    coalesce(r.role_group = 'STYR' AND r.role_type IS DISTINCT FROM 'VARA', false) AS board
  FROM latest l JOIN roles r USING (org_id, snapshot_date))
SELECT day AS snapshot_date, count(DISTINCT org_id) FILTER (WHERE snapshot_date = day) AS n_fetched,
  count(DISTINCT org_id) AS n_companies, count(*) AS n_roles, count(*) FILTER (WHERE is_person) / count(*) AS share_person,
  count(*) FILTER (WHERE resigned) / count(*) AS share_resigned,
  count(*) FILTER (WHERE board) / nullif(count(DISTINCT org_id) FILTER (WHERE board), 0) AS mean_board
FROM in_force GROUP BY day ORDER BY day
"""

SNAPSHOT_DATES_SQL = ROLES_SQL + "SELECT DISTINCT snapshot_date FROM roles ORDER BY snapshot_date DESC"

ROLE_KPIS_SQL = ROLES_SQL + f"""
SELECT count(*)::BIGINT AS n_roles, count(DISTINCT org_id)::BIGINT AS n_companies,
       avg(CASE WHEN is_person THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_person,
       avg(CASE WHEN resigned THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_resigned
FROM roles WHERE snapshot_date = {_NEWEST}
"""

ROLE_TYPE_COUNTS_SQL = ROLES_SQL + f"""
SELECT role_group, role_type, count(*)::BIGINT AS n FROM roles WHERE snapshot_date = {_NEWEST}
GROUP BY ALL ORDER BY n DESC, role_group, role_type
"""

ROLE_HOLDER_KINDS_SQL = ROLES_SQL + f"""
SELECT CASE WHEN is_person THEN 'Person' ELSE 'Juridisk enhet' END AS kind, count(*)::BIGINT AS n
FROM roles WHERE snapshot_date = {_NEWEST} GROUP BY kind ORDER BY kind
"""

BOARD_SIZES_SQL = ROLES_SQL + f"""
, board AS (
  SELECT org_id, count(*)::BIGINT AS members FROM roles
  WHERE snapshot_date = {_NEWEST} AND role_group = 'STYR' AND role_type IS DISTINCT FROM 'VARA' GROUP BY org_id)
SELECT members, count(*)::BIGINT AS n_companies FROM board GROUP BY members ORDER BY members
"""

ROLES_PER_COMPANY_SQL = _WITH_ALL + f"""
, day AS (SELECT r.org_id, s.stratum FROM roles r JOIN sample s USING (org_id) WHERE r.snapshot_date = {_NEWEST})
SELECT stratum, count(*) / count(DISTINCT org_id) AS mean_roles FROM day GROUP BY stratum ORDER BY stratum
"""

ROLE_HISTORY_SQL = ROLES_SQL + """
, occ AS (
  SELECT DISTINCT org_id, role_group, role_type, coalesce(holder_org_id, person_name) AS holder, snapshot_date
  FROM roles),
dates AS (
  SELECT org_id, snapshot_date, row_number() OVER (PARTITION BY org_id ORDER BY snapshot_date) AS idx
  FROM (SELECT DISTINCT org_id, snapshot_date FROM roles)),
islands AS (
  SELECT o.*, d.idx,
    d.idx - row_number() OVER (PARTITION BY o.org_id, o.role_group, o.role_type, o.holder ORDER BY d.idx) AS island
  FROM occ o JOIN dates d USING (org_id, snapshot_date)),
runs AS (
  SELECT org_id, role_group, role_type, holder, min(snapshot_date) AS valid_from, max(idx) AS last_idx
  FROM islands GROUP BY org_id, role_group, role_type, holder, island)
SELECT r.org_id, r.role_group, r.role_type, r.holder, r.valid_from, d.snapshot_date AS valid_to
FROM runs r LEFT JOIN dates d ON d.org_id = r.org_id AND d.idx = r.last_idx + 1
ORDER BY r.org_id, r.role_group, r.role_type, r.holder NULLS LAST, r.valid_from
"""

HOLDER_COMPANY_LINKS_SQL = _WITH_ALL + """
, links AS (
  SELECT org_id, holder_org_id, role_group, role_type, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
  FROM roles WHERE holder_org_id IS NOT NULL GROUP BY ALL)
SELECT l.*, e.org_id IS NOT NULL AS holder_in_register, e.name AS holder_register_name
FROM links l LEFT JOIN entities e ON e.org_id = l.holder_org_id
ORDER BY l.org_id, l.holder_org_id, l.role_group, l.role_type
"""

ROLE_TURNOVER_SQL = ROLE_HISTORY_SQL.replace(
    """SELECT r.org_id, r.role_group, r.role_type, r.holder, r.valid_from, d.snapshot_date AS valid_to
FROM runs r LEFT JOIN dates d ON d.org_id = r.org_id AND d.idx = r.last_idx + 1
ORDER BY r.org_id, r.role_group, r.role_type, r.holder NULLS LAST, r.valid_from
""",
    """, history AS (
  SELECT r.org_id, r.valid_from, d.snapshot_date AS valid_to
  FROM runs r LEFT JOIN dates d ON d.org_id = r.org_id AND d.idx = r.last_idx + 1),
firsts AS (SELECT org_id, min(snapshot_date) AS first_date FROM roles GROUP BY org_id),
began AS (SELECT h.valid_from AS snapshot_date, count(*) AS began FROM history h JOIN firsts f USING (org_id)
          WHERE h.valid_from > f.first_date GROUP BY 1),
ended AS (SELECT valid_to AS snapshot_date, count(*) AS ended FROM history WHERE valid_to IS NOT NULL GROUP BY 1)
SELECT snapshot_date, coalesce(b.began, 0)::BIGINT AS began, coalesce(e.ended, 0)::BIGINT AS ended
FROM began b FULL JOIN ended e USING (snapshot_date) ORDER BY snapshot_date
""",
)

COMPANY_GROUPS_SQL = ROLES_SQL.replace("WITH role_resp", "WITH RECURSIVE role_resp", 1) + """
, links AS (
  SELECT org_id AS a, holder_org_id AS b FROM roles r
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM roles l WHERE l.org_id = r.org_id)
    AND holder_org_id <> '' AND holder_org_id <> org_id AND resigned IS DISTINCT FROM true
    AND role_type NOT IN ('REVI', 'REGN')),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (SELECT a, a AS b FROM both_ways UNION SELECT r.a, w.b FROM reach r JOIN both_ways w ON w.a = r.b)
SELECT a AS org_id, min(b) AS group_id, count(*)::BIGINT AS n_companies FROM reach GROUP BY a ORDER BY org_id
"""
