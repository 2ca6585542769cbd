"""Companies as a whole: what all sources know about them, and what changed from one register dump to the next."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.operators.harvest import DEFAULT_ACCOUNTS_TYPE
from reglens.plans.roles_reports import BOARD_GROUP, DEPUTY_TYPE
from reglens.sources.store import TableStore

#: Register fields whose changes are recorded.
TRACKED = ["name", "legal_form", "industry_code", "municipality_no", "employees", "bankrupt", "in_liquidation",
           "in_forced_liquidation"]
REGISTER_CHANGES = "org_id string, change string, field string, old_value string, new_value string"
HISTORY = "register_changes_"


def company_overview(entities: DataFrame, sample: DataFrame, accounts_in_nok: DataFrame, roles: DataFrame,
                     filing_years: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per registered company; NULL where a source has nothing on it.

    ``entities`` have their ``county``, ``changes`` is the feed's state by company.
    Accounts are those of the newest year, board members those of the company's
    own latest snapshot (deputies left out).  Every source is reduced to one row
    a company before it is joined, so none can drop or repeat one.
    """
    statements = accounts_in_nok.where(F.col("accounts_type") == DEFAULT_ACCOUNTS_TYPE).groupBy("org_id").agg(F.max_by(
        F.struct("fiscal_year", "revenue_nok", "assets_nok", "net_result_nok"), F.struct("fiscal_year")).alias("a"))
    board = (F.col("role_group") == BOARD_GROUP) & ~F.col("role_type").eqNullSafe(DEPUTY_TYPE)
    boards = roles.groupBy("org_id", "snapshot_date").agg(F.count_if(board).alias("n")).groupBy("org_id").agg(
        F.max_by("n", "snapshot_date").alias("board_members"))
    filed = filing_years.groupBy("org_id").agg(F.count(F.lit(1)).alias("n_filing_years"))
    register = entities.select("org_id", "name", "legal_form", "industry_code", "employees", "bankrupt", "county")
    joined = register
    for source in (sample.select("org_id", "stratum"), statements, boards, filed, changes.select("org_id", "last_changed_at")):
        joined = joined.join(source, "org_id", "left")
    return joined.select(*register.columns, "stratum", "a.*", "board_members", "n_filing_years", "last_changed_at")


def register_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed from one register to the next: companies added and removed, and each field that differs.

    Values are given as text.  The two are joined once, on the tracked fields alone.
    """
    before, after = (d.select("org_id", F.struct(*TRACKED).alias(side)) for d, side in ((old, "old"), (new, "new")))
    nothing = F.lit(None).cast("string")
    fields = F.filter(F.array(*(F.struct(
        F.lit(f).alias("field"), F.col(f"old.{f}").cast("string").alias("old_value"),
        F.col(f"new.{f}").cast("string").alias("new_value")) for f in TRACKED)),
        lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    whole = F.array(F.struct(nothing.alias("field"), nothing.alias("old_value"), nothing.alias("new_value")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return before.join(after, "org_id", "full").select("org_id", change.alias("change"), "old", "new").select(
        "org_id", "change", F.inline(F.when(F.col("change") == "changed", fields).otherwise(whole)))


def record_register_changes(store: TableStore, old: DataFrame, new: DataFrame, day: date) -> int:
    """Store a day's changes and return their number; a second run for the day takes the place of the first.

    Each day is a table of its own, so earlier days are never rewritten.
    """
    return store.replace(f"{HISTORY}{day:%Y%m%d}", register_changes(old, new))


def register_history(store: TableStore) -> DataFrame:
    """All recorded changes with the ``day`` they were found on."""
    days = [name for name in store.names() if name.startswith(HISTORY)]
    parts = [store.read(name, REGISTER_CHANGES).withColumn("day", F.to_date(F.lit(name[len(HISTORY):]), "yyyyMMdd"))
             for name in days]
    return reduce(DataFrame.unionByName, parts, store.spark.createDataFrame([], f"{REGISTER_CHANGES}, day date"))
