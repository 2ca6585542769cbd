"""Tables in buckets of companies: a batch touches no other files.  The answers are made up for the tests."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reglens.plans import jobs
from reglens.sources.store import BUCKETS, LoadCheckFailed, TableStore, bucket_of

RESPONSES = ("attempt_id long, source string, org_id string, fetched_at timestamp, http_status int, "
             "transport_error string, body string")


def answers(spark, companies: range, day: int, assets: float):
    body = lambda year: json.dumps({"regnskapstype": "SELSKAP", "regnskapsperiode": {"tilDato": f"{year}-12-31"},
                                    "eiendeler": {"sumEiendeler": assets}})
    rows = [(1_000 * day + k, "regnskap", f"{910_000_000 + k}", datetime(2026, 1, 1) + timedelta(days=day), 200, None, body(2020 + day))
            for k in companies]
    return spark.createDataFrame(rows, RESPONSES)


def files_of(store: TableStore, name: str) -> dict[int, set[tuple]]:
    """The files behind each bucket of a table, with their times."""
    return {bucket: {(f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{path}/_bucket={bucket}/*.parquet")}
            for bucket, (_, path) in store.current(name).items() if path}


def contents(store: TableStore, name: str) -> list[str]:
    return sorted(map(repr, jobs.table(store, name).collect()))


def test_a_small_batch_leaves_other_buckets_alone(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    jobs.accounts_harvest(store, answers(spark, range(300), 1, 5.0))
    before = {name: files_of(store, name) for name in ("accounts", "outcomes", "ledger")}
    assert all(len(buckets) == BUCKETS for buckets in before.values())
    batch = answers(spark, range(3), 2, 7.0)
    touched = {r[0] for r in batch.select(bucket_of("org_id")).collect()}
    jobs.accounts_harvest(store, batch)
    for name, buckets in before.items():
        after = files_of(store, name)
        assert {b for b in buckets if after[b] != buckets[b]} == touched
    accounts = jobs.table(store, "accounts")
    assert accounts.count() == 303 and accounts.where("assets = 7").count() == 3
    assert store.last_metrics is not None and jobs.table(store, "ledger").count() == 300
    newest = store.runs().orderBy(F.desc("run_id")).first()
    assert (str(newest["max_date"]), newest["rows_written"]) == ("2022-12-31", 3)
    # A replay changes nothing, and another store object finds the same tables.
    old = {name: contents(store, name) for name in before}
    jobs.accounts_harvest(store, batch)
    again = TableStore(spark, store.root)
    assert {name: contents(again, name) for name in before} == old


def test_a_failed_check_changes_no_bucket(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    schema = spark.createDataFrame([], "org_id string, n int").schema
    first = spark.createDataFrame([(str(k), k) for k in range(100)], schema)
    # A table written as a whole goes into buckets with its first update.
    store.replace("t", first)
    store.update("t", schema, [0], lambda rows: rows.where("n < 90"))
    assert store.read("t", schema).count() == 90
    bucket = store.read("t", schema).where(bucket_of("org_id") == 4)
    inside = bucket.count()
    store.update("t", schema, [4], lambda rows: rows.where("false"))
    assert inside and store.read("t", schema).count() == 90 - inside
    state = store.current("t").copy()
    with pytest.raises(LoadCheckFailed):
        rows = store.read("t", schema, [5]).limit(0).withColumn("_bucket", F.lit(5))
        store.replace("t", rows, accept=lambda found: "no rows", buckets=[5])
    assert store.current("t") == state == TableStore(spark, store.root).current("t")
    store.replace("t", first)
    assert store.read("t", schema).count() == 100 == TableStore(spark, store.root).read("t", schema).count()
