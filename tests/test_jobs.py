"""Load jobs: all-or-nothing writes, idempotent reruns and run records.

Company ids and names below are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from reglens.plans import jobs
from reglens.sources.landed import read_landed
from reglens.sources.store import LoadCheckFailed, TableStore


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def dump(spark, docs):
    return spark.createDataFrame([(json.dumps(d),) for d in docs], "raw string")


def entity(org, name="Test AS", form="AS", **extra):
    return {"organisasjonsnummer": org, "navn": name, "organisasjonsform": {"kode": form}, **extra}


def test_seeding_twice_keeps_six_sources_and_the_counties(spark, sf001):
    store = fresh_store(spark)
    counties = read_landed(spark, sf001, "county_codes")
    jobs.seed_dimensions(store, counties)
    jobs.seed_dimensions(store, counties)
    assert jobs.table(store, "sources").count() == 6
    assert jobs.table(store, "counties").count() == 17


def test_views_run_on_empty_tables(spark):
    store = fresh_store(spark)
    stats = jobs.table_stats(store)
    assert sorted((r["source"], r["rows"]) for r in stats.collect()) == sorted(
        (s, 0) for s in ("enheter", "utvalg", "regnskap", "roller", "aarsregnskap_aar", "valutakurs"))
    overview = jobs.source_overview(spark.createDataFrame(list(jobs.SOURCES), "source string, name string, "
                                                          "description string, license string, url string"),
                                    stats, store.runs())
    assert overview.count() == 6


@pytest.mark.parametrize("bad", [
    [entity("900000001"), entity("900000001", name="Other AS")],   # one id, two documents
    [entity("900000002", name=None)],                              # missing name
])
def test_failed_register_load_keeps_old_table_and_records_failure(spark, bad):
    store = fresh_store(spark)
    jobs.register_load(store, dump(spark, [entity("900000009")]))
    with pytest.raises(LoadCheckFailed):
        jobs.register_load(store, dump(spark, bad))
    assert [r["org_id"] for r in jobs.table(store, "entities").collect()] == ["900000009"]
    runs = store.runs().orderBy("run_id").collect()
    assert [r["status"] for r in runs] == ["ok", "failed"]
    assert "error" in json.loads(runs[-1]["details"])


def test_identical_documents_count_once(spark):
    store = fresh_store(spark)
    doc = entity("900000003", registreringsdatoEnhetsregisteret="2020-05-01")
    assert jobs.register_load(store, dump(spark, [doc, doc])) == 1
    run = store.runs().first()
    assert (run["rows_written"], str(run["min_date"])) == (1, "2020-05-01")


def dump_files(layout, docs):
    folder = tempfile.mkdtemp(prefix="dump-", dir="/tmp")
    texts = [json.dumps(d, ensure_ascii=False) for d in docs]
    text = "[\n" + ",".join(texts) + "]" if layout == "array" else "\n\n".join(texts)
    with gzip.open(f"{folder}/one.json.gz", "wt", encoding="utf-8") as out:
        out.write(text)
    with open(f"{folder}/again.json", "w", encoding="utf-8") as out:
        out.write(text)
    return folder, text


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_register_loads_from_dump_files_and_a_damaged_one_fails_it(spark, layout):
    store = fresh_store(spark)
    docs = [entity("900000001", name="  Ytre [rom], \"A\" \n"), entity("900000002", name="Bla\u030aba\u0308r")]
    folder, text = dump_files(layout, docs)
    assert jobs.register_dump_load(store, folder) == 2
    with open(f"{folder}/damaged.json", "w", encoding="utf-8") as out:
        out.write(text[:-1])
    with pytest.raises(Exception):
        jobs.register_dump_load(store, folder)
    assert {r["name"] for r in jobs.table(store, "entities").collect()} == {d["navn"] for d in docs}
    assert [r["status"] for r in store.runs().orderBy("run_id").collect()] == ["ok", "failed"]


def test_empty_register_stops_the_sample(spark):
    store = fresh_store(spark)
    with pytest.raises(RuntimeError):
        jobs.sample_build(store)
    assert store.runs().first()["status"] == "failed"


def test_run_views_go_by_start_time(spark):
    from datetime import datetime
    run = lambda number, source, day, status: (number, source, datetime(2025, 3, day), None, status, 0, 0, None, None, "{}")
    runs = spark.createDataFrame([run(1, "fx", 9, "ok"), run(2, "fx", 4, "failed"), run(3, "roller", 5, "aborted"),
                                  run(4, "roller", 7, "running")], jobs.schemas.RUNS)
    assert {r["source"]: r["status"] for r in jobs.latest_runs(runs).collect()} == {"fx": "ok", "roller": "running"}
    assert [r["run_id"] for r in jobs.recent_runs(runs).collect()] == [1, 4, 3, 2]


def test_reopened_store_keeps_its_history_on_another_default_file_system(spark):
    """A path without a scheme is on Spark's default file system, here a mount of a temporary folder."""
    from reglens.sources.store import TableStore
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    folder = tempfile.mkdtemp(prefix="mount-", dir="/tmp")
    conf.set("fs.viewfs.mounttable.history.link./data", f"file://{folder}")
    conf.set("fs.defaultFS", "viewfs://history/")
    try:
        first = TableStore(spark, "/data/store")
        with first.run("made-up"):
            first.replace("t", spark.createDataFrame([(1,)], "k int"))
        again = TableStore(spark, "/data/store")
        old = again.read("t", "k int")
        again.replace("t", old.unionByName(spark.createDataFrame([(2,)], "k int")))
        last = TableStore(spark, "/data/store")
        assert sorted(r["k"] for r in last.read("t", "k int").collect()) == [1, 2]
        assert [r["status"] for r in last.runs().collect()] == ["ok"]
    finally:
        conf.set("fs.defaultFS", before)


def test_change_apply_finishes_a_step_that_was_stopped(spark, monkeypatch):
    from reglens.plans.landing_jobs import apply_register_changes
    store = fresh_store(spark)
    dump = spark.createDataFrame([(f'{{"organisasjonsnummer": "{n}", "navn": "x", "organisasjonsform": {{"kode": "AS"}}}}', "f") for n in (900000001, 900000002)],
                                 "raw string, source_file string")
    jobs.register_load(store, dump)
    events = spark.createDataFrame([(5, "900000001", "Sletting")], "update_id long, org_id string, change_type string")
    replace = store.replace

    def stopped(name, *rest, **more):
        if name == "change_cursor":
            raise InterruptedError("stopped before the cursor was stored")
        return replace(name, *rest, **more)

    monkeypatch.setattr(store, "replace", stopped)
    with pytest.raises(InterruptedError):
        apply_register_changes(store, events)
    monkeypatch.setattr(store, "replace", replace)
    assert [tuple(r) for r in apply_register_changes(store, events).collect()] == [("900000001", "delete", 5)]
    assert apply_register_changes(store, events).count() == 0


def test_full_load_twice_changes_no_table(spark, sf001):
    store = fresh_store(spark)
    landed = {n: read_landed(spark, sf001, n) for n in ("register_raw", "responses", "fx_files", "county_codes")}
    first = sorted(map(tuple, jobs.full_load(store, landed).collect()))
    snapshot = {n: sorted(map(repr, jobs.table(store, n).drop("fetched_at" if n == "entities" else "_").collect()))
                for n in ("entities", "sample", "accounts", "roles", "roles_raw", "filing_years", "fx_rates", "ledger")}
    second = sorted(map(tuple, jobs.full_load(store, landed).collect()))
    assert first == second
    for name, rows in snapshot.items():
        now = sorted(map(repr, jobs.table(store, name).drop("fetched_at" if name == "entities" else "_").collect()))
        assert now == rows, name
    runs = store.runs()
    assert runs.where(F.col("status") == "ok").count() == 12
    assert runs.where(F.col("status") != "ok").count() == 0


def test_due_only_harvest_skips_fresh_companies_and_needs_a_sample(spark, sf001):
    from datetime import timedelta

    from reglens import DEFAULT_NOW

    store = fresh_store(spark)
    responses = read_landed(spark, sf001, "responses")
    with pytest.raises(RuntimeError):
        jobs.accounts_harvest(store, responses, jobs.DuePolicy())
    jobs.register_load(store, read_landed(spark, sf001, "register_raw"))
    jobs.sample_build(store)
    first = jobs.accounts_harvest(store, responses, jobs.DuePolicy())
    sampled = {r["org_id"] for r in jobs.table(store, "sample").collect()}
    assert {r["org_id"] for r in jobs.table(store, "accounts").collect()} <= sampled
    assert first > 0
    later = jobs.DuePolicy(now=DEFAULT_NOW + timedelta(days=1))
    before = store.runs().count()
    jobs.accounts_harvest(store, responses.where("fetched_at > '2027-01-01'"), later)
    assert store.runs().count() == before


def test_change_apply_advances_the_cursor_and_drops_deleted_companies(spark, sf001):
    from reglens.operators.changes import read_changes
    from reglens.plans.landing_jobs import apply_register_changes

    store = fresh_store(spark)
    jobs.register_load(store, read_landed(spark, sf001, "register_raw"))
    events = read_changes(read_landed(spark, sf001, "change_pages"))
    first = apply_register_changes(store, events).collect()
    deleted = {r["org_id"] for r in first if r["action"] == "delete"}
    assert first and deleted
    remaining = {r["org_id"] for r in jobs.table(store, "entities").collect()}
    assert not deleted & remaining
    assert apply_register_changes(store, events).count() == 0
