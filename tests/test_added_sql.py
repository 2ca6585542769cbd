"""Further register, accounts and role views against their reference SQL on the landed test tables."""

from __future__ import annotations

import pytest
from reglens.plans import from_landing as fl
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["register_key_paths", "register_field_coverage"])
def test_key_paths_match_reference_sql(spark, request, folder, name):
    from reglens.plans import schema_reports as sr
    sql = sr.REGISTER_KEY_PATHS_SQL if name == "register_key_paths" else sr.REGISTER_FIELD_COVERAGE_SQL
    path = request.getfixturevalue(folder)
    query = getattr(fl, name)(spark, path)
    if name == "register_key_paths":
        query = query.orderBy("org_id", "path")
    assert_same(query, sql, path, ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wide_filing_matrix_matches_reference_sql(spark, request, folder):
    from reglens.plans import filing_reports as fr
    path = request.getfixturevalue(folder)
    assert_same(fl.filing_matrix_wide(spark, path), fr.FILING_MATRIX_WIDE_SQL, path, ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("lost", ["", "WHERE page_id % 10 <> 7"], ids=["whole", "pages lost"])
def test_fetch_completeness_matches_reference_sql(spark, request, folder, lost, monkeypatch):
    from reglens.operators import changes as ch
    from reglens.sources.landed import read_landed
    monkeypatch.setattr(ch, "PAGES_ORDERED", 50)
    path = request.getfixturevalue(folder)
    pages = read_landed(spark, path, "change_pages")
    pages = pages.where(lost[len("WHERE "):]) if lost else pages
    sql = ch.FETCH_COMPLETENESS_SQL.replace("FROM change_pages WHERE", f"FROM (FROM change_pages {lost}) WHERE")
    assert_same(ch.fetch_completeness(pages), sql, path, ordered=False)


def test_fetch_completeness_names_the_page_to_resume_from(spark):
    import json

    from reglens.operators.changes import fetch_completeness

    # Page envelopes made up for the test.
    def page(number, pages, events, *ids):
        return json.dumps({"_embedded": {"oppdaterteEnheter": [{"oppdateringsid": i} for i in ids]},
                           "page": {"number": number, "totalPages": pages, "totalElements": events}})

    bodies = [page(3, 4, 8, 1), page(0, 3, 5, 1, 2), page(1, 3, 5, 3, 4), page(0, 3, 5, 1, 2), page(2, 3, 5, 5), "{}", None,
              page(0, 4, 6, 6, 7), page(3, 4, 6, 9), page(1, 4, 6, 8), page(0, 0, 0)]
    landed = spark.createDataFrame([(k * 40_000, b) for k, b in enumerate(bodies)], "page_id long, body string")
    assert sorted(tuple(r) for r in fetch_completeness(landed).collect()) == [
        (40_000, 3, 3, 5, 5, None, True), (280_000, 4, 3, 6, 4, 2, False), (400_000, 0, 0, 0, 0, None, True)]
    assert fetch_completeness(landed.limit(0)).count() == 0


def test_company_overview_keeps_every_company_once(spark):
    import datetime as dt

    from reglens.plans.company_reports import company_overview
    day = dt.date(2024, 5, 1)
    entities = spark.createDataFrame([(k, "x", "AS", None, 3, False, "Oslo") for k in "abc"],
                                     "org_id string, name string, legal_form string, industry_code string, employees int, "
                                     "bankrupt boolean, county string")
    sample = spark.createDataFrame([("a", "AS large")], "org_id string, stratum string")
    accounts = spark.createDataFrame(
        [("a", 2022, "SELSKAP", 5.0), ("a", 2023, "SELSKAP", None), ("a", 2024, "KONSERN", 7.0), ("b", 2021, "KONSERN", 1.0)],
        "org_id string, fiscal_year smallint, accounts_type string, revenue_nok double").selectExpr(
        "*", "revenue_nok AS assets_nok", "revenue_nok AS net_result_nok")
    roles = spark.createDataFrame(
        [("a", day, "STYR", "LEDE"), ("a", day, "STYR", "VARA"), ("a", day, "STYR", "MEDL"), ("z", day, "STYR", "LEDE"),
         ("b", day, "STYR", "LEDE"), ("b", day + dt.timedelta(1), "DAGL", "DAGL")],
        "org_id string, snapshot_date date, role_group string, role_type string")
    years = spark.createDataFrame([("b", 2020), ("b", 2021)], "org_id string, fiscal_year smallint")
    changes = spark.createDataFrame([("c", day)], "org_id string, last_changed_at date")
    got = company_overview(entities, sample, accounts, roles, years, changes).orderBy("org_id")
    assert [tuple(r)[7:] for r in got.collect()] == [
        ("AS large", 2023, None, None, None, 2, None, None), (None, None, None, None, None, 0, 2, None),
        (None, None, None, None, None, None, None, day)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_company_overview_has_the_companies_of_the_register(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = fl.company_overview(spark, path).select("org_id").collect()
    assert sorted(got) == sorted(fl.entities(spark, path).select("org_id").collect())


def test_register_changes_keep_earlier_days(spark):
    import datetime as dt

    from reglens.plans.company_reports import record_register_changes, register_changes, register_history
    from reglens.session import new_run_dir
    from reglens.sources.store import TableStore

    def register(*rows):
        return spark.createDataFrame([(*r, False, False) for r in rows], (
            "org_id string, name string, legal_form string, industry_code string, municipality_no string, employees int, "
            "bankrupt boolean, in_liquidation boolean, in_forced_liquidation boolean"))

    old = register(("1", "A", "AS", None, "0301", None, False), ("2", "B", "AS", "1", "0301", 5, None), ("3", "C", "AS", "1", "0301", 5, True))
    new = register(("1", "a", "AS", None, "0301", 7, False), ("3", "C", "AS", "1", "0301", 5, True), ("4", "D", "AS", "1", "0301", 5, True))
    want = [("1", "changed", "employees", None, "7"), ("1", "changed", "name", "A", "a"), ("2", "removed", None, None, None),
            ("4", "added", None, None, None)]

    def found(changes):
        return sorted((tuple(r) for r in changes.collect()), key=str)

    assert found(register_changes(old, new)) == sorted(want, key=str) and not found(register_changes(old, old))
    store = TableStore(spark, new_run_dir(spark, "history"))
    assert register_history(store).count() == 0
    first, second = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    for _ in range(2):
        record_register_changes(store, old, new, first)
        record_register_changes(store, new, old, second)
        history = register_history(TableStore(spark, store.root))
        assert found(history.where(history.day == first).drop("day")) == sorted(want, key=str)
        assert history.count() == 8
