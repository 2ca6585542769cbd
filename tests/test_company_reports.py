"""Reports that join several landed sources: growth, industries, listed companies, groups, lifecycle, filings.

Companies, amounts and prices in the hand-made rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date

import pytest

from reglens.operators import changes as ch
from reglens.plans import accounts_reports as ar
from reglens.plans import filing_reports as fr
from reglens.plans import from_landing as fl
from reglens.plans import price_reports as pr
from reglens.plans import roles_reports as ro
from tests.compare import assert_same

CASES = [
    (fl.accounts_growth, ar.ACCOUNTS_GROWTH_SQL), (fl.industry_benchmarks, ar.INDUSTRY_BENCHMARKS_SQL),
    (fl.company_groups, ro.COMPANY_GROUPS_SQL), (fl.filings_to_fetch, fr.FILINGS_TO_FETCH_SQL),
    (fl.entity_lifecycle, ch.ENTITY_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), sql, path, ordered=False)


def test_growth_compares_only_like_with_like(spark):
    rows = [("a", "SELSKAP", 2019, 100.0, 50.0, "NOK"), ("a", "SELSKAP", 2021, 1001.0, 25.0, "nok"),
            ("a", "SELSKAP", 2022, 10.0, None, "EUR"), ("a", "KONSERN", 2022, 5.0, 5.0, None),
            ("a", "KONSERN", 2023, -5.0, 50.0, None), ("a", "KONSERN", 2024, 5.0, 501.0, None),
            ("a", "SELSKAP", None, 9.0, 9.0, "NOK")]
    accounts = spark.createDataFrame(rows, "org_id string, accounts_type string, fiscal_year smallint, revenue double, "
                                           "assets double, currency string")
    got = {(r["accounts_type"], r["fiscal_year"]): (r["previous_year"], r["revenue_change"], r["assets_change"], r["jump"])
           for r in ar.accounts_growth(accounts).collect()}
    assert got == {
        ("SELSKAP", None): (None, None, None, False), ("SELSKAP", 2019): (None, None, None, False),
        ("SELSKAP", 2021): (2019, 9.01, -0.5, True), ("SELSKAP", 2022): (2021, None, None, False),
        ("KONSERN", 2022): (None, None, None, False), ("KONSERN", 2023): (2022, -2.0, 9.0, False),
        ("KONSERN", 2024): (2023, None, 9.02, True)}


def test_groups_follow_chains_of_current_roles(spark):
    day, before = date(2025, 2, 2), date(2025, 1, 1)
    rows = [("b", day, "DTSO", "c", False), ("d", day, "DELT", "c", None), ("e", day, "DELT", "d", False),
            ("f", day, "REVI", "b", False), ("g", day, "DELT", "b", True), ("h", before, "DELT", "b", False),
            ("h", day, "LEDE", None, False), ("i", day, "DELT", "i", False), ("j", day, "DELT", "", False),
            ("y", day, "KOMP", "x", False), ("y", day, "KOMP", "x", False)]
    roles = spark.createDataFrame(rows, "org_id string, snapshot_date date, role_type string, holder_org_id string, "
                                        "resigned boolean")
    assert sorted(map(tuple, ro.company_groups(roles).collect())) == [
        ("b", "b", 4), ("c", "b", 4), ("d", "b", 4), ("e", "b", 4), ("x", "x", 2), ("y", "x", 2)]


def test_listed_panel_takes_the_last_close_up_to_the_period_end(spark):
    links = spark.createDataFrame([("T1", "a", True), ("T2", "a", True), ("T3", "b", True), ("T4", "c", False)],
                                  "ticker string, org_id string, exact boolean")
    accounts = spark.createDataFrame(
        [("a", 2023, "SELSKAP", "EUR", date(2023, 12, 31), 10.0, -1.0), ("a", 2024, "SELSKAP", "NOK", None, 7.0, 1.0),
         ("b", 2023, "KONSERN", "NOK", date(2023, 12, 31), 9.0, 9.0)],
        "org_id string, fiscal_year smallint, accounts_type string, currency string, period_end date, revenue double, "
        "net_result double")
    rates = spark.createDataFrame([("EUR", date(2023, 12, 29), 11.0)], "currency string, date date, rate_nok double")
    price = lambda ticker, day, close: (ticker, day, None, None, None, close, None)
    prices = spark.createDataFrame(
        [price("T1", date(2023, 12, 28), 3.0), price("T1", date(2023, 12, 29), None), price("T1", date(2024, 1, 2), 8.0),
         price("T2", date(2024, 1, 2), 8.0)],
        "ticker string, trade_date date, open double, high double, low double, close double, volume long")
    got = sorted(map(tuple, pr.listed_company_panel(links, accounts, rates, prices).collect()), key=repr)
    assert got == sorted([
        ("T1", "a", 2023, date(2023, 12, 31), 110.0, -11.0, date(2023, 12, 28), 3.0),
        ("T1", "a", 2024, None, 7.0, 1.0, None, None),
        ("T2", "a", 2023, date(2023, 12, 31), 110.0, -11.0, None, None),
        ("T2", "a", 2024, None, 7.0, 1.0, None, None),
        ("T3", "b", None, None, None, None, None, None)], key=repr)


def test_filings_with_only_empty_files_are_still_to_fetch(spark):
    years = spark.createDataFrame([("a", 2020), ("a", 2021), ("a", 2022)], "org_id string, fiscal_year smallint")
    files = spark.createDataFrame([("a", 2020, 0), ("a", 2020, 5), ("a", 2021, 0), ("b", 2022, 9)],
                                  "org_id string, fiscal_year int, n_bytes long")
    assert list(map(tuple, fr.filings_to_fetch(years, files).collect())) == [("a", 2022, False), ("a", 2021, True)]
