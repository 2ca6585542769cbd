"""Answers and documents that are valid but written oddly.  All of them are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from reglens import schemas
from reglens.functions.lenient import lenient_int, strict_date
from reglens.operators import harvest as hv
from reglens.operators.maintenance import empty_table
from reglens.operators.responses import classify_responses
from reglens.plans import probes

RESPONSES = ("attempt_id long, source string, org_id string, fetched_at timestamp, http_status int, "
             "transport_error string, body string")


def answers(spark, source: str, bodies: list[str]):
    """One answer for each body, each of a company of its own."""
    return spark.createDataFrame([(k, source, f"90000000{k}", datetime(2026, 1, 2), 200, None, body)
                                  for k, body in enumerate(bodies)], RESPONSES)


def strata(spark, n: int):
    return spark.createDataFrame([("AS", f"90000000{k}") for k in range(n)], "stratum string, org_id string")


ROLE = {"rollegrupper": [{"type": {"kode": "STYR"}, "roller": [{"type": {"kode": "LEDE"}, "person": {"fodselsdato": "1970-01-01"}}]}]}


@pytest.mark.parametrize("space", ["", " ", "\n", "\r\n\t"])
def test_white_space_before_a_body_changes_no_probe(spark, space):
    roles = answers(spark, "roller", [space + json.dumps(ROLE), " {}", "[]"])
    found = {r["org_id"]: r["found"] for r in probes.roles_probe(strata(spark, 3), roles).collect()}
    assert found == {"900000000": True, "900000001": False, "900000002": False}
    years = answers(spark, "aarsregnskap_aar", [space + '["2019", "2021"]', "{}"])
    rows = {r["org_id"]: (r["n_years"], r["first_year"], r["last_year"])
            for r in probes.filings_probe(strata(spark, 2), years).collect()}
    assert rows == {"900000000": (2, "2019", "2021"), "900000001": (0, None, None)}


def test_a_year_written_in_several_ways_is_stored_once(spark):
    lists = answers(spark, "aarsregnskap_aar", ['["2020", "02020", "2020\\n", "2021"]', '["2020\\n"]'])
    rows = hv.apply_filing_years(empty_table(spark, schemas.FILING_YEARS), lists).collect()
    assert sorted((r["org_id"], r["fiscal_year"]) for r in rows) == [("900000000", 2020), ("900000000", 2021)]
    assert [r["status"] for r in classify_responses(lists).orderBy("attempt_id").collect()] == ["ok", "empty"]


def test_only_numbers_and_numeric_texts_are_numbers(spark):
    texts = {"12": 12, " 7.5 ": 8, "-3": -3, "1e2": 100, ".5": 1, "12d": None, "12f": None, "0x1F": None, "NaN": None,
             "Infinity": None, "": None, "1 2": None, "mange": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_int("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


def test_a_date_ends_after_its_day(spark):
    rows = spark.createDataFrame([("2020-02-03",), ("2020-02-03\n",), ("2020-02-31",)], "t string")
    assert [r[0] is not None for r in rows.select(strict_date("t")).collect()] == [True, False, False]


def test_a_website_is_a_text(spark):
    values = ['"www.a.no"', '""', "null", "{}", "0", "[]", "true", '"0"']
    rows = spark.createDataFrame([(k, f'{{"hjemmeside": {v}, "navn": "A"}}') for k, v in enumerate(values)] + [(8, "{}")],
                                 "k int, raw string").select("k", probes.named_site().alias("site")).collect()
    assert [r["k"] for r in rows if r["site"]] == [0, 7]
