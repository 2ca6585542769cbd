"""File sources and sinks: CSV folders, binary filing files, exports and reshapes.

Names and file contents below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from reglens.functions.display import number_text, oslo_time_text, percent_text
from reglens.plans.price_reports import PRICE_FIELDS, prices_clean, prices_to_long
from reglens.sources.export import export_table, read_export
from reglens.sources.filings import catalog_filings, list_filing_files, read_filing_contents
from reglens.sources.fx_csv import apply_fx, read_fx_csv
from reglens.sources.landed import read_landed
from reglens.operators.maintenance import empty_table
from reglens import schemas


def test_fx_csv_folder(spark):
    folder = tempfile.mkdtemp(prefix="fx-", dir="/tmp")
    with open(f"{folder}/rates_1.csv", "w", encoding="utf-8") as out:
        out.write("BASE_CUR;QUOTE_CUR;UNIT_MULT;TIME_PERIOD;OBS_VALUE\r\nEUR;NOK;0;2024-03-01;11.5\r\n")
    with open(f"{folder}/rates_2.csv", "w", encoding="utf-8") as out:
        out.write("base_cur,time_period,obs_value\nSEK,2024-03-01,1.01\n")
    rates = apply_fx(empty_table(spark, schemas.FX_RATES), read_fx_csv(spark, folder))
    got = {(r["currency"], r["date"]): r["rate_nok"] for r in rates.collect()}
    assert got == {("EUR", date(2024, 3, 1)): 11.5, ("SEK", date(2024, 3, 1)): 1.01}


def test_filing_files_from_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="pdf-", dir="/tmp")
    for name, size in [("aarsregnskap_900000001_2023.pdf", 3), ("AARSREGNSKAP_900000002_2022.PDF", 0),
                       ("aarsregnskap_900000003.pdf", 5), ("notes_900000004_2021.txt", 2)]:
        with open(f"{folder}/{name}", "wb") as out:
            out.write(b"x" * size)
    got = sorted((r["org_id"], r["fiscal_year"], r["n_bytes"])
                 for r in catalog_filings(list_filing_files(spark, folder)).collect())
    assert got == [("900000001", 2023, 3), ("900000002", 2022, 0)]
    os.makedirs(f"{folder}/2024/deep")
    os.makedirs(f"{folder}/empty")
    with open(f"{folder}/2024/deep/aarsregnskap_900000005_2024.pdf", "wb") as out:
        out.write(b"xy")
    nested = {r["path"].removeprefix(folder): r["length"] for r in list_filing_files(spark, folder).collect()}
    assert len(nested) == 5 and nested["/2024/deep/aarsregnskap_900000005_2024.pdf"] == 2
    os.remove(f"{folder}/2024/deep/aarsregnskap_900000005_2024.pdf")
    assert read_filing_contents(spark, folder).count() == 3


def test_export_round_trip_keeps_everything(spark):
    rows = [("900000001", "  Leading spaces AS", 5, date(2020, 1, 1), True, '{"navn": "x, \\"y\\""}'),
            ("900000002", "Blåbær AS", None, None, False, None),
            ("900000003", None, 0, date(1999, 12, 31), None, "{}")]
    df = spark.createDataFrame(rows, "org_id string, name string, employees int, founded_on date, "
                                     "has_website boolean, raw string")
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp") + "/out"
    export_table(df, folder)
    back = read_export(spark, folder, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    csv = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "escape", '"').csv(f"{folder}/csv")
    assert "  Leading spaces AS" in [r["name"] for r in csv.collect()]
    text = "".join(r["value"] for r in spark.read.text(f"{folder}/json").collect())
    assert "Blåbær AS" in text


def test_price_grid_round_trip(spark, sf001):
    prices = prices_clean(read_landed(spark, sf001, "share_prices"))
    tickers = sorted((r["ticker"] for r in prices.select("ticker").distinct().collect()), reverse=True)
    wide = prices.groupBy("trade_date").pivot("ticker", tickers).agg(
        *[F.first(f).alias(f) for f in PRICE_FIELDS])
    assert sorted(prices_to_long(wide).collect()) == sorted(prices.collect())


def test_price_grid_keeps_tickers_as_they_are(spark):
    """Tickers and prices are made up; two differ in case only."""
    names = ["trade_date"] + [f"{t}_{f}" for t in ("A.b", "a.B", "x y_z") for f in PRICE_FIELDS]
    cells = [date(2025, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, None, None, None, 7.0, None, 3.0, 3.0, 3.0, None, 5]
    types = ["date"] + ["double", "double", "double", "double", "long"] * 3
    row = spark.createDataFrame([tuple(cells)], ", ".join(f"c{i} {t}" for i, t in enumerate(types)))
    got = {r["ticker"]: (r["open"], r["close"], r["volume"]) for r in prices_to_long(row.toDF(*names)).collect()}
    assert got == {"A.b": (1.0, 1.5, 10), "a.B": (None, 7.0, None)}


def test_display_formats(spark):
    df = spark.createDataFrame([(12345, 0.1044, datetime(2026, 8, 21, 12, 0)), (None, float("nan"), None)],
                               "n long, f double, t timestamp")
    got = df.select(number_text(F.col("n")).alias("n"), percent_text(F.col("f")).alias("p"),
                    oslo_time_text(F.col("t")).alias("t")).collect()
    assert (got[0]["n"], got[0]["p"], got[0]["t"]) == ("12 345", "10,4%", "21.08.2026 14:00")
    assert (got[1]["n"], got[1]["p"], got[1]["t"]) == ("–", "–", None)
