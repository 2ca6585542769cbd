"""Exchange-rate reports over the stored daily rate history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.sources.fx_csv import FX_RATES_SQL


def latest_fx(fx_rates: DataFrame) -> DataFrame:
    """Latest stored rate per currency with its date."""
    return (
        fx_rates.groupBy("currency")
        .agg(F.max_by("rate_nok", "date").alias("rate_nok"), F.max("date").alias("date"))
        .orderBy("currency")
    )


def fx_extent(fx_rates: DataFrame) -> DataFrame:
    """One row: the currencies covered, first and last year, and the last fetch time.

    The currency list is a set over a small code domain, so collecting it
    into one value is bounded.
    """
    return fx_rates.agg(
        F.sort_array(F.collect_set("currency")).alias("currencies"),
        F.year(F.min("date")).alias("first_year"),
        F.year(F.max("date")).alias("last_year"),
        F.max("fetched_at").alias("last_fetched"),
    )


def fx_series(fx_rates: DataFrame, currencies: Sequence[str], from_year: int, to_year: int) -> DataFrame:
    """Daily rates of the chosen currencies within an inclusive year range.

    The year range is written as a date range so it reaches the Parquet
    reader as a pushed filter.
    """
    return (
        fx_rates.where(
            F.col("currency").isin(*currencies)
            & (F.col("date") >= F.lit(date(from_year, 1, 1)))
            & (F.col("date") <= F.lit(date(to_year, 12, 31)))
        )
        .select("currency", "date", "rate_nok")
        .orderBy("date", "currency")
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the exchange-rate reports return.

LATEST_FX_SQL = FX_RATES_SQL + """
SELECT currency, arg_max(rate_nok, date) AS rate_nok, max(date) AS date FROM fx_rates GROUP BY currency ORDER BY currency
"""

FX_EXTENT_SQL = FX_RATES_SQL + """
SELECT coalesce(list_sort(list(DISTINCT currency)), []) AS currencies, year(min(date))::INTEGER AS first_year,
       year(max(date))::INTEGER AS last_year, max(fetched_at) AS last_fetched
FROM fx_rates
"""

FX_SERIES_SQL = FX_RATES_SQL + """
SELECT currency, date, rate_nok FROM fx_rates
WHERE currency IN ('USD', 'EUR') AND year(date) BETWEEN 2020 AND 2024 ORDER BY date, currency
"""
