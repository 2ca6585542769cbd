"""Readers for the landed tables: one Parquet table per name in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables that the landing jobs deliver.
LANDED_TABLES = (
    "register_raw", "responses", "change_pages", "fx_files", "share_prices",
    "issuers", "filing_files", "county_codes",
)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder``.

    Parquet keeps the scan columnar, so later projections and filters are
    pushed into the reader.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
