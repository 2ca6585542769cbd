"""Share-price series: long-form cleaning and per-ticker quality figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglens.operators.harvest import DEFAULT_ACCOUNTS_TYPE
from reglens.plans.accounts_reports import with_nok_rate

PRICE_FIELDS = ("open", "high", "low", "close", "volume")


def distinct_prices(prices: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date); rows equal in that key are exact copies."""
    return prices.dropDuplicates(["ticker", "trade_date"])


def prices_clean(prices: DataFrame) -> DataFrame:
    """Daily prices, one row per ticker and day, rows without a close dropped; weekend rows kept."""
    return (
        distinct_prices(prices).where(F.col("close").isNotNull())
        .select("ticker", "trade_date", *PRICE_FIELDS)
    )


def prices_to_long(wide: DataFrame) -> DataFrame:
    """Reshape a price grid, one row a day and a column ``<ticker>_<field>`` each, to one row per ticker and day.

    Tickers are taken from the column names as they are; columns are told apart
    by place, so tickers may differ in case only or hold dots and spaces.  Cells
    without a close give no row, as in :func:`prices_clean`.
    """
    placed = wide.toDF(*(f"c{i}" for i in range(len(wide.columns))))
    day, grid = None, {}
    for i, name in enumerate(wide.columns):
        ticker, _, field = name.rpartition("_")
        if name == "trade_date":
            day = F.col(f"c{i}")
        elif field in PRICE_FIELDS:
            grid.setdefault(ticker, {})[field] = F.col(f"c{i}")
    rows = [F.struct(F.lit(ticker).alias("ticker"), *(cells[f].alias(f) for f in PRICE_FIELDS))
            for ticker, cells in grid.items()]
    long = placed.select(day.alias("trade_date"), F.inline(F.array(*rows)))
    return long.where(F.col("close").isNotNull()).select("ticker", "trade_date", *PRICE_FIELDS)


def listed_company_panel(links: DataFrame, accounts: DataFrame, fx_rates: DataFrame, prices: DataFrame) -> DataFrame:
    """Annual accounts in NOK of each listed company beside its last close on or before the period end.

    Only exact name links count.  A company without stored accounts keeps one
    row.  Period ends are placed among the trading days of their ticker and
    take the last close seen, which sorts each series once instead of
    comparing every statement with every day.
    """
    listed = links.where("exact").select("ticker", "org_id")
    company = with_nok_rate(accounts.where(F.col("accounts_type") == DEFAULT_ACCOUNTS_TYPE), fx_rates).select(
        "org_id", "fiscal_year", "period_end", (F.col("revenue") * F.col("rate_nok")).alias("revenue_nok"),
        (F.col("net_result") * F.col("rate_nok")).alias("net_result_nok"))
    statements = listed.join(company, "org_id", "left").withColumn("_day", F.col("period_end"))
    closes = prices_clean(prices).join(listed.select("ticker"), "ticker", "left_semi").select(
        "ticker", F.col("trade_date").alias("_day"), F.struct("trade_date", "close").alias("_price"))
    so_far = Window.partitionBy("ticker").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        statements.unionByName(closes, allowMissingColumns=True)
        .withColumn("_last", F.max("_price").over(so_far)).where(F.col("org_id").isNotNull())
        .select("ticker", "org_id", "fiscal_year", "period_end", "revenue_nok", "net_result_nok",
                F.col("_last.trade_date").alias("price_date"), F.col("_last.close").alias("close"))
    )


def weekdays_between(first: F.Column, last: F.Column) -> F.Column:
    """Monday-to-Friday days from ``first`` to ``last`` inclusive, in closed form."""
    total = F.datediff(last, first) + 1
    full_weeks = F.floor(total / 7).cast("int")
    rest = (total - full_weeks * 7).cast("int")
    start = F.weekday(first)
    tail = F.size(F.filter(F.sequence(F.lit(0), F.greatest(rest - 1, F.lit(0))),
                           lambda i: (i < rest) & (((start + i) % 7) < 5)))
    return full_weeks * 5 + tail


def series_quality(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per requested ticker: days, span, missing weekdays and close / volume fill shares.

    Rows with all five values NULL are dropped first; holidays are not
    excused.  A ticker with no rows has 0 days and NULL elsewhere.
    """
    any_value = F.lit(False)
    for field in PRICE_FIELDS:
        any_value = any_value | F.col(field).isNotNull()
    rows = distinct_prices(prices).where(any_value)
    per = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
        F.count("close").alias("_close"),
        F.count("volume").alias("_volume"),
    )
    wanted = tickers.select("ticker").distinct()
    joined = wanted.join(per, "ticker", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return joined.select(
        "ticker",
        n.cast("int").alias("n_days"),
        "first_day",
        "last_day",
        (weekdays_between(F.col("first_day"), F.col("last_day")) - F.col("_n")).cast("int").alias("missing_weekdays"),
        (F.col("_close") / F.col("_n")).alias("share_close"),
        (F.col("_volume") / F.col("_n")).alias("share_volume"),
    ).orderBy("ticker")


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the price queries return.

PRICES_CLEAN_SQL = """
SELECT DISTINCT ticker, trade_date, open, high, low, close, volume FROM share_prices
WHERE close IS NOT NULL ORDER BY ticker, trade_date
"""

SERIES_QUALITY_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM share_prices
  WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)),
per AS (
  SELECT ticker, count(*) AS n, min(trade_date) AS first_day, max(trade_date) AS last_day,
         count(close) AS n_close, count(volume) AS n_volume
  FROM rows GROUP BY ticker),
wanted AS (SELECT DISTINCT ticker FROM issuers)
SELECT w.ticker, coalesce(p.n, 0)::INTEGER AS n_days, p.first_day, p.last_day,
  ((SELECT count(*) FROM generate_series(p.first_day, p.last_day, INTERVAL 1 DAY) g(d) WHERE isodow(d) < 6)
    - p.n)::INTEGER AS missing_weekdays,
  p.n_close / p.n AS share_close, p.n_volume / p.n AS share_volume
FROM wanted w LEFT JOIN per p USING (ticker) ORDER BY w.ticker
"""
