"""Exchange-rate CSV files: parse landed file contents into daily NOK rates.

Each landed file is one row whose ``content`` is the whole CSV text.  Lines
are split and numbered with ``posexplode``; the header decides the separator
(``,`` unless that gives one column, then ``;``) and the positions of the
columns, matched ignoring case.  Everything runs as column expressions on the
executors; files parse in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglens.operators.maintenance import upsert

#: Currencies loaded by default.
DEFAULT_CURRENCIES = ("USD", "EUR", "GBP", "SEK", "DKK", "CAD")
DEFAULT_START_YEAR = 2014

FX_KEY = ["currency", "date"]


def _split_csv(line: F.Column, sep: F.Column) -> F.Column:
    """The fields of one CSV line: a quoted field may hold the separator, and doubled quotes stand for one."""
    field = F.concat(F.lit('("(?:[^"]|"")*"|[^'), sep, F.lit("]*)"), sep)
    fields = F.regexp_extract_all(F.concat(line, sep), field, F.lit(1))
    inner = lambda f: F.regexp_extract(f, r'(?s)^"(.*)"$', 1)
    return F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(inner(f), F.lit('""'), F.lit('"'))).otherwise(f))


def csv_lines(files: DataFrame) -> DataFrame:
    """(file_id, fetched_at, line_no, fields, names) for every non-empty data line.

    The header is read from each file's own row before the lines are
    exploded, so no join is needed to attach it to the lines.
    """
    header = F.regexp_replace(F.substring_index(F.col("content"), "\n", 1), "\r$", "")
    sep = F.when(F.size(_split_csv(header, F.lit(","))) > 1, F.lit(",")).otherwise(F.lit(";"))
    per_file = files.select(
        "file_id", "fetched_at", "content", header.alias("_header"), sep.alias("sep")
    ).select(
        "file_id", "fetched_at", "content", "sep",
        F.transform(_split_csv(F.col("_header"), F.col("sep")), lambda h: F.upper(F.trim(h))).alias("names"),
    )
    lines = per_file.select(
        "file_id", "fetched_at", "sep", "names",
        F.posexplode(F.split(F.col("content"), "\n")).alias("line_no", "line"),
    ).select("file_id", "fetched_at", "sep", "names", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    data = lines.where((F.col("line_no") > 0) & (F.length("line") > 0))
    return data.select("file_id", "fetched_at", "line_no", _split_csv(F.col("line"), F.col("sep")).alias("fields"), "names")


def _field(name: str) -> F.Column:
    pos = F.array_position(F.col("names"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def parse_fx_files(files: DataFrame) -> DataFrame:
    """Raw observations (currency, period, value, unit_mult) with their file order."""
    rows = csv_lines(files)
    return rows.select(
        "file_id", "fetched_at", "line_no",
        F.trim(_field("BASE_CUR")).alias("currency"),
        F.trim(_field("TIME_PERIOD")).alias("period"),
        F.trim(_field("OBS_VALUE")).alias("value"),
        F.trim(_field("UNIT_MULT")).alias("unit_mult"),
    )


def normalize_fx(observations: DataFrame, currencies: Sequence[str] = DEFAULT_CURRENCIES,
                 start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """NOK per unit: ``OBS_VALUE / 10^UNIT_MULT`` (empty multiplier = 0), chosen currencies from the start year.

    Lines with an empty or non-finite value are dropped.
    """
    value = F.col("value").try_cast("double")
    mult = F.coalesce(F.nullif(F.col("unit_mult"), F.lit("")).try_cast("double"), F.lit(0.0))
    day = F.when(F.col("period").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("period").try_cast("date"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return observations.where(F.col("currency").isin(*currencies)).select(
        "currency", day.alias("date"), (value / F.pow(F.lit(10.0), mult)).alias("rate_nok"),
        "fetched_at", "file_id", "line_no", finite.alias("_finite"),
    ).where(F.col("_finite") & (F.col("date") >= F.lit(date(start_year, 1, 1)))).drop("_finite")


def apply_fx(current: DataFrame, files: DataFrame, currencies: Sequence[str] = DEFAULT_CURRENCIES,
             start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Next fx_rates table: one row per (currency, date) from the latest file, last line within a file.

    Keys not in the files stay, so loading adds to the history.
    """
    rates = normalize_fx(parse_fx_files(files), currencies, start_year)
    return upsert(current, rates, FX_KEY, ["fetched_at", "file_id", "line_no"])


def read_fx_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files from a folder as landed rows (one row per file), ready for :func:`apply_fx`."""
    raw = spark.read.format("binaryFile").load(path)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"[^/]*$", 0).alias("file_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("content"),
    )


#: Reference SQL (DuckDB) over the landed ``fx_files`` table: the rate history after loading every file.
FX_RATES_SQL = r"""
WITH files AS (
  SELECT file_id, fetched_at, string_split(content, chr(10)) AS lines FROM fx_files),
headed AS (
  SELECT *, regexp_replace(lines[1], '\r$', '') AS header FROM files),
sep AS (
  SELECT *, CASE WHEN len(string_split(header, ',')) > 1 THEN ',' ELSE ';' END AS sep FROM headed),
named AS (
  SELECT file_id, fetched_at, lines, sep, list_transform(string_split(header, sep), lambda x: upper(trim(x))) AS names
  FROM sep),
numbered AS (
  SELECT file_id, fetched_at, sep, names, i - 1 AS line_no, regexp_replace(lines[i], '\r$', '') AS line
  FROM named, generate_series(2, len(lines)) g(i)),
fields AS (
  SELECT file_id, fetched_at, line_no, string_split(line, sep) AS f, names FROM numbered WHERE length(line) > 0),
obs AS (
  SELECT file_id, fetched_at, line_no,
    trim(f[list_position(names, 'BASE_CUR')]) AS currency,
    trim(f[list_position(names, 'TIME_PERIOD')]) AS period,
    TRY_CAST(trim(f[list_position(names, 'OBS_VALUE')]) AS DOUBLE) AS value,
    coalesce(TRY_CAST(nullif(trim(f[list_position(names, 'UNIT_MULT')]), '') AS INTEGER), 0) AS mult
  FROM fields),
kept AS (
  SELECT currency, CAST(period AS DATE) AS date, value / pow(10, mult) AS rate_nok, fetched_at, file_id, line_no
  FROM obs
  WHERE currency IN ('USD', 'EUR', 'GBP', 'SEK', 'DKK', 'CAD')
    AND regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(period AS DATE) >= DATE '2014-01-01'
    AND value IS NOT NULL AND isfinite(value)),
fx_rates AS (
  SELECT currency, date, arg_max(rate_nok, (fetched_at, file_id, line_no)) AS rate_nok,
         arg_max(fetched_at, (fetched_at, file_id, line_no)) AS fetched_at
  FROM kept GROUP BY currency, date)
"""

FX_LOAD_SQL = FX_RATES_SQL + "SELECT * FROM fx_rates ORDER BY currency, date"
