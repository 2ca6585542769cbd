"""Display formats: Norwegian numbers and percentages, Oslo local time.

Thousands are grouped with U+202F (narrow no-break space), the decimal mark
is a comma, percentages have no grouping and no space before ``%``, and a
NULL or NaN number renders as an en dash.  All are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

THIN_SPACE = "\u202f"
MISSING = "\u2013"
OSLO = "Europe/Oslo"


def _missing(value: Column) -> Column:
    return value.isNull() | F.isnan(value.cast("double"))


def number_text(value: Column, decimals: int = 0) -> Column:
    """``12 345`` (U+202F grouping), ``1 234,5`` with decimals; NULL or NaN gives ``–``."""
    text = F.translate(F.format_number(value.cast("double"), decimals), ",.", THIN_SPACE + ",")
    return F.when(_missing(value), F.lit(MISSING)).otherwise(text)


def percent_text(fraction: Column, decimals: int = 1) -> Column:
    """``10,4%`` from 0.104: no grouping, comma decimal mark, ``%`` directly after."""
    scaled = fraction.cast("double") * 100
    text = F.concat(F.translate(F.replace(F.format_number(scaled, decimals), F.lit(","), F.lit("")), ".", ","),
                    F.lit("%"))
    return F.when(_missing(fraction), F.lit(MISSING)).otherwise(text)


def oslo_time_text(ts: Column) -> Column:
    """An instant shown as ``dd.MM.yyyy HH:mm`` in Oslo local time, whatever the session time zone."""
    utc_wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(F.from_utc_timestamp(utc_wall, OSLO), "dd.MM.yyyy HH:mm")
