"""Lenient casts for loosely typed JSON leaves.

JSON documents are parsed with string leaves, so a number, a boolean or a
quoted value all arrive as text and each field can fail on its own: a bad
value becomes NULL instead of failing the whole load.  All functions return
Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final line break.
_FULL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ASCII_DIGITS = r"^[0-9]+\z"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str, target: str = "int") -> Column:
    """A number or numeric text, rounded half away from zero; else NULL."""
    text = _col(c)
    # A cast alone would also take Java's suffixes, as in 12d or 12f.
    rounded = F.round(F.when(text.rlike(_NUMBER), text.try_cast("double")), 0)
    return rounded.try_cast(target)


def lenient_bool(c: Column | str) -> Column:
    """A JSON boolean or the text true/false in any case; else NULL."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def strict_date(c: Column | str) -> Column:
    """A full ``yyyy-mm-dd`` calendar date; a bare year or another layout is NULL."""
    text = _col(c)
    return F.when(text.rlike(_FULL_DATE), text.try_cast("date"))


def is_ascii_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    return _col(c).rlike(_ASCII_DIGITS)


def share(condition: Column) -> Column:
    """Fraction of rows where ``condition`` holds; NULL counts as false.

    Over no rows the result is NULL.
    """
    return F.avg(F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0)))
