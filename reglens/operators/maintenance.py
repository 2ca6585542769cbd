"""Table maintenance as set operations: keyed upsert and scoped slice replacement.

Parquet has no MERGE, so each operator returns the next contents of a table;
the job layer writes them to a new folder and switches to it only on success.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as an aggregate.

    ``max_by`` combines partially on every executor before the shuffle, so a
    key that holds a large share of the rows (one company fetched again and
    again) is reduced map-side instead of landing whole in one task, as a
    window over the key would.  Key columns are those of the grouping, so a
    filter on them reaches the rows before the shuffle.
    """
    others = [c for c in columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*(others or keys)), order).alias("_latest"))
    return latest.select(*(F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in columns))


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Next table contents: per key the last written row wins and other keys stay.

    Rows of ``updates`` are written in ``order``; all of them come after the
    rows already in ``current``.  Replaying the same updates changes nothing,
    and an empty batch leaves the table as it is.
    """
    columns = current.columns
    missing = [c for c in order if c not in updates.columns]
    if missing:
        raise ValueError(f"updates lack the order columns {missing}")
    order_type = updates.select(F.struct(*order).alias("o")).schema["o"].dataType
    cur = current.select(*columns, F.struct(F.lit(0).alias("batch"), F.lit(None).cast(order_type).alias("o")).alias("_ord"))
    upd = updates.select(*columns, F.struct(F.lit(1).alias("batch"), F.struct(*order).alias("o")).alias("_ord"))
    return latest_per_key(cur.unionByName(upd), keys, F.col("_ord"), columns)


def replace_scopes(current: DataFrame, new_rows: DataFrame, scopes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every row of ``current`` whose key lies in ``scopes`` and add ``new_rows``.

    A scope with no new rows is cleared; rows outside the scopes stay.
    """
    kept = current.join(scopes.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(new_rows.select(*current.columns))


def empty_table(spark, schema) -> DataFrame:
    """An empty DataFrame with the given stored-table schema."""
    return spark.createDataFrame([], schema)
