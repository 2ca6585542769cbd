"""Cutting long plans at durable files in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reglens.session import shared_dir


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and continue from the files.

    The files outlive executors, so a later stage that loses one reads them
    again instead of repeating the work before them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
