"""Export a table as Parquet, CSV with header and UTF-8 JSON Lines, and read the Parquet copy back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_table(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder``/parquet, ``folder``/csv and ``folder``/json.

    CSV keeps leading and trailing spaces and writes a header row; JSON is
    UTF-8 with non-ASCII text unescaped.  ``df`` is computed once, for the
    Parquet copy, from which the others are written.
    """
    df.write.mode("errorifexists").parquet(f"{folder}/parquet")
    stored = read_export(df.sparkSession, folder, df.schema)
    (
        stored.write.mode("errorifexists")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escapeQuotes", "true")
        .csv(f"{folder}/csv")
    )
    stored.write.mode("errorifexists").option("encoding", "UTF-8").option("ignoreNullFields", "false").json(f"{folder}/json")


def read_export(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The Parquet copy of an export, for later steps."""
    return spark.read.schema(schema).parquet(f"{folder}/parquet")
