"""Landed annual-filing PDF files: catalogue them by company and fiscal year from their names."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglens.session import shared_dir

#: ``..._<nine-digit org id>_<four-digit year>.pdf`` at the end of the last path segment.
FILING_NAME = r"_([0-9]{9})_([0-9]{4})\.(?i:pdf)$"


def list_filing_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modification_time, length) of every file under ``folder``, empty files included.

    Spark's ``binaryFile`` source yields no row for a zero-byte file, so the
    listing comes from the file system itself: only metadata, never the bytes.
    Tasks list the folders of one level at a time and find those of the next.
    """
    shared_dir(spark)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    uri = local if "://" in local else f"file://{local}"

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                infos = filesystem.get_file_info(pafs.FileSelector(path))
                yield pa.RecordBatch.from_arrays([
                    pa.array([i.path for i in infos], pa.string()), pa.array([i.mtime for i in infos], pa.timestamp("us", "UTC")),
                    pa.array([i.size for i in infos], pa.int64()),
                    pa.array([i.type == pafs.FileType.Directory for i in infos], pa.bool_()),
                ], ["path", "modification_time", "length", "is_folder"])

    folders, levels = spark.createDataFrame([(pafs.FileSystem.from_uri(uri)[1],)], "path string"), []
    while not levels or not folders.isEmpty():
        levels.append(folders.repartition("path").mapInArrow(
            list_folders, "path string, modification_time timestamp, length long, is_folder boolean").checkpoint())
        folders = levels[-1].where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels).where("NOT is_folder").drop("is_folder")


def read_filing_contents(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of the non-empty files under ``folder``, read by the executors."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.select("path", "content")


def catalog_filings(files: DataFrame) -> DataFrame:
    """One row per file named for a company and year: (org_id, fiscal_year, path, n_bytes).

    Contents are not parsed; files without a year or with another extension
    are left out, empty files are listed with 0 bytes.
    """
    name = F.regexp_extract("path", r"[^/]*$", 0)
    listed = files.select("path", "length", name.alias("_name")).where(F.col("_name").rlike(FILING_NAME))
    return listed.select(
        F.regexp_extract("_name", FILING_NAME, 1).alias("org_id"),
        F.regexp_extract("_name", FILING_NAME, 2).cast("int").alias("fiscal_year"),
        "path",
        F.col("length").alias("n_bytes"),
    )


#: Reference SQL (DuckDB) over the landed ``filing_files`` table for :func:`catalog_filings`.
CATALOG_FILINGS_SQL = r"""
WITH named AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS name FROM filing_files)
SELECT regexp_extract(name, '_([0-9]{9})_([0-9]{4})\.(?i:pdf)$', 1) AS org_id,
       CAST(regexp_extract(name, '_([0-9]{9})_([0-9]{4})\.(?i:pdf)$', 2) AS INTEGER) AS fiscal_year,
       path, length AS n_bytes
FROM named WHERE regexp_matches(name, '_([0-9]{9})_([0-9]{4})\.(?i:pdf)$') ORDER BY path
"""
