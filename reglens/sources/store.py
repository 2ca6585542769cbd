"""A store of versioned Parquet tables with all-or-nothing replacement and a run log.

Each write goes to a new version folder; a table switches to it only after
the write succeeded and its checks passed, by appending one row to a commit
log that Spark itself writes.  Readers take the newest committed version, so
a failed or interrupted load leaves the previous table in place.

Tables that grow with every batch are kept in buckets of companies.  An update
reads and writes only the buckets of the companies in its batch; the files of all
others stay as they are, and the commit says which buckets it replaced.  All I/O
goes through Spark, so the root can be any shared file system the cluster
reads (it lives under ``spark.checkpoint.dir`` unless a caller names one).
Writing the result and reading it back also cuts the lineage of long job
chains.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from reglens.schemas import RUNS

_COMMITS = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    # The buckets that the version replaced, and those of them with rows; null for a whole table.
    T.StructField("replaced", T.ArrayType(T.IntegerType())),
    T.StructField("filled", T.ArrayType(T.IntegerType())),
])

#: Buckets of a table that is updated company by company.
BUCKETS = 32
#: Stands for a table that is not kept in buckets.
WHOLE = -1


def bucket_of(key: str) -> Column:
    """The bucket of a company."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def buckets_in(batch: DataFrame, key: str = "org_id") -> list[int]:
    """The buckets of the companies in ``batch``."""
    return sorted(row[0] for row in batch.select(bucket_of(key)).distinct().collect())

RUNNING, OK, FAILED, ABORTED = "running", "ok", "failed", "aborted"


class LoadCheckFailed(RuntimeError):
    """A table failed its checks; the previous version stays current."""


class TableStore:
    """Versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._index: dict[str, dict[int, tuple[int, str | None]]] | None = None
        self.last_metrics: dict = {}
        self._last_run_id: int | None = None

    # ---------------------------------------------------------------- commits
    def log(self, name: str, schema: T.StructType) -> DataFrame | None:
        """A log of the store, or None before its first entry; any error but a missing path is the caller's."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self, name: str) -> dict[int, tuple[int, str | None]]:
        """The newest version of each bucket of a table and its path, None if it is empty.

        The commit log is one small row per commit; it is read once per store
        object and then kept up to date by this object's own commits.
        """
        if self._index is None:
            self._index = {}
            commits = self.log("_commits", _COMMITS)
            if commits is not None:
                bucket = F.explode(F.coalesce("replaced", F.array(F.lit(WHOLE)))).alias("bucket")
                kept = F.coalesce(F.array_contains("filled", F.col("bucket")), F.lit(True))
                latest = commits.select("*", bucket).groupBy("table", "bucket").agg(
                    F.max_by(F.struct("version", F.when(kept, F.col("path")).alias("path")), "version").alias("v"))
                for row in sorted(latest.collect(), key=lambda r: r["v"]["version"]):
                    self._note(row["table"], [row["bucket"]], row["v"]["version"], {row["bucket"]: row["v"]["path"]})
        return self._index.get(name, {})

    def names(self) -> list[str]:
        """The tables that have a version, by name."""
        self.current("")
        return sorted(self._index)

    def _note(self, name: str, replaced: list[int], version: int, paths: dict[int, str | None]) -> None:
        """Take a commit into the index; buckets and whole tables take the place of each other."""
        parts = self._index.setdefault(name, {})
        for bucket in [b for b in parts if (b == WHOLE) != (replaced == [WHOLE])]:
            del parts[bucket]
        parts.update({b: (version, paths.get(b)) for b in replaced})

    def read(self, name: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        """The current contents of ``name``, or of some of its buckets; an empty table with ``schema`` before its first version."""
        paths = [path if bucket == WHOLE else f"{path}/_bucket={bucket}" for bucket, (_, path) in self.current(name).items()
                 if path and (buckets is None or bucket in (WHOLE, *buckets))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, name: str, df: DataFrame,
                checks: dict[str, F.Column] | None = None,
                accept: Callable[[dict], str | None] | None = None,
                drop: tuple[str, ...] = (), buckets: list[int] | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and commit it if it passes.

        ``checks`` are aggregate expressions observed during the write (one
        pass over the data); ``accept`` returns an error message to reject
        the version.  Columns in ``drop`` (check helpers) are not stored.
        With ``buckets``, ``df`` has all rows of these, by its column
        ``_bucket``, and the others stay.  Returns the row count; all observed
        values are kept in :attr:`last_metrics`.
        """
        version = max((v for v, _ in self.current(name).values()), default=0) + 1
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in (checks or {}).items()]
        if buckets is not None:
            metrics.append(F.expr("bit_or(shiftleft(1L, _bucket))").alias("_filled"))
        written = df.observe(obs, *metrics).drop(*drop).write.mode("errorifexists")
        (written if buckets is None else written.partitionBy("_bucket")).parquet(path)
        got = dict(obs.get)
        filled = got.pop("_filled", None) or 0
        self.last_metrics = got
        rows = int(got.get("rows") or 0)
        problem = accept(got) if accept else None
        if problem:
            raise LoadCheckFailed(f"{name}: {problem}; the previous version stays")
        full = None if buckets is None else [b for b in buckets if filled >> b & 1]
        commit = self.spark.createDataFrame(
            [(name, version, path, rows, datetime.now(timezone.utc), buckets, full)], _COMMITS
        )
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._note(name, [WHOLE] if buckets is None else buckets, version, dict.fromkeys([WHOLE] if full is None else full, path))
        return rows

    def update(self, name: str, schema: T.StructType, buckets: list[int], contents: Callable[[DataFrame], DataFrame],
               checks: dict[str, F.Column] | None = None, key: str = "org_id") -> int:
        """Bring ``name`` up to date for a batch of companies that lie in ``buckets``.

        ``contents`` turns the stored rows of these buckets into the next ones.  It
        must keep the rows of other companies, which share the buckets.  The values
        of ``checks`` are those of the whole table.
        """
        if WHOLE in self.current(name):
            buckets = list(range(BUCKETS))
        rows = contents(self.read(name, schema, buckets)).withColumn("_bucket", bucket_of(key)).hint("rebalance", "_bucket")
        written = self.replace(name, rows, checks, buckets=buckets)
        if checks and len(buckets) < BUCKETS:
            whole = self.read(name, schema).agg(*(c.alias(k) for k, c in checks.items())).first()
            self.last_metrics |= whole.asDict()
        return written

    # ---------------------------------------------------------------- run log
    def runs(self) -> DataFrame:
        """Run records, one row per run in its latest state."""
        log = self.log("_runs", _RUN_LOG)
        if log is None:
            return self.spark.createDataFrame([], RUNS)
        cols = [f.name for f in RUNS.fields]
        latest = log.groupBy("run_id").agg(F.max_by(F.struct(*cols), "seq").alias("r")).select("r.*")
        return latest

    def _append_run(self, record: dict, seq: int) -> None:
        row = {**record, "seq": seq}
        self.spark.createDataFrame([tuple(row[f.name] for f in _RUN_LOG.fields)], _RUN_LOG) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")

    def _next_run_id(self) -> int:
        if self._last_run_id is None:
            row = self.runs().agg(F.max("run_id").alias("m")).first()
            self._last_run_id = int(row["m"] or 0)
        self._last_run_id += 1
        return self._last_run_id

    @contextmanager
    def run(self, source: str, details: dict | None = None) -> Iterator[RunRecord]:
        """Record a load run: running at start, then ok, failed (error kept) or aborted.

        The error is re-raised after it is recorded.
        """
        rec = RunRecord(self._next_run_id(), source, datetime.now(timezone.utc), dict(details or {}))
        self._append_run(rec.as_row(RUNNING), 0)
        try:
            yield rec
        except KeyboardInterrupt:
            rec.finished_at = datetime.now(timezone.utc)
            self._append_run(rec.as_row(ABORTED), 1)
            raise
        except Exception as exc:
            rec.finished_at = datetime.now(timezone.utc)
            rec.details["error"] = f"{type(exc).__name__}: {exc}"
            self._append_run(rec.as_row(FAILED), 1)
            raise
        else:
            rec.finished_at = datetime.now(timezone.utc)
            self._append_run(rec.as_row(OK), 1)


_RUN_LOG = T.StructType(list(RUNS.fields) + [T.StructField("seq", T.IntegerType())])


@dataclass
class RunRecord:
    """The mutable state of one run while it is in progress."""

    run_id: int
    source: str
    started_at: datetime
    details: dict = field(default_factory=dict)
    finished_at: datetime | None = None
    rows_written: int = 0
    error_count: int = 0
    min_date: date | None = None
    max_date: date | None = None

    def as_row(self, status: str) -> dict:
        return {
            "run_id": self.run_id, "source": self.source, "started_at": self.started_at,
            "finished_at": self.finished_at, "status": status, "rows_written": self.rows_written,
            "error_count": self.error_count, "min_date": self.min_date, "max_date": self.max_date,
            "details": json.dumps(self.details, ensure_ascii=False, default=str),
        }
