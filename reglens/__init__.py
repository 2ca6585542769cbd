"""reglens: company-register analytics on Spark.

Landed register dumps, harvest responses, change-feed pages, exchange-rate files
and share prices become typed tables, kept current with idempotent upserts and
dated snapshots, and feed descriptive reports and data-quality checks.  Every
operator is a DataFrame (or Structured Streaming) function, so the work runs on
the executors and scales with the cluster.
"""

from datetime import datetime, timezone

#: The fixed clock of the landed data set; every job takes ``now`` as an argument
#: and defaults to this instant instead of reading the wall clock.
DEFAULT_NOW = datetime(2026, 8, 21, 12, 0, tzinfo=timezone.utc)

__all__ = ["DEFAULT_NOW"]
