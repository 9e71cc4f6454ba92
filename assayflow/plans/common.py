"""Helpers shared by the job functions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default moment that splits an "earlier" build from the latest one in history-based jobs.
HISTORY_CUTOFF = "2024-07-01T00:00:00"
# Default publication moment for rebuilding the table as it stood in the past.
AS_OF_CUTOFF = "2024-01-01T00:00:00"


def utc_instant(iso: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time; compares with stored instants and
    still reaches the Parquet reader as a pushed filter."""
    moment = datetime.fromisoformat(iso).replace(tzinfo=timezone.utc)
    return F.lit(moment)


def arrived_before(iso: str, column: str = "ingested_at") -> Column:
    return F.col(column) < utc_instant(iso)
