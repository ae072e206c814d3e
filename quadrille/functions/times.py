"""Truncation of ``timestamp_ntz`` values to days and hours, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp: str) -> Column:
    return F.col(timestamp).cast("date")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate to the hour. ``date_trunc`` would convert via local time and shift values in daylight-saving gaps."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), truncate_to_day(timestamp).cast("timestamp_ntz")
    )
