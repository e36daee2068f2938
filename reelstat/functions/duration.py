"""Video duration: ISO-8601 text to seconds, plus the content type and bucket derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration buckets in presentation order, with their exclusive upper bounds in seconds.
# Anything at or above the last bound, and a NULL duration, falls in "60m+".
DURATION_BUCKETS = ["0-1m", "1-5m", "5-15m", "15-30m", "30-60m", "60m+"]
BUCKET_BOUNDS = [60, 300, 900, 1800, 3600]


def _part_before(d: Column, unit: str) -> Column:
    # Digits immediately before the first occurrence of `unit`; 0 when there are none.
    digits = F.regexp_extract(d, rf"^[^{unit}]*?([0-9]*){unit}", 1)
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def duration_seconds(c: str | Column) -> Column:
    """``3600·h + 60·m + s`` from the digits before the first H, M and S.

    Days are ignored (``P1DT2H3M`` is 7380), a fraction keeps its last digits
    (``PT12.5S`` is 5), and ``''``, NULL and ``P0D`` give 0.
    """
    d = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    return _part_before(d, "H") * 3600 + _part_before(d, "M") * 60 + _part_before(d, "S")


def video_type(live_scheduled_start: Column, seconds: Column) -> Column:
    """First match: scheduled live start → Live; under a minute → Shorts; no duration → Private."""
    return (
        F.when(live_scheduled_start.isNotNull(), "Live")
        .when(seconds < 60, "Shorts")
        .when(seconds.isNull(), "Private videos")
        .otherwise("Normal videos")
    )


def duration_bucket(seconds: Column) -> Column:
    """Bucket label; a NULL duration lands in the last bucket."""
    expr = None
    for bound, label in zip(BUCKET_BOUNDS, DURATION_BUCKETS):
        expr = F.when(seconds < bound, label) if expr is None else expr.when(seconds < bound, label)
    return expr.otherwise(DURATION_BUCKETS[-1])
