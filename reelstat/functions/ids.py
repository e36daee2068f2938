"""Identifiers built from keys and run times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _wall_clock(ts: Column) -> Column:
    # Text of the time without a zone: formatting through the session's zone would give two
    # times around a switch to summer time one text.
    return ts.cast("timestamp_ntz").cast("string")


def stamp(ts: Column) -> Column:
    """Run time as yyyyMMdd_HHmmss, e.g. 20260101_000000."""
    return F.translate(F.substring(_wall_clock(ts), 1, 19), " -:", "_")


def scd_id(key: Column, valid_from: Column) -> Column:
    """Lower-case MD5 hex of ``key|valid_from``, the version time as 2026-01-01T00:00:00.000000."""
    text = _wall_clock(valid_from)
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.md5(F.concat_ws("|", key, F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction)))
