"""Casts from landed text to typed columns.

Raw extracts hold every value as text, with ``''`` and NULL both meaning "missing".
Strict casts fail the job on text that does not parse; lenient casts give NULL.
Both are written with ``try_cast`` so that the result does not depend on the
session's ANSI setting, and timestamps are ``timestamp_ntz`` so that it does not
depend on the session time zone either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _blank_to_null(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def _strict(raw: Column, parsed: Column, what: str) -> Column:
    failed = raw.isNotNull() & (raw != "") & parsed.isNull()
    return F.when(failed, F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), raw))).otherwise(parsed)


def lenient_timestamp(c: str | Column) -> Column:
    """ISO-8601 text to ``timestamp_ntz``.

    Accepts ``T`` or a space between date and time, an optional fraction and a trailing
    ``Z`` or ``+00:00``; the offset is dropped without shifting the clock time.
    ``''``, NULL and unparsable text give NULL.
    """
    return _blank_to_null(c).try_cast("timestamp_ntz")


def strict_timestamp(c: str | Column, name: str = "timestamp") -> Column:
    """As :func:`lenient_timestamp`, but unparsable non-empty text fails the job."""
    raw = _col(c)
    return _strict(raw, lenient_timestamp(raw), name)


def strict_long(c: str | Column, name: str = "integer") -> Column:
    """Decimal integer text to ``bigint``; ``''``/NULL give NULL, other bad text fails the job."""
    raw = _col(c)
    return _strict(raw, _blank_to_null(raw).try_cast("bigint"), name)


def strict_int(c: str | Column, name: str = "integer") -> Column:
    """Decimal integer text to ``int``; ``''``/NULL give NULL, other bad text fails the job."""
    raw = _col(c)
    return _strict(raw, _blank_to_null(raw).try_cast("int"), name)


def lenient_long(c: str | Column) -> Column:
    """Integer text to ``bigint``; anything else gives NULL."""
    return _blank_to_null(c).try_cast("bigint")


def lenient_number(c: str | Column) -> Column:
    """Numeric text to ``bigint``, rounding a decimal half away from zero; bad text gives NULL.

    The detour through ``decimal(38,0)`` rounds ``'12.5'`` to 13 where a direct cast to
    ``bigint`` would give NULL.
    """
    return _blank_to_null(c).try_cast("decimal(38,0)").try_cast("bigint")


def timestamp_literal(ts: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; Python datetimes would otherwise become zoned timestamps."""
    if isinstance(ts, dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(ts)).cast("timestamp_ntz")
