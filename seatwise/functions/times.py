"""Strict RFC 3339 parsing and expiry arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, upper-case T, time, optional 1-9 digit fraction, then Z or +hh:mm / -hh:mm.
RFC3339 = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
RFC3339_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_rfc3339(text: Column) -> Column:
    """The UTC instant of strict RFC 3339 text, NULL for anything else.

    The regular expression enforces the shape; ``try_to_timestamp`` rejects
    impossible calendar dates and times. Fractions are cut to microseconds.
    """
    return F.when(text.rlike(RFC3339), F.try_to_timestamp(text, F.lit(RFC3339_FORMAT)))


def plus_interval(ts: Column, interval: str) -> Column:
    """``ts`` plus a literal interval such as ``'10 minutes'``."""
    return ts + F.expr(f"INTERVAL {interval}")


def utc_floor(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch: UTC
    minutes and hours whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_text(ts: Column, pattern: str) -> Column:
    """``ts`` rendered with ``pattern`` as UTC wall time, whatever the
    session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)
