"""Decoding of packed job-history dates and times, and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hhmmss_seconds(packed) -> Column:
    """``hhmmss`` packed as an integer (hours may exceed 99) to seconds."""
    v = _c(packed).cast("long")
    return (F.floor(v / 10000) * 3600 + F.floor((v % 10000) / 100) * 60 + v % 100).cast("long")


def run_timestamp(run_date, run_time) -> Column:
    """UTC instant of a ``yyyymmdd`` date and ``hhmmss`` time packed as integers."""
    d = _c(run_date).cast("long")
    t = _c(run_time).cast("long")
    day = F.make_date(F.floor(d / 10000).cast("int"), F.floor((d % 10000) / 100).cast("int"),
                      (d % 100).cast("int"))
    micros = F.unix_micros(day.cast("timestamp")) + hhmmss_seconds(t) * F.lit(1_000_000)
    return F.timestamp_micros(micros)


def yyyymmdd(date_col) -> Column:
    """A date packed as the integer ``yyyymmdd``."""
    d = _c(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_day(ts) -> Column:
    return F.to_date(_c(ts))


def utc_hour(ts) -> Column:
    return F.date_trunc("hour", _c(ts))
