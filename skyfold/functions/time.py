"""Time bins, look-back filters and date parts (session time zone is UTC)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.casts import col_of

__all__ = [
    "parse_span", "span_micros", "bin_start", "since", "minutes_between",
    "month_start", "default_as_of",
]

_UNITS = {"s": 1, "sec": 1, "second": 1, "seconds": 1, "m": 60, "min": 60, "minute": 60,
          "minutes": 60, "h": 3600, "hour": 3600, "hours": 3600, "d": 86400, "day": 86400,
          "days": 86400, "w": 604800, "week": 604800, "weeks": 604800}


def parse_span(span) -> dt.timedelta:
    """'5 minutes', '24h', '7d', 'PT5M' or a timedelta, as a timedelta."""
    if isinstance(span, dt.timedelta):
        return span
    text = str(span).strip()
    iso_m = re.fullmatch(r"P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?", text.upper())
    if iso_m and any(iso_m.groups()):
        d, h, m, s = (int(x or 0) for x in iso_m.groups())
        return dt.timedelta(days=d, hours=h, minutes=m, seconds=s)
    m = re.fullmatch(r"(\d+(?:\.\d+)?)\s*([A-Za-z]+)", text)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a time span: {span!r}")
    return dt.timedelta(seconds=float(m.group(1)) * _UNITS[m.group(2).lower()])


def span_micros(span) -> int:
    td = parse_span(span)
    return (td.days * 86400 + td.seconds) * 1_000_000 + td.microseconds


def bin_start(ts, step) -> Column:
    """The time floored to a multiple of step since 1970-01-01 UTC."""
    us = span_micros(step)
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / F.lit(us)).cast("long") * F.lit(us))


def utc(value: dt.datetime | str) -> dt.datetime:
    """A time with its zone, so that it means the same wherever the driver runs; without a zone it is UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


def default_as_of(df: DataFrame, ts: str):
    """The greatest value of a time column: one small aggregate, brought to the driver."""
    return df.agg(F.max(ts).alias("m")).first()["m"]


def since(df: DataFrame, ts: str, lookback, as_of=None) -> DataFrame:
    """Rows with as_of - lookback < ts <= as_of.

    as_of defaults to the greatest time in the table. It is resolved first and
    compared as a literal, so the bounds reach the Parquet scan as pushed filters.
    """
    if as_of is None:
        as_of = default_as_of(df, ts)
        if as_of is None:
            return df.limit(0)
        as_of = as_of.astimezone(dt.timezone.utc)  # Spark returns times in the driver's zone
    as_of = utc(as_of)
    lo = as_of - parse_span(lookback)
    return df.filter((F.col(ts) > F.lit(lo)) & (F.col(ts) <= F.lit(as_of)))


def minutes_between(a, b) -> Column:
    """Whole minutes from a to b after truncating both to the minute."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", col_of(a)), F.date_trunc("minute", col_of(b)))


def month_start(d) -> Column:
    return F.trunc(col_of(d), "month")
