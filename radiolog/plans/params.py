"""Query parameters: reference instants and look-back windows.

Instants are handled as epoch microseconds on the driver and enter plans as
literals, so window filters fold to constants and reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def instant_micros(value=None) -> int:
    """Epoch microseconds of an instant.

    ``None`` means now; an ``int`` is already epoch microseconds. Text is ISO 8601; text or datetimes without an offset are UTC.
    """
    if isinstance(value, int):
        return value
    if value is None:
        moment = dt.datetime.now(dt.timezone.utc)
    elif isinstance(value, dt.datetime):
        moment = value
    elif isinstance(value, dt.date):
        moment = dt.datetime(value.year, value.month, value.day)
    else:
        moment = dt.datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value=None) -> Column:
    """A timestamp literal for :func:`instant_micros`."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def _minus_months(moment: dt.datetime, months: int) -> dt.datetime:
    """Calendar months back on a UTC date-time; the day is clamped to the month's end."""
    import calendar

    index = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(index, 12)
    day = min(moment.day, calendar.monthrange(year, month + 1)[1])
    return moment.replace(year=year, month=month + 1, day=day)


def window_start_micros(spark: SparkSession, as_of=None, since=None, default: str = "2 days") -> int:
    """``as_of - since`` in epoch microseconds, computed in UTC.

    ``since`` is a ``timedelta`` or Spark interval text (``2 days``, ``1 week 3 hours``,
    ``1 month``); empty or None means ``default``. Spark reads the text; days and
    times are subtracted exactly and months by the UTC calendar, so the answer does
    not depend on the session time zone. Text Spark cannot read raises instead of
    silently selecting nothing.
    """
    end = instant_micros(as_of)
    if isinstance(since, dt.timedelta):
        return end - (since.days * 86_400 + since.seconds) * 1_000_000 - since.microseconds
    text = (since or "").strip() or default
    iv = F.lit(text).try_cast("interval")
    parts = ["YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND"]
    row = spark.range(1).select(*[F.extract(F.lit(p), iv).alias(p) for p in parts]).first()
    if row is None or row["DAY"] is None:
        raise ValueError(f"cannot read look-back window {text!r} as an interval")
    months = int(row["YEAR"]) * 12 + int(row["MONTH"])
    seconds = ((int(row["DAY"]) * 24 + int(row["HOUR"])) * 60 + int(row["MINUTE"])) * 60
    micros = seconds * 1_000_000 + int(round(float(row["SECOND"]) * 1_000_000))
    start = end - micros
    if months:
        moment = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=start)
        back = _minus_months(moment, months) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        start = (back.days * 86_400 + back.seconds) * 1_000_000 + back.microseconds
    return start


def interval_seconds(spark: SparkSession, value, default: str) -> float:
    """Length of a ``timedelta`` or interval text in seconds."""
    if isinstance(value, dt.timedelta):
        return value.total_seconds()
    if isinstance(value, (int, float)):
        return float(value)
    start = window_start_micros(spark, 0, value, default)
    return -start / 1_000_000.0
