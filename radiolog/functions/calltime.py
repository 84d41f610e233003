"""Year-less local call times of the feed, turned into UTC instants.

The feed writes call start times as ``HH:mm:ss.fraction Mon d`` in the bridge's
local time zone with no year. The year is taken from the capture instant, read in
the same zone, so a replay of old captures gives the same answer as a live run.

All arithmetic works on epoch microseconds and zone-aware built-ins, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_TIME_ZONE = "America/Los_Angeles"

# Call time text: hour 00-23, minute and second 00-59, a fraction of 1 to 9 digits,
# a three-letter month name in any case and a day of one or two digits.
TIME_TEXT = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,9}) ([A-Za-z]{3}) ([0-9]{1,2})\z"

# English month abbreviations, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_HOUR = 3_600_000_000
_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _offset(ts: Column, tz: str) -> Column:
    """UTC offset of zone ``tz`` at an instant, in microseconds."""
    return F.unix_micros(F.from_utc_timestamp(ts, tz)) - F.unix_micros(ts)


def local_year(ts, tz: str = FEED_TIME_ZONE) -> Column:
    """Calendar year of an instant in time zone ``tz``."""
    days = F.floor(F.unix_micros(F.from_utc_timestamp(_col(ts), tz)) / F.lit(_DAY)).cast("int")
    return F.year(F.date_from_unix_date(days))


def _fields(text: Column):
    """Month, day, hour, minute, second and millisecond of a time text.

    Texts that pass :data:`TIME_TEXT` have the hour, minute and second at fixed
    positions, so plain substrings extract them (no per-row regular expression);
    other texts give nulls or garbage that the caller discards.
    """
    frac = F.substring_index(F.substring(text, 10, 1 << 30), " ", 1)
    millis = F.rpad(F.substring(frac, 1, 3), 3, "0").try_cast("int")
    mon = F.substring_index(F.substring_index(text, " ", 2), " ", -1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(mon)).cast("int")
    day = F.substring_index(text, " ", -1).try_cast("int")
    hour = F.substring(text, 1, 2).try_cast("int")
    minute = F.substring(text, 4, 2).try_cast("int")
    second = F.substring(text, 7, 2).try_cast("int")
    return month, day, hour, minute, second, millis


def _day_number(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a calendar date; null when the date does not exist."""
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.unix_date(midnight.cast("date"))


def _instant(fields, year: Column, fetch_offset: Column, tz: str) -> Column:
    """The instant of local ``fields`` in ``year``.

    With ``wall`` the local wall-clock time in microseconds, the instant is
    ``wall - offset`` for the zone's offset at that instant. The offset in force at
    the capture is tried first, so in the repeated autumn hour it decides; when the
    offset changed between call and capture, the offset found at the first guess
    is used; a time that fits neither (a spring-forward gap) follows the zone rule.
    """
    month, day, hour, minute, second, millis = fields
    wall = (
        _day_number(year, month, day).cast("long") * F.lit(_DAY)
        + hour.cast("long") * F.lit(_HOUR)
        + minute.cast("long") * F.lit(60_000_000)
        + second.cast("long") * F.lit(1_000_000)
        + millis.cast("long") * F.lit(1_000)
    )
    first = F.timestamp_micros(wall - fetch_offset)
    first_offset = _offset(first, tz)
    second_guess = F.timestamp_micros(wall - first_offset)
    seconds = ((second * 1000 + millis) / F.lit(1000)).cast("decimal(8,3)")
    return (
        F.when(first_offset == fetch_offset, first)
        .when(_offset(second_guess, tz) == first_offset, second_guess)
        .otherwise(F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit(tz)))
    )


def call_time_valid(text, fetched_at, tz: str = FEED_TIME_ZONE) -> Column:
    """True exactly when :func:`call_time` is not null: the text has the layout and
    names a real date in the capture's local year. Much cheaper than the instant
    itself, so validation does not pay for the zone arithmetic."""
    text, fetched_at = _col(text), _col(fetched_at)
    month, day = _fields(text)[:2]
    real_date = _day_number(local_year(fetched_at, tz), month, day).isNotNull()
    return F.coalesce(text.rlike(TIME_TEXT) & real_date, F.lit(False))


def call_time(text, fetched_at, tz: str = FEED_TIME_ZONE, roll_year: bool = False) -> Column:
    """UTC instant of a feed call time text, or null when it is not a valid time.

    The fraction is cut, not rounded, to milliseconds. With ``roll_year`` a time
    more than one day after ``fetched_at`` is read in the previous year instead.
    The expression is kept compact on purpose: filters on it are pushed into
    scans and joins, where it is copied whole.
    """
    text, fetched_at = _col(text), _col(fetched_at)
    fields = _fields(text)
    fetch_offset = _offset(fetched_at, tz)
    year = local_year(fetched_at, tz)
    value = _instant(fields, year, fetch_offset, tz)
    if roll_year:
        late = F.unix_micros(value) - F.unix_micros(fetched_at) > F.lit(_DAY)
        value = F.when(late, _instant(fields, year - 1, fetch_offset, tz)).otherwise(value)
    return F.when(text.rlike(TIME_TEXT), value)


def with_call_time(
    df: DataFrame,
    text: str,
    fetched_at: str,
    name: str = "time",
    rolled_name: str | None = None,
    tz: str = FEED_TIME_ZONE,
) -> DataFrame:
    """Add ``name`` (and ``rolled_name``, with the year roll-back) from a call time
    text column and a capture instant column. The rolled value reuses ``name`` and
    only reads the previous year for the few times that lie ahead of the capture."""
    df = df.withColumn(name, call_time(text, fetched_at, tz))
    if rolled_name:
        fields = _fields(F.col(text))
        late = F.unix_micros(name) - F.unix_micros(fetched_at) > F.lit(_DAY)
        earlier = _instant(fields, local_year(F.col(fetched_at), tz) - 1, _offset(F.col(fetched_at), tz), tz)
        df = df.withColumn(rolled_name, F.when(late, earlier).otherwise(F.col(name)))
    return df
