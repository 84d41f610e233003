"""Views over the stored tables: current registrations and last-heard radios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog import schemas

USER_COLUMNS = ["radio_id", "callsign", "name", "city", "state", "country"]
_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def current_users(history: DataFrame) -> DataFrame:
    """Newest version of every radio ID: latest ``updated_ts``, ties to the larger ``id``.

    A grouped ``max`` over a struct led by the ordering columns picks the row;
    it aggregates partially before the shuffle, so a radio with many versions
    costs no more than one with a few. A filter on ``radio_id`` passes through to
    the scan; filters on other columns stay above the pick.
    """
    newest = history.groupBy("radio_id").agg(
        F.max(F.struct("updated_ts", "id", *schemas.USER_ATTRIBUTES)).alias("v")
    )
    return newest.select(
        "radio_id", *[F.col(f"v.{c}").alias(c) for c in schemas.USER_ATTRIBUTES], F.col("v.updated_ts").alias("updated_ts")
    )


def last_heard(calls: DataFrame) -> DataFrame:
    """Latest call time of every known radio (``radio_id > 0``)."""
    return calls.filter(F.col("radio_id") > 0).groupBy("radio_id").agg(F.max("time").alias("last_heard"))


def last_heard_users(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Every radio ever heard with its last call time and current registration.

    Calls are reduced to one row per radio before the join (the registry is
    unique per radio and only ``time`` comes from the calls), so the join sees
    one row per radio on each side.
    """
    users = current_users(history).drop("updated_ts")
    return last_heard(calls).join(users, on="radio_id", how="left").select(
        "radio_id", "last_heard", *schemas.USER_ATTRIBUTES
    )
