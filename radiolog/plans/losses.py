"""Calls that the feed showed in progress but that never reached the call history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.functions import call_time, dmr_id, whole_number
from radiolog.functions.calltime import FEED_TIME_ZONE
from radiolog.operators import frames as fr
from radiolog.plans.feed import newest_active
from radiolog.plans.tables import call_log, frames
from radiolog.sinks import checkpoint_dir

_DAY = 86_400_000_000
_LABELS = ["source_peer", "source_radio", "dest_group"]
#: What identifies a call however its year and UTC offset were read.
_SAME_CALL = ["month_day", "millis", *_LABELS]


def _local(time: str) -> dict[str, Column]:
    """Month and day, and millisecond of the day, on the clock of the feed."""
    wall = F.unix_micros(F.from_utc_timestamp(time, FEED_TIME_ZONE))
    date = F.date_from_unix_date(F.floor(wall / _DAY).cast("int"))
    return {"month_day": F.month(date) * 100 + F.day(date), "millis": F.floor(F.pmod(wall, F.lit(_DAY)) / 1000)}


def _timed(records: DataFrame) -> DataFrame:
    """Records with a readable time, and what identifies their call."""
    timed = records.withColumn("time", call_time("f_time", "fetched_at")).filter(F.col("time").isNotNull())
    return timed.withColumns(_local("time") | {c: F.col(f"f_{c}") for c in _LABELS})


def lost_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls shown in progress that neither arrived as a finished call nor are stored, and
    that no bridge's newest accepted frame still shows.

    The feed gives neither year nor UTC offset, so calls are the same if their labels and
    local month, day and time of day agree. One pass over the frames finds the calls that did
    not arrive. Stored calls are compared only for the days of the year on which there are
    such calls, at most 366 values.
    """
    checkpoint_dir(spark)
    captured = frames(spark, root)
    shown = F.col("status") == "active"
    records = _timed(fr.records(fr.accepted_frames(fr.split_frames(captured))).filter(shown | fr.reject_reason().isNull()))
    missing = records.groupBy(*_SAME_CALL).agg(
        F.min(F.when(shown, F.struct("fetched_at", "time"))).alias("first"),
        F.max(F.when(shown, F.col("fetched_at"))).alias("last_seen_at"),
        F.max(F.when(shown, whole_number("f_duration").cast("double"))).alias("seen_seconds"),
        F.bool_or(~shown).alias("arrived"),
    ).filter("not arrived").checkpoint(eager=True)

    newest = newest_active(captured).withColumns({"has_separator": F.lit(True), "update_number": F.lit(None).cast("string")})
    in_progress = _timed(fr.records(newest, ("active",))).select(*_SAME_CALL)
    days = missing.select("month_day").distinct()
    stored = call_log(spark, root).withColumns(_local("time")).select(*_SAME_CALL).join(F.broadcast(days), "month_day", "left_semi")
    lost = missing.join(in_progress.unionByName(stored), _SAME_CALL, "left_anti")
    return lost.select(
        "first.time",
        *_LABELS,
        dmr_id("source_radio").alias("radio_id"),
        F.col("first.fetched_at").alias("first_seen_at"),
        "last_seen_at",
        "seen_seconds",
    )
