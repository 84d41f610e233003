"""How the audience of each talkgroup changes, from stored daily summaries.

A summary holds the number of calls of a talkgroup on a date and a theta sketch of the
radios heard. Sketches can be united and subtracted, so any two periods are compared
without reading calls again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radiolog import sources
from radiolog.functions import talkgroup
from radiolog.operators.views import utc_date
from radiolog.plans.tables import call_log, known_radio
from radiolog.sinks import publish_version

#: Logarithm of the entries in a sketch. With 2**14 of them, estimates are off by less than
#: one in a hundred radios in two cases of three; smaller audiences are counted exactly.
SKETCH_BITS = 14

AUDIENCE = T.StructType(
    [
        T.StructField("talkgroup", T.StringType()),
        T.StructField("n_calls", T.LongType()),
        T.StructField("radios", T.BinaryType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("version", T.StringType()),
    ]
)


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """The newest summaries of each date."""
    every = sources.read_table(spark, target, AUDIENCE)
    newest = every.groupBy("call_date").agg(F.max("version").alias("version"))
    return every.join(newest, ["call_date", "version"], "left_semi")


def refresh_audience(spark: SparkSession, root: str, target: str) -> int:
    """Bring the summaries at ``target`` up to date with the stored calls; returns the number
    of dates written.

    Calls are only ever added, so a date has changed exactly if its number of calls has.
    Those dates alone are summarised again, and appear under ``target`` in one rename; the
    summaries that they replace stay, and readers pass over them.
    """
    calls = call_log(spark, root).select("dest_group", "radio_id", utc_date("time").alias("call_date"))
    known = _stored(spark, target).groupBy("call_date").agg(F.sum("n_calls").alias("known"))
    counts = calls.groupBy("call_date").agg(F.count("*").alias("n"))
    changed = [r.call_date for r in counts.join(known, "call_date", "left").filter("known is null or n <> known").collect()]
    if changed:
        summaries = (
            calls.filter(F.col("call_date").isin(changed))
            .groupBy("call_date", talkgroup("dest_group").alias("talkgroup"))
            .agg(F.count("*").alias("n_calls"), F.theta_sketch_agg(known_radio(), SKETCH_BITS).alias("radios"))
        )
        publish_version(spark, target, summaries.write.parquet)
    return len(changed)


def audience_change(summaries: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Compare two periods (first and last date, both included) of daily summaries."""
    days = F.col("call_date")
    periods = [days.between(*[F.to_date(F.lit(d)) for d in period]) for period in (before, after)]
    none = F.lit(None).cast("binary")
    sides = summaries.filter(periods[0] | periods[1]).groupBy("talkgroup").agg(
        *[F.coalesce(F.sum(F.when(p, F.col("n_calls"))), F.lit(0)).cast("long").alias(n) for p, n in zip(periods, ("n_calls_before", "n_calls_after"))],
        *[F.theta_union_agg(F.when(p, F.col("radios")).otherwise(none), SKETCH_BITS).alias(n) for p, n in zip(periods, ("was", "now"))],
    )

    def size(sketch):
        return F.theta_sketch_estimate(sketch).cast("double")

    return sides.select(
        "talkgroup",
        "n_calls_before",
        "n_calls_after",
        size(F.theta_difference("now", "was")).alias("gained"),
        size(F.theta_difference("was", "now")).alias("lost"),
        size(F.theta_intersection("was", "now")).alias("kept"),
    )


def talkgroup_audience_change(
    spark: SparkSession, root: str, before: tuple[str, str], after: tuple[str, str], target: str | None = None
) -> DataFrame:
    """Radios that each talkgroup gained, lost and kept between two periods, estimated, with
    the exact numbers of calls. ``target`` keeps the daily summaries from one run to the next."""
    target = target or f"{sources.work_root(spark)}/audience"
    refresh_audience(spark, root, target)
    return audience_change(_stored(spark, target), before, after)
