"""Lasting changes of signal strength at each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolog.operators.views import utc_date
from radiolog.plans.tables import call_log
from radiolog.sinks import checkpoint_dir


def _divided(days: DataFrame, shift: float, span: int) -> DataFrame:
    """Days with the period that each belongs to after dividing every period once, if it can
    be divided. Running sums give the mean on both sides of every date at once."""
    period = Window.partitionBy("site", "period")
    earlier = period.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "*",
        *[F.sum(c).over(earlier).alias(f"{c}_a") for c in ("n", "total")],
        *[F.sum(c).over(period).alias(f"{c}_all") for c in ("n", "total")],
        F.count("*").over(earlier).alias("days_a"),
        F.count("*").over(period).alias("days_all"),
    )
    a, b = F.col("n_a"), F.col("n_all") - F.col("n_a")
    change = F.col("total_a") / a - (F.col("total_all") - F.col("total_a")) / b
    possible = (F.col("days_a") >= span) & (F.col("days_all") - F.col("days_a") >= span)
    gain = F.struct((a * b / (a + b) * change * change).alias("gain"), (-F.unix_date("date")).alias("early"), F.abs(change).alias("change"), "date")
    best = sums.withColumn("best", F.max(F.when(possible, gain)).over(period))
    later = (F.col("best.change") >= shift) & (F.col("date") >= F.col("best.date"))
    return best.select("site", "date", "n", "total", F.when(later, F.col("best.date")).otherwise(F.col("period")).alias("period"))


def site_signal_periods(spark: SparkSession, root: str, shift: float = 3.0, span: int = 14) -> DataFrame:
    """Periods of steady signal strength per site, whose limits show lasting changes.

    A site's readings are divided before the date where the means of both sides explain most
    of their variance, if these differ by ``shift`` dB and both sides have ``span`` dates;
    then each side is treated likewise. Calls are summed up by site and date first, so each
    round reads one row for each, and there are as many rounds as divisions lie within each
    other.
    """
    checkpoint_dir(spark)
    readings = call_log(spark, root).filter(F.abs("rssi") < float("inf"))
    days = readings.groupBy("site", utc_date("time").alias("date")).agg(F.count("*").alias("n"), F.sum("rssi").alias("total"))
    days = days.withColumn("period", F.lit(None).cast("date")).checkpoint(eager=True)
    periods = 0
    while (found := days.select("site", "period").distinct().count()) > periods:
        periods = found
        days = _divided(days, shift, max(1, span)).checkpoint(eager=True)
    return days.groupBy("site", "period").agg(
        F.min("date").alias("from_date"),
        F.max("date").alias("to_date"),
        F.sum("n").alias("n_readings"),
        (F.sum("total") / F.sum("n")).alias("mean_rssi"),
    ).drop("period")
