"""Activity credited to the operator that a radio belonged to at the time of the call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolog.operators.views import utc_date
from radiolog.plans.patterns import call_length
from radiolog.plans.tables import call_log, id_history


def callsign_periods(history: DataFrame) -> DataFrame:
    """The time from which, and before which, each registry version of a radio holds. Of
    versions with one time, the one with the largest id holds; the last one has no end."""
    order = Window.partitionBy("radio_id").orderBy("updated_ts", "id")
    callsign = F.nullif(F.upper("callsign"), F.lit(""))
    return history.select(
        "radio_id", callsign.alias("callsign"), F.col("updated_ts").alias("from"), F.lead("updated_ts").over(order).alias("until")
    )


def operator_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Calls, radios, airtime and last call per UTC month and callsign. A later change of the
    registry does not move earlier calls to another operator; calls of radios without a
    callsign at that time are counted under null.

    A call falls into one period of its radio at most, so the join keeps the number of calls,
    and they are added up by radio before any distinct count.
    """
    calls = call_log(spark, root).filter("radio_id > 0").select("radio_id", "time", call_length().alias("length"))
    periods = callsign_periods(id_history(spark, root)).withColumnRenamed("radio_id", "owned")
    then = (F.col("radio_id") == F.col("owned")) & (F.col("time") >= F.col("from")) & (F.col("until").isNull() | (F.col("time") < F.col("until")))
    month = F.trunc(utc_date("time"), "month")
    per_radio = calls.join(periods, then, "left").groupBy(month.alias("month"), "callsign", "radio_id").agg(
        F.count("*").alias("n"), F.sum("length").alias("length"), F.max("time").alias("last_heard")
    )
    return per_radio.groupBy("month", "callsign").agg(
        F.sum("n").alias("n_calls"),
        F.count("*").alias("n_radios"),
        (F.sum("length") / 1_000_000).alias("airtime"),
        F.max("last_heard").alias("last_heard"),
    )


# The same in DuckDB: the newest version at or before each call.
OPERATOR_ACTIVITY_MONTHLY_SQL = """
WITH calls AS (SELECT row_number() OVER () AS n, radio_id, time,
  CASE WHEN lower(CAST(duration AS VARCHAR)) <> 'nan' AND duration BETWEEN 0 AND 86400
       THEN CAST(round(CAST(duration AS DOUBLE) * 1000) AS BIGINT) ELSE 0 END AS millis FROM call_log WHERE radio_id > 0),
credited AS (SELECT c.*, nullif(upper(h.callsign), '') AS callsign
  FROM calls c LEFT JOIN id_history h ON h.radio_id = c.radio_id AND h.updated_ts <= c.time
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY h.updated_ts DESC NULLS LAST, h.id DESC NULLS LAST) = 1)
SELECT CAST(date_trunc('month', time) AS DATE) AS month, callsign, count(*) AS n_calls, count(DISTINCT radio_id) AS n_radios,
       sum(millis) / 1e3 AS airtime, max(time) AS last_heard
FROM credited GROUP BY ALL
"""
