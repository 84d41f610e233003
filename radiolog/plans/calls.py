"""Jobs over the stored call log: activity per talkgroup, radio, repeater, site,
bridge and day, recent-call listings and the partitioned call table.

Talkgroups are derived from ``dest_group`` with a regular expression and twelve
replacements. Where the aggregate allows it, calls are first reduced per raw
``dest_group`` (a few hundred distinct values) and the name is derived once per
value rather than once per call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolog import schemas, sources
from radiolog.functions import talkgroup
from radiolog.operators.views import current_users, utc_date
from radiolog.plans import params
from radiolog.plans.tables import call_log, id_history, known_radio
from radiolog.sinks import checkpoint_dir, newest_version, publish_version

FEED_TIME_ZONE = "America/Los_Angeles"


def in_window(spark: SparkSession, root: str, as_of=None, since=None) -> DataFrame:
    """Calls with ``time`` strictly after ``as_of - since`` (default 2 days).

    There is no upper bound: calls dated after ``as_of`` count. The bound is a
    literal, so the filter is pushed into the Parquet scan. When the calls are
    stored as the call table partitioned by UTC ``call_date``, the equivalent
    date bound is added as well, so only the days in the window are listed and
    read (Spark does not derive a partition filter from a ``time`` filter).
    """
    start = params.window_start_micros(spark, as_of, since, "2 days")
    calls = call_log(spark, root)
    cond = F.col("time") > F.timestamp_micros(F.lit(start))
    if "call_date" in calls.columns:
        first_day = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)
        cond = cond & (F.col("call_date") >= F.lit(first_day.date()))
    return calls.filter(cond)


def talkgroup_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw destination with its talkgroup and number of calls."""
    per_dest = call_log(spark, root).groupBy("dest_group").agg(F.count(F.lit(1)).alias("n_calls"))
    return per_dest.select("dest_group", talkgroup("dest_group").alias("talkgroup"), "n_calls")


def talkgroup_activity(spark: SparkSession, root: str, as_of=None, since=None) -> DataFrame:
    """Calls and last activity per talkgroup in the recent window, newest first."""
    per_dest = in_window(spark, root, as_of, since).groupBy("dest_group").agg(
        F.max("time").alias("last_heard"), F.count(F.lit(1)).alias("n")
    )
    per_group = per_dest.groupBy(talkgroup("dest_group").alias("talkgroup")).agg(
        F.max("last_heard").alias("last_heard"), F.sum("n").alias("n_calls")
    )
    return per_group.select("last_heard", "n_calls", "talkgroup").orderBy(F.desc("last_heard"), "talkgroup")


def _recent(spark: SparkSession, root: str, as_of=None, since=None) -> DataFrame:
    return in_window(spark, root, as_of, since).select(
        "time", "duration", "source_peer", "source_radio", "dest_group", talkgroup("dest_group").alias("talkgroup"), "radio_id"
    )


_RECENT_ORDER = ["time", "source_peer", "source_radio", "dest_group"]
_RECENT_COLUMNS = ["time", "duration", "source_peer", "talkgroup", "radio_id"]


def recent_calls(spark: SparkSession, root: str, as_of=None, since=None) -> DataFrame:
    """All calls of the recent window, oldest first (ties by the call key)."""
    return _recent(spark, root, as_of, since).orderBy(*_RECENT_ORDER).select(*_RECENT_COLUMNS)


def talkgroup_calls(spark: SparkSession, root: str, talkgroup_name: str, as_of=None, since=None) -> DataFrame:
    """Recent calls of one talkgroup, compared lower-cased on both sides.

    The argument is not itself passed through the talkgroup rule."""
    wanted = F.lower(F.lit(talkgroup_name))
    rows = _recent(spark, root, as_of, since).filter(F.lower("talkgroup") == wanted)
    return rows.orderBy(*_RECENT_ORDER).select(*_RECENT_COLUMNS)


def recent_calls_with_users(spark: SparkSession, root: str, as_of=None, since=None) -> DataFrame:
    """Recent calls with the caller's current callsign and name (null when the
    radio is unknown or unregistered); exactly one row per call."""
    users = current_users(id_history(spark, root)).select("radio_id", "callsign", "name")
    rows = _recent(spark, root, as_of, since).join(users, on="radio_id", how="left")
    unknown = F.col("radio_id") == -1
    return rows.orderBy(*_RECENT_ORDER).select(
        *_RECENT_COLUMNS,
        F.when(~unknown, F.col("callsign")).alias("callsign"),
        F.when(~unknown, F.col("name")).alias("name"),
    )


def calls_by_radio(spark: SparkSession, root: str, radio_id: int, limit: int = 100) -> DataFrame:
    """The newest ``limit`` calls of one registered radio over all time.

    Empty when the radio has no registration. Both sides are filtered on the
    radio before the semi-join, and the top-k runs per partition before merging.
    """
    registered = id_history(spark, root).filter(F.col("radio_id") == radio_id).select("radio_id").distinct()
    calls = call_log(spark, root).filter(F.col("radio_id") == radio_id)
    rows = calls.join(registered, on="radio_id", how="left_semi")
    top = rows.orderBy(F.desc("time"), "source_peer", "source_radio", "dest_group").limit(int(limit))
    return top.select("time", "duration", "source_peer", "dest_group", "radio_id")


def radio_activity(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history profile per radio (``-1`` as one group): calls, first and
    last heard, distinct talkgroups and airtime in seconds."""
    per_dest = call_log(spark, root).groupBy("radio_id", "dest_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("time").alias("first_heard"),
        F.max("time").alias("last_heard"),
        F.sum(F.col("duration").cast("double")).alias("airtime"),
    )
    return per_dest.groupBy("radio_id").agg(
        F.sum("n").alias("n_calls"),
        F.min("first_heard").alias("first_heard"),
        F.max("last_heard").alias("last_heard"),
        F.count_distinct(talkgroup("dest_group")).alias("n_talkgroups"),
        F.sum("airtime").alias("airtime"),
    )


def bridge_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Calls and distinct known radios per reporting bridge and UTC day."""
    calls = call_log(spark, root)
    return calls.groupBy("cbridge", utc_date("time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_distinct(known_radio()).alias("n_radios")
    )


def site_signal_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per site: calls, readable RSSI count, mean and minimum, and mean loss.
    NaN readings (text with no number) are left out of the statistics."""
    rssi = F.when(~F.isnan("rssi"), F.col("rssi"))
    loss = F.when(~F.isnan("loss_rate"), F.col("loss_rate"))
    return call_log(spark, root).groupBy("site").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(rssi).alias("n_rssi"),
        F.avg(rssi).alias("avg_rssi"),
        F.min(rssi).alias("min_rssi"),
        F.avg(loss).alias("avg_loss"),
    )


def top_talkers(spark: SparkSession, root: str, as_of=None, since=None, k: int = 10) -> DataFrame:
    """The ``k`` radios with most calls in the recent window, with current callsign."""
    counts = (
        in_window(spark, root, as_of, since)
        .filter(F.col("radio_id") > 0)
        .groupBy("radio_id")
        .agg(F.count(F.lit(1)).alias("n_calls"))
    )
    top = counts.orderBy(F.desc("n_calls"), "radio_id").limit(int(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_calls"), "radio_id")))
    users = current_users(id_history(spark, root)).select("radio_id", "callsign")
    return (
        ranked.join(users, on="radio_id", how="left")
        .select(F.col("rank").cast("int"), "radio_id", "n_calls", "callsign")
        .orderBy("rank")
    )


def talkgroup_radios(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct known radios and calls per talkgroup over the whole history."""
    pairs = call_log(spark, root).groupBy("dest_group", "radio_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(talkgroup("dest_group").alias("talkgroup")).agg(
        F.count_distinct(known_radio()).alias("n_radios"), F.sum("n").alias("n_calls")
    )


# Sketch sizes (log2 of the register count) of the approximate distinct counts: a
# relative standard error of about 0.8% and 0.4%.
TALKGROUP_SKETCH_LG_K = 14
DAILY_SKETCH_LG_K = 16


def talkgroup_radios_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct known radios per talkgroup, and exact calls.

    One mergeable HLL sketch per raw destination is unioned per talkgroup, so the
    rows never need a shuffle by radio. Small groups are counted exactly.
    """
    per_dest = call_log(spark, root).groupBy("dest_group").agg(
        F.hll_sketch_agg(known_radio(), TALKGROUP_SKETCH_LG_K).alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    per_group = per_dest.groupBy(talkgroup("dest_group").alias("talkgroup")).agg(
        F.hll_union_agg("sketch").alias("sketch"), F.sum("n").alias("n_calls")
    )
    return per_group.select(
        "talkgroup", F.hll_sketch_estimate("sketch").cast("double").alias("n_radios_est"), "n_calls"
    )


def daily_active_radios_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct known radios per UTC day, with exact call counts."""
    calls = call_log(spark, root)
    per_day = calls.groupBy(utc_date("time").alias("call_date")).agg(
        F.hll_sketch_agg(known_radio(), DAILY_SKETCH_LG_K).alias("sketch"), F.count(F.lit(1)).alias("n_calls")
    )
    return per_day.select("call_date", F.hll_sketch_estimate("sketch").cast("double").alias("n_radios_est"), "n_calls")


# Accuracy of the quantile sketch: ranks are off by at most 1/accuracy of the count.
QUANTILE_ACCURACY = 1000


def call_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile duration per talkgroup, exact counts."""
    calls = call_log(spark, root).select(talkgroup("dest_group").alias("talkgroup"), F.col("duration").cast("double").alias("d"))
    q = F.percentile_approx("d", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = calls.groupBy("talkgroup").agg(F.count(F.lit(1)).alias("n_calls"), q.alias("q"))
    return agg.select("talkgroup", "n_calls", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def peer_activity(spark: SparkSession, root: str, as_of=None, since=None) -> DataFrame:
    """Per repeater ID in the recent window: calls, distinct known radios, last
    activity and distinct peer labels (``-1`` as one group)."""
    return in_window(spark, root, as_of, since).groupBy("peer_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct(known_radio()).alias("n_radios"),
        F.max("time").alias("last_heard"),
        F.count_distinct("source_peer").alias("n_labels"),
    )


def talkgroup_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Calls, distinct known radios and last activity per UTC day and talkgroup."""
    calls = call_log(spark, root)
    pre = calls.groupBy(utc_date("time").alias("call_date"), "dest_group", "radio_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("time").alias("last_heard")
    )
    return pre.groupBy("call_date", talkgroup("dest_group").alias("talkgroup")).agg(
        F.sum("n").alias("n_calls"),
        F.count_distinct(known_radio()).alias("n_radios"),
        F.max("last_heard").alias("last_heard"),
    )


def _one_year_back(ts, tz: str) -> F.Column:
    """The same local wall-clock time one calendar year earlier, in zone ``tz``
    (29 February goes to 28 February)."""
    wall = F.unix_micros(F.from_utc_timestamp(ts, tz))
    days = F.floor(wall / F.lit(86_400_000_000)).cast("int")
    micros_of_day = wall - days.cast("long") * F.lit(86_400_000_000)
    day = F.add_months(F.date_from_unix_date(days), -12)
    seconds = (micros_of_day % F.lit(60_000_000)) / F.lit(1_000_000)
    return F.try_make_timestamp(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (micros_of_day / F.lit(3_600_000_000)).cast("int"),
        ((micros_of_day / F.lit(60_000_000)) % 60).cast("int"),
        seconds.cast("decimal(16,6)"),
        F.lit(tz),
    )


def future_dated_calls(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stored calls dated after ``as_of``, with ``time_back``: the same local time a
    year earlier, the likely true time when the feed's year-less time was guessed wrong."""
    calls = call_log(spark, root).filter(F.col("time") > params.instant(as_of))
    return calls.select(
        "id", "time", "radio_id", "dest_group", "cbridge", _one_year_back(F.col("time"), FEED_TIME_ZONE).alias("time_back")
    )


def year_ahead_repairs(calls: DataFrame, as_of=None) -> DataFrame:
    """Calls dated after ``as_of`` whose time a year back is not, with that time, and
    whether moving them there would repeat a call: one that is dated right, or a misdated
    one with a smaller id. Those are dropped."""
    end = params.instant(as_of)
    back = _one_year_back(F.col("time"), FEED_TIME_ZONE)
    ahead = calls.filter(F.col("time") > end).withColumn("new_time", back).filter(F.col("new_time") <= end)
    place = ["new_time", *schemas.CALL_KEY[1:]]
    moved = ahead.select("id", F.col("time").alias("old_time"), *place)
    # A misdated call lies after as_of and every new time does not, so calls up to then are dated right.
    right = calls.filter(F.col("time") <= end).filter(sources.tables.in_span("time", sources.tables.time_span(moved, "new_time")))
    taken = right.select(F.col("time").alias("new_time"), *place[1:], F.lit(True).alias("taken")).distinct()
    first = F.min("id").over(Window.partitionBy(*place))
    return moved.withColumn("first", first).join(taken, place, "left").select(
        "id", "old_time", "new_time", (F.col("taken").isNotNull() | (F.col("id") > F.col("first"))).alias("dropped")
    )


def repair_year_ahead_calls(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Write the stored calls with those that the feed's year-less times put a year ahead
    moved back, or dropped where that repeats a call; return one row for each of them.

    The repaired table is a new version under ``target`` (see :func:`read_repaired_calls`),
    published once it is whole. Repairing it again changes nothing."""
    checkpoint_dir(spark)
    calls = call_log(spark, root)
    repairs = year_ahead_repairs(calls, as_of).checkpoint(eager=True)
    ahead = calls.filter(F.col("time") > params.instant(as_of)).join(repairs.select("id", "new_time", "dropped"), "id", "left")
    kept = ahead.filter(~F.coalesce("dropped", F.lit(False))).withColumn("time", F.coalesce("new_time", "time"))
    repaired = calls.filter(F.col("time") <= params.instant(as_of)).unionByName(kept.select(*calls.columns))
    publish_version(spark, target or f"{sources.work_root(spark)}/call_log", repaired.write.parquet)
    return repairs


def read_repaired_calls(spark: SparkSession, target: str) -> DataFrame:
    """The newest version written by :func:`repair_year_ahead_calls`."""
    return sources.read_call_log(spark, newest_version(spark, target) or f"{target.rstrip('/')}/version=none")


def unregistered_heard_radios(spark: SparkSession, root: str) -> DataFrame:
    """Known radios heard in calls that have no row at all in the registry history."""
    heard = call_log(spark, root).filter(F.col("radio_id") > 0).groupBy("radio_id").agg(
        F.count(F.lit(1)).alias("n_calls"), F.min("time").alias("first_heard"), F.max("time").alias("last_heard")
    )
    registered = id_history(spark, root).select("radio_id")
    return heard.join(registered, on="radio_id", how="left_anti")


def talkgroup_hourly_profile(spark: SparkSession, root: str, tz: str = FEED_TIME_ZONE) -> DataFrame:
    """Calls, distinct known radios and airtime per talkgroup and local hour of day
    (0-23 in ``tz``) over the whole history: when each channel is busy."""
    wall = F.unix_micros(F.from_utc_timestamp("time", tz))
    hour = (F.floor(wall / F.lit(3_600_000_000)) % 24).cast("int")
    pre = call_log(spark, root).groupBy("dest_group", hour.alias("local_hour"), "radio_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("duration").cast("double")).alias("a")
    )
    return pre.groupBy(talkgroup("dest_group").alias("talkgroup"), "local_hour").agg(
        F.sum("n").alias("n_calls"),
        F.count_distinct(known_radio()).alias("n_radios"),
        F.sum("a").alias("airtime"),
    )


def radio_roaming(spark: SparkSession, root: str) -> DataFrame:
    """Known radios heard through more than one repeater on a UTC day, with the
    repeater IDs (ascending): mobile users moving across the network.

    Calls are first reduced to distinct (radio, day, repeater) triples, so a busy
    radio contributes one row per repeater and day however many calls it makes."""
    triples = (
        call_log(spark, root)
        .filter(F.col("radio_id") > 0)
        .select("radio_id", utc_date("time").alias("call_date"), "peer_id")
        .distinct()
    )
    per_day = triples.groupBy("radio_id", "call_date").agg(
        F.count(F.lit(1)).alias("n_peers"), F.array_sort(F.collect_list("peer_id")).alias("peer_ids")
    )
    return per_day.filter(F.col("n_peers") > 1)


def call_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored calls as rows of the call table: no insertion id, the derived talkgroup and
    the UTC ``call_date``."""
    return call_log(spark, root).select(
        *[c for c in schemas.CALL_COLUMNS if c not in ("talkgroup", "call_date")],
        talkgroup("dest_group").alias("talkgroup"),
        utc_date("time").alias("call_date"),
    ).select(*schemas.CALL_COLUMNS)


def materialize_call_table(spark: SparkSession, root: str, target: str | None = None, where: Column | None = None) -> DataFrame:
    """Rewrite the stored calls, or those that meet ``where``, as the call table
    (:func:`call_table_rows`), partitioned by ``call_date``.

    Each run publishes a new ``version=<UTC stamp>`` folder under ``target``, once it is
    written whole, and returns it; readers take the newest version (:func:`read_call_table`), so a
    rerun replaces the table for readers without deleting anything, and rows are
    never doubled. Rows are rebalanced on ``call_date``: adaptive execution splits
    a day that is too large for one writer into pieces of the advisory size and
    merges small days, without a sampling pass over the input. Each file is sorted
    by ``radio_id`` so Parquet statistics skip files for single-radio lookups.
    """
    target = target or f"{sources.work_root(spark)}/calls"
    calls = call_table_rows(spark, root)
    calls = calls if where is None else calls.filter(where)
    rows = calls.hint("rebalance", "call_date").sortWithinPartitions("call_date", "radio_id", "time")
    publish_version(spark, target, rows.write.partitionBy("call_date").parquet)
    return read_call_table(spark, target)


def read_call_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of a call table written by :func:`materialize_call_table`."""
    folder = newest_version(spark, target)
    return sources.read_calls(spark, folder or f"{target.rstrip('/')}/version=none")


# Reference SQL (DuckDB) of the jobs above, over views named after the tables.
# ``{start}`` is the window's lower bound and ``{as_of}`` a reference instant, both
# as UTC text; the talkgroup rule is spliced in as ``{tg}``.

TALKGROUP_NAMES_SQL = """
SELECT dest_group, {tg} AS talkgroup, count(*) AS n_calls FROM call_log GROUP BY dest_group
"""

TALKGROUP_ACTIVITY_SQL = """
SELECT max(time) AS last_heard, count(*) AS n_calls, {tg} AS talkgroup
FROM call_log WHERE time > TIMESTAMPTZ '{start}+00'
GROUP BY talkgroup ORDER BY last_heard DESC, talkgroup
"""

RECENT_CALLS_SQL = """
SELECT time, duration, source_peer, {tg} AS talkgroup, radio_id
FROM call_log WHERE time > TIMESTAMPTZ '{start}+00'
ORDER BY time, source_peer, source_radio, dest_group
"""

TALKGROUP_CALLS_SQL = """
SELECT time, duration, source_peer, {tg} AS talkgroup, radio_id
FROM call_log WHERE time > TIMESTAMPTZ '{start}+00' AND lower({tg}) = lower('{talkgroup}')
ORDER BY time, source_peer, source_radio, dest_group
"""

CURRENT_USERS_CTE = """
current_users AS (
  SELECT radio_id, callsign, name, surname, city, state, country, remarks, updated_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY radio_id ORDER BY updated_ts DESC, id DESC) AS rn
        FROM id_history) WHERE rn = 1)
"""

RECENT_CALLS_WITH_USERS_SQL = """
WITH {current_users}
SELECT c.time, c.duration, c.source_peer, {tg_c} AS talkgroup, c.radio_id,
       CASE WHEN c.radio_id <> -1 THEN u.callsign END AS callsign,
       CASE WHEN c.radio_id <> -1 THEN u.name END AS name
FROM call_log c LEFT JOIN current_users u ON c.radio_id = u.radio_id
WHERE c.time > TIMESTAMPTZ '{start}+00'
ORDER BY c.time, c.source_peer, c.source_radio, c.dest_group
"""

CALLS_BY_RADIO_SQL = """
SELECT time, duration, source_peer, dest_group, radio_id FROM call_log
WHERE radio_id = {radio_id} AND radio_id IN (SELECT radio_id FROM id_history)
ORDER BY time DESC, source_peer, source_radio, dest_group LIMIT {limit}
"""

RADIO_ACTIVITY_SQL = """
SELECT radio_id, count(*) AS n_calls, min(time) AS first_heard, max(time) AS last_heard,
       count(DISTINCT {tg}) AS n_talkgroups, sum(duration::DOUBLE) AS airtime
FROM call_log GROUP BY radio_id
"""

BRIDGE_DAILY_VOLUME_SQL = """
SELECT cbridge, CAST(time AT TIME ZONE 'UTC' AS DATE) AS call_date, count(*) AS n_calls,
       count(DISTINCT CASE WHEN radio_id > 0 THEN radio_id END) AS n_radios
FROM call_log GROUP BY ALL
"""

SITE_SIGNAL_QUALITY_SQL = """
SELECT site, count(*) AS n_calls, count(r) AS n_rssi, avg(r) AS avg_rssi, min(r) AS min_rssi, avg(l) AS avg_loss
FROM (SELECT site, CASE WHEN lower(CAST(rssi AS VARCHAR)) = 'nan' THEN NULL ELSE rssi END AS r,
             CASE WHEN lower(CAST(loss_rate AS VARCHAR)) = 'nan' THEN NULL ELSE loss_rate END AS l FROM call_log)
GROUP BY site
"""

TOP_TALKERS_SQL = """
WITH {current_users},
counts AS (SELECT radio_id, count(*) AS n_calls FROM call_log
           WHERE time > TIMESTAMPTZ '{start}+00' AND radio_id > 0 GROUP BY radio_id),
ranked AS (SELECT radio_id, n_calls, row_number() OVER (ORDER BY n_calls DESC, radio_id) AS rank FROM counts)
SELECT CAST(r.rank AS INTEGER) AS rank, r.radio_id, r.n_calls, u.callsign
FROM ranked r LEFT JOIN current_users u ON r.radio_id = u.radio_id
WHERE r.rank <= 10 ORDER BY r.rank
"""

TALKGROUP_RADIOS_SQL = """
SELECT {tg} AS talkgroup, count(DISTINCT CASE WHEN radio_id > 0 THEN radio_id END) AS n_radios,
       count(*) AS n_calls
FROM call_log GROUP BY talkgroup
"""

PEER_ACTIVITY_SQL = """
SELECT peer_id, count(*) AS n_calls, count(DISTINCT CASE WHEN radio_id > 0 THEN radio_id END) AS n_radios,
       max(time) AS last_heard, count(DISTINCT source_peer) AS n_labels
FROM call_log WHERE time > TIMESTAMPTZ '{start}+00' GROUP BY peer_id
"""

TALKGROUP_ACTIVITY_DAILY_SQL = """
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS call_date, {tg} AS talkgroup, count(*) AS n_calls,
       count(DISTINCT CASE WHEN radio_id > 0 THEN radio_id END) AS n_radios, max(time) AS last_heard
FROM call_log GROUP BY ALL
"""

FUTURE_DATED_CALLS_SQL = """
SELECT id, time, radio_id, dest_group, cbridge,
       ((time AT TIME ZONE 'America/Los_Angeles') - INTERVAL 1 YEAR) AT TIME ZONE 'America/Los_Angeles' AS time_back
FROM call_log WHERE time > TIMESTAMPTZ '{as_of}+00'
"""

REPAIR_YEAR_AHEAD_CALLS_SQL = """
WITH backs AS (SELECT *, ((time AT TIME ZONE 'America/Los_Angeles') - INTERVAL 1 YEAR) AT TIME ZONE 'America/Los_Angeles' AS new_time
               FROM call_log WHERE time > TIMESTAMPTZ '{as_of}+00'),
ahead AS (SELECT * FROM backs WHERE new_time <= TIMESTAMPTZ '{as_of}+00')
SELECT id, time AS old_time, new_time,
       EXISTS (SELECT 1 FROM call_log c WHERE c.time = a.new_time AND c.source_peer = a.source_peer
               AND c.source_radio = a.source_radio AND c.dest_group = a.dest_group)
       OR id > min(id) OVER (PARTITION BY new_time, source_peer, source_radio, dest_group) AS dropped
FROM ahead a
"""

UNREGISTERED_HEARD_RADIOS_SQL = """
SELECT radio_id, count(*) AS n_calls, min(time) AS first_heard, max(time) AS last_heard
FROM call_log WHERE radio_id > 0 AND radio_id NOT IN (SELECT radio_id FROM id_history)
GROUP BY radio_id
"""

TALKGROUP_HOURLY_PROFILE_SQL = """
SELECT {tg} AS talkgroup, CAST(hour(time AT TIME ZONE 'America/Los_Angeles') AS INTEGER) AS local_hour,
       count(*) AS n_calls, count(DISTINCT CASE WHEN radio_id > 0 THEN radio_id END) AS n_radios,
       sum(duration::DOUBLE) AS airtime
FROM call_log GROUP BY ALL
"""

RADIO_ROAMING_SQL = """
SELECT radio_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS call_date, count(DISTINCT peer_id) AS n_peers,
       list(DISTINCT peer_id ORDER BY peer_id) AS peer_ids
FROM call_log WHERE radio_id > 0 GROUP BY ALL HAVING count(DISTINCT peer_id) > 1
"""

MATERIALIZE_CALL_TABLE_SQL = """
SELECT time, duration, source_peer, peer_id, source_radio, radio_id, dest_group, {tg} AS talkgroup,
       site, rssi, loss_rate, cbridge, CAST(time AT TIME ZONE 'UTC' AS DATE) AS call_date
FROM call_log
"""
