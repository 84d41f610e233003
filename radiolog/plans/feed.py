"""Jobs over the captured feed: decoding, validation, feed health and ingest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolog import schemas, sources
from radiolog.functions import dmr_id, leading_number, loss_rate_value, parse_int32, whole_number, with_call_time
from radiolog.operators import frames as fr
from radiolog.operators.views import utc_date
from radiolog.plans import params
from radiolog.plans.tables import call_log, cursor_log, frames
from radiolog.sinks import checkpoint_dir, exists


def frame_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every captured response, with its raw field texts."""
    return fr.frame_records(frames(spark, root))


def call_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Frames rejected whole and finished calls rejected one by one, with reasons."""
    return fr.call_rejects(frames(spark, root))


def decoded_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted finished call delivery, typed, before de-duplication."""
    return fr.decoded_calls(frames(spark, root))


def frame_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active and finished record counts per accepted frame row."""
    return fr.frame_activity(frames(spark, root))


def call_times(spark: SparkSession, root: str) -> DataFrame:
    """Distinct call time texts of finished records with their UTC instants,
    without and with the year roll-back."""
    recs = fr.records(fr.accepted_frames(fr.split_frames(frames(spark, root))), ("done",))
    pairs = recs.select("fetched_at", "f_time").distinct()
    return with_call_time(pairs, "f_time", "fetched_at", "time", rolled_name="time_rolled")


def dmr_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct peer or radio label of the feed with the ID read from it."""
    recs = fr.records(fr.split_frames(frames(spark, root)))
    labels = recs.select(F.explode(F.array("f_source_peer", "f_source_radio")).alias("label")).filter(
        F.col("label").isNotNull()
    )
    return labels.distinct().select("label", dmr_id("label").alias("dmr_id"))


def signal_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct duration, RSSI and loss text of finished records with its value."""
    recs = fr.records(fr.split_frames(frames(spark, root)), ("done",))
    texts = recs.select(
        F.explode(
            F.array(
                F.struct(F.lit("duration").alias("field"), F.col("f_duration").alias("text")),
                F.struct(F.lit("rssi").alias("field"), F.col("f_rssi").alias("text")),
                F.struct(F.lit("loss_rate").alias("field"), F.col("f_loss_rate").alias("text")),
            )
        ).alias("t")
    ).select("t.field", "t.text").filter(F.col("text").isNotNull()).distinct()
    value = (
        F.when(F.col("field") == "duration", whole_number("text").cast("double"))
        .when(F.col("field") == "rssi", leading_number("text"))
        .otherwise(loss_rate_value("text"))
    )
    return texts.select("field", "text", value.alias("value"))


def ingest_log_rows_of(frames_df: DataFrame) -> DataFrame:
    """Cursor rows for accepted frames with finished calls and an int32 cursor."""
    act = fr.frame_activity(frames_df)
    cursor = parse_int32("update_number")
    return act.filter((F.col("n_done") > 0) & cursor.isNotNull()).select(
        "cbridge", F.col("fetched_at").alias("time"), cursor.alias("update_number")
    )


def ingest_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cursor log rows an ingest of the captured frames appends."""
    return ingest_log_rows_of(frames(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected frames and calls per bridge and reason, with the latest capture."""
    return fr.call_rejects(frames(spark, root)).groupBy("cbridge", "reason").agg(
        F.count(F.lit(1)).alias("n_rejects"), F.max("fetched_at").alias("last_fetched_at")
    )


def duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Call keys delivered more than once: deliveries, bridges, first capture and
    distinct durations."""
    calls = fr.decoded_calls(frames(spark, root))
    agg = calls.groupBy(*schemas.CALL_KEY).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.size(F.collect_set("cbridge")).cast("long").alias("n_bridges"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.size(F.collect_set("duration")).cast("long").alias("n_durations"),
    )
    return agg.filter(F.col("n_deliveries") > 1)


def redelivered_stored_calls(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of calls already stored: how often, and whether the delivered
    durations agree with the stored one.

    The per-key summary of the deliveries is pinned with a reliable checkpoint: it
    is used twice (for the time span to read and for the join), and the join's
    inferred filters on ``time`` then apply to a stored column instead of
    re-running the time conversion. The stored side is read only for the time
    that the deliveries span.
    """
    checkpoint_dir(spark)
    delivered = fr.decoded_calls(frames(spark, root)).groupBy(*schemas.CALL_KEY).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("duration").alias("_dmin"),
        F.max("duration").alias("_dmax"),
    ).checkpoint(eager=True)
    stored = call_log(spark, root)
    stored = stored.filter(sources.tables.in_span("time", sources.tables.time_span(delivered, "time")))
    stored = stored.select(*schemas.CALL_KEY, F.col("duration").alias("stored_duration"), F.col("cbridge").alias("stored_cbridge"))
    both = delivered.join(stored, on=schemas.CALL_KEY, how="inner")
    same = (F.col("_dmin") == F.col("stored_duration")) & (F.col("_dmax") == F.col("stored_duration"))
    return both.select(*schemas.CALL_KEY, "n_deliveries", "stored_duration", same.alias("same_duration"), "stored_cbridge")


_MINUTE = 60_000_000


def feed_gaps(spark: SparkSession, root: str, threshold="10 minutes") -> DataFrame:
    """Periods longer than ``threshold`` in which a bridge delivered no accepted frame.

    Each distinct capture instant is paired with the bridge's previous one. The
    pairing runs windows over (bridge, minute) buckets plus a table of one row per
    bucket, so no window holds all frames of one bridge: window sizes are bounded
    by the capture rate and by elapsed minutes, not by the amount of data.
    """
    from radiolog.operators.ordering import with_previous

    limit_s = params.interval_seconds(spark, threshold, "10 minutes")
    acc = fr.accepted_frames(fr.split_frames(frames(spark, root)))
    times = acc.select("cbridge", "fetched_at").distinct()
    minute = F.floor(F.unix_micros("fetched_at") / F.lit(_MINUTE))
    paired = with_previous(times, ["cbridge"], ["fetched_at"], ["fetched_at"], minute)
    seconds = (F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")).cast("double") / F.lit(1_000_000.0)
    return paired.filter(F.col("prev_fetched_at").isNotNull()).select(
        "cbridge", F.col("prev_fetched_at").alias("gap_start"), F.col("fetched_at").alias("gap_end"), seconds.alias("gap_seconds")
    ).filter(F.col("gap_seconds") > F.lit(limit_s))


def late_deliveries(spark: SparkSession, root: str, threshold="5 minutes") -> DataFrame:
    """Deliveries captured more than ``threshold`` after the call ended."""
    limit_s = params.interval_seconds(spark, threshold, "5 minutes")
    calls = fr.decoded_calls(frames(spark, root))
    lag = (F.unix_micros("fetched_at") - F.unix_micros("time")).cast("double") / F.lit(1_000_000.0) - F.col(
        "duration"
    ).cast("double")
    return calls.select("cbridge", "fetched_at", "pos", "time", "radio_id", lag.alias("lag_seconds")).filter(
        F.col("lag_seconds") > F.lit(limit_s)
    )


def newest_active(frames_df: DataFrame) -> DataFrame:
    """Per bridge, the active records of its newest accepted frame (a grouped
    maximum: partial aggregation keeps one frame per bridge and partition)."""
    acc = fr.accepted_frames(fr.split_frames(frames_df))
    return acc.groupBy("cbridge").agg(F.max(F.struct("fetched_at", "active_records")).alias("f")).select(
        "cbridge", F.col("f.fetched_at").alias("fetched_at"), F.col("f.active_records").alias("active_records")
    )


def explode_active(newest: DataFrame) -> DataFrame:
    """One row per active record of each bridge's newest frame."""
    rows = newest.select("cbridge", "fetched_at", F.posexplode("active_records").alias("pos", "record"))
    pieces = F.split("record", fr.VT, -1)
    f_radio, f_dest = F.get(pieces, 3), F.get(pieces, 4)
    rows = with_call_time(rows.withColumn("f_time", F.get(pieces, 0)), "f_time", "fetched_at", "time")
    return rows.select(
        "cbridge",
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        "time",
        f_radio.alias("source_radio"),
        dmr_id(f_radio).alias("radio_id"),
        f_dest.alias("dest_group"),
    )


def active_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls in progress per bridge, as its newest accepted frame shows them."""
    return explode_active(newest_active(frames(spark, root)))


def latest_cursor(log: DataFrame) -> DataFrame:
    """Per bridge (null as its own group), the update number logged last by time,
    ties to the larger id: where the bridge's feed should resume."""
    return log.groupBy("cbridge").agg(F.max(F.struct("time", "id", "update_number")).alias("c")).select(
        "cbridge", F.col("c.time").alias("time"), F.col("c.update_number").alias("update_number")
    )


def resume_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Per bridge, the update number logged last by time (ties to the larger id)."""
    return latest_cursor(cursor_log(spark, root))


def cursor_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Logged cursor rows whose update number is below the bridge's previous row
    (by time, ties by id): where a bridge's cursor counter restarted. A null
    bridge is its own group."""
    from radiolog.operators.ordering import with_previous

    log = cursor_log(spark, root)
    minute = F.floor(F.unix_micros("time") / F.lit(_MINUTE))
    ordered = with_previous(log, ["cbridge"], ["time", "id"], ["time", "update_number"], minute)
    return ordered.filter(F.col("update_number") < F.col("prev_update_number")).select(
        "cbridge", "time", "update_number", F.col("prev_time").alias("previous_time"),
        F.col("prev_update_number").alias("previous_update_number"),
    )


def poll_resume_check(spark: SparkSession, root: str) -> DataFrame:
    """Per run of the ingest, whether its first poll asked for the cursor that was logged
    last for its bridge before it; a wrong start loses or repeats calls.

    Polls and log rows are put in one order of time, by hour, and each poll takes the
    newest log row before it, so neither side is compared with all of the other."""
    from radiolog.operators.ordering import with_earlier

    polls = sources.read_table(spark, sources.table_path(root, "polls"), schemas.POLLS)
    first = polls.groupBy("run_id").agg(F.min(F.struct("asked_at", "poll_id", "cbridge", "asked_number")).alias("p"))
    log = cursor_log(spark, root).select("cbridge", "time", "update_number").unionByName(ingest_log_rows(spark, root))
    logged = log.filter(F.col("cbridge").isNotNull()).select(
        "cbridge", F.col("time").alias("at"), F.lit(1).alias("kind"), F.struct("time", "update_number").alias("entry")
    )
    asked = first.select(F.col("p.cbridge").alias("cbridge"), F.col("p.asked_at").alias("at"), F.lit(0).alias("kind"), "run_id", "p.asked_number")
    events = logged.unionByName(asked, allowMissingColumns=True)
    hour = F.floor(F.unix_micros("at") / F.lit(60 * _MINUTE))
    events = with_earlier(events, ["cbridge"], hour, {"before": (F.max("entry"), F.max)})
    so_far = F.max("entry").over(Window.partitionBy("cbridge", "_bucket").orderBy("at", "kind"))
    number = F.coalesce(so_far, F.col("before"))["update_number"].cast("long")
    return events.withColumn("logged_number", number).filter("kind = 0").select(
        "run_id", "cbridge", F.col("at").alias("asked_at"), "asked_number", "logged_number",
        F.col("asked_number").eqNullSafe(F.col("logged_number")).alias("agrees"),
    )


def first_copies(decoded: DataFrame) -> DataFrame:
    """One row per call key: the copy with the earliest capture, then the smaller
    bridge, then the smaller position. A grouped minimum over a struct led by
    those columns, so duplicates collapse before the shuffle."""
    value_cols = [c for c in schemas.CALL_COLUMNS if c not in schemas.CALL_KEY and c not in ("call_date", "cbridge")]
    firsts = decoded.groupBy(*schemas.CALL_KEY).agg(
        F.min(F.struct("fetched_at", "cbridge", "pos", *value_cols)).alias("c")
    )
    return firsts.select(
        *[F.col(f"c.{c}").alias(c) if c not in schemas.CALL_KEY else F.col(c) for c in schemas.CALL_COLUMNS if c != "call_date"],
        utc_date("time").alias("call_date"),
    ).select(*schemas.CALL_COLUMNS)


def new_calls(spark: SparkSession, decoded: DataFrame, stored_paths: list[str]) -> DataFrame:
    """Calls of ``decoded`` whose key is not stored at any of ``stored_paths``,
    one copy per key, pinned with a reliable checkpoint.

    The de-duplicated calls are checkpointed once and reused for the list of
    dates (stored keys are read only for those days) and for the anti-join. The
    result is checkpointed too: it is appended to a table the anti-join reads, so
    it must not be recomputed after the append.
    """
    checkpoint_dir(spark)
    firsts = first_copies(decoded).checkpoint(eager=True)
    stored = sources.call_keys(spark, stored_paths, firsts)
    fresh = firsts.join(stored, on=schemas.CALL_KEY, how="left_anti").select(*schemas.CALL_COLUMNS)
    return fresh.checkpoint(eager=True)


def _anti_append(
    spark: SparkSession, rows: DataFrame, path: str, schema, keys: list[str], time_col: str | None = None
) -> DataFrame:
    """Rows not already stored at ``path``, compared null-safely on ``keys``.

    With ``time_col`` (a key column), only stored rows in the time that ``rows``
    span are read, so the comparison does not grow with the table's history.
    """
    if not exists(spark, path):
        return rows
    stored = spark.read.schema(schema).parquet(path)
    if time_col is not None:
        stored = stored.filter(sources.tables.in_span(time_col, sources.tables.time_span(rows, time_col)))
    stored = stored.select(*keys).distinct()
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(stored[k])
        cond = c if cond is None else cond & c
    return rows.join(stored, on=cond, how="left_anti")


def append_calls(spark: SparkSession, decoded: DataFrame, calls_path: str, stored_paths: list[str] = ()) -> DataFrame:
    """Append the calls of ``decoded`` whose key is not yet stored to the call
    table at ``calls_path`` (partitioned by ``call_date``); returns them.

    One copy per key (earliest capture, then bridge, then position); keys stored
    at ``calls_path`` or any of ``stored_paths`` are skipped, so a retry or a rerun
    appends nothing twice.
    """
    fresh = new_calls(spark, decoded, list(stored_paths) + [calls_path])
    fresh.hint("rebalance", "call_date").write.mode("append").partitionBy("call_date").parquet(calls_path)
    return fresh


def ingest_frames_into(
    spark: SparkSession,
    frames_df: DataFrame,
    calls_path: str,
    log_path: str,
    rejects_path: str,
    stored_paths: list[str] = (),
) -> DataFrame:
    """Batch ingest of captured frames; returns the calls appended.

    1. Rejects are appended to the quarantine table.
    2. New calls (keys absent from ``calls_path`` and ``stored_paths``) are pinned by
       a checkpoint, then appended to the call table partitioned by ``call_date``.
    3. Cursor rows are appended after the calls.

    Every append is compared with what its table already holds, so running the job
    again over the same frames, or retrying it after a failure, adds nothing twice.
    The split frames feed all three steps, so they are kept in executor memory
    (spilling to local disk) for the job; a lost executor recomputes its share
    from the input files, which do not change.
    """
    split = fr.split_frames(frames_df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = fr.rejects(split)
        rejects = _anti_append(
            spark, rejects, rejects_path, schemas.CALL_REJECTS, [f.name for f in schemas.CALL_REJECTS.fields], "fetched_at"
        )
        rejects.write.mode("append").parquet(rejects_path)

        fresh = append_calls(spark, fr.decoded_calls_from_split(split), calls_path, stored_paths)

        cursor = parse_int32("update_number")
        log = fr.accepted_frames(split).filter((F.size("done_records") > 0) & cursor.isNotNull()).select(
            "cbridge", F.col("fetched_at").alias("time"), cursor.alias("update_number")
        )
        log = _anti_append(spark, log, log_path, schemas.INGEST_LOG, ["cbridge", "time", "update_number"], "time")
        log.write.mode("append").parquet(log_path)
    finally:
        split.unpersist()
    return fresh


def ingest_frames(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest the data root's captured frames into a call table, with the root's
    ``call_log`` as calls already stored. Writes under ``target`` (by default a
    fresh folder in the shared work area): ``calls``, ``ingest_log`` and
    ``call_rejects``. Returns the calls appended."""
    target = target or sources.work_root(spark)
    return ingest_frames_into(
        spark,
        frames(spark, root),
        f"{target}/calls",
        f"{target}/ingest_log",
        f"{target}/call_rejects",
        [sources.table_path(root, "call_log")],
    )


# Reference SQL (DuckDB) of the jobs above, over views named after the tables.

FRAME_SPLIT_CTE = """
split0 AS (SELECT cbridge, fetched_at, string_split(body, chr(8)) AS p FROM frames WHERE contains(body, chr(8))),
split1 AS (SELECT cbridge, fetched_at, string_split(p[2], chr(9)) AS items,
                  CASE WHEN contains(p[1], '&nbsp;' || chr(11) || ' ' || chr(11)) THEN []::VARCHAR[]
                       ELSE string_split(p[1], chr(9)) END AS act
           FROM split0),
split AS (SELECT cbridge, fetched_at, items[1] AS update_number, act, items[2:] AS done,
                 len(list_filter(act || items[2:], lambda r: len(string_split(r, chr(11))) < 8)) > 0 AS short
          FROM split1),
recs AS (
  SELECT cbridge, fetched_at, update_number, 'active' AS status, CAST(i AS INTEGER) AS pos, act[i + 1] AS rec, short
  FROM split CROSS JOIN LATERAL (SELECT unnest(range(len(act))) AS i)
  UNION ALL
  SELECT cbridge, fetched_at, update_number, 'done' AS status, CAST(i AS INTEGER) AS pos, done[i + 1] AS rec, short
  FROM split CROSS JOIN LATERAL (SELECT unnest(range(len(done))) AS i)),
fields AS (SELECT *, string_split(rec, chr(11)) AS fl FROM recs)
"""

FRAME_RECORDS_SQL = """
WITH {frame_split}
SELECT cbridge, fetched_at, update_number, status, pos, CAST(len(fl) AS INTEGER) AS n_fields,
       fl[1] AS f_time, fl[2] AS f_duration, fl[3] AS f_source_peer, fl[4] AS f_source_radio,
       fl[5] AS f_dest_group, fl[6] AS f_rssi, fl[7] AS f_site, fl[8] AS f_loss_rate
FROM fields
"""

FRAME_ACTIVITY_SQL = """
WITH {frame_split}
SELECT cbridge, fetched_at, update_number, CAST(len(act) AS INTEGER) AS n_active, CAST(len(done) AS INTEGER) AS n_done,
       len(act) > 0 OR len(done) > 0 AS busy
FROM split WHERE NOT short
"""

INGEST_LOG_ROWS_SQL = """
WITH {frame_split}
SELECT cbridge, fetched_at AS time, {cursor} AS update_number
FROM split WHERE NOT short AND len(done) > 0 AND {cursor} IS NOT NULL
"""

DMR_IDS_SQL = """
WITH {frame_split},
labels AS (SELECT DISTINCT unnest([fl[3], fl[4]]) AS label FROM fields)
SELECT label, CASE WHEN regexp_matches(label, '[0-9]{{4,}}')
                   THEN TRY_CAST(regexp_extract(label, '[0-9]{{4,}}', 0) AS INTEGER) ELSE -1 END AS dmr_id
FROM labels WHERE label IS NOT NULL
"""

_WS_SQL = "[\\t\\n\\v\\f\\r \\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}]"
_NUM_SQL = "[+-]?(?:Infinity|(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

SIGNAL_METRICS_SQL = (
    """
WITH {frame_split},
texts AS (SELECT DISTINCT field, text FROM (
            SELECT 'duration' AS field, fl[2] AS text FROM fields WHERE status = 'done'
            UNION ALL SELECT 'rssi', fl[6] FROM fields WHERE status = 'done'
            UNION ALL SELECT 'loss_rate', fl[8] FROM fields WHERE status = 'done') WHERE text IS NOT NULL)
SELECT field, text,
  CASE field
    WHEN 'duration' THEN CAST(TRY_CAST(nullif(regexp_extract(text, '^"""
    + _WS_SQL + "*(" + _NUM_SQL + ")" + _WS_SQL + """*$', 1), '') AS FLOAT) AS DOUBLE)
    WHEN 'rssi' THEN coalesce(TRY_CAST(nullif(regexp_extract(text, '^"""
    + _WS_SQL + "*(" + _NUM_SQL + """)', 1), '') AS DOUBLE), 'NaN'::DOUBLE)
    ELSE coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(text, '%', ''), '^"""
    + _WS_SQL + "*(" + _NUM_SQL + """)', 1), '') AS DOUBLE), 'NaN'::DOUBLE)
  END AS value
FROM texts
"""
)

CURSOR_RESTARTS_SQL = """
SELECT cbridge, time, update_number, previous_time, previous_update_number FROM (
  SELECT cbridge, time, update_number,
         lag(time) OVER w AS previous_time, lag(update_number) OVER w AS previous_update_number
  FROM cursor_log WINDOW w AS (PARTITION BY cbridge ORDER BY time, id))
WHERE update_number < previous_update_number
"""

RESUME_CURSOR_SQL = """
SELECT cbridge, time, update_number FROM (
  SELECT *, row_number() OVER (PARTITION BY cbridge ORDER BY time DESC, id DESC) AS rn FROM cursor_log)
WHERE rn = 1
"""

POLL_RESUME_CHECK_SQL = """
WITH {frame_split},
log AS (SELECT cbridge, time, update_number FROM cursor_log WHERE cbridge IS NOT NULL
        UNION ALL SELECT cbridge, fetched_at, {cursor} FROM split
        WHERE NOT short AND len(done) > 0 AND {cursor} IS NOT NULL AND cbridge IS NOT NULL),
newest AS (SELECT cbridge, time, max(update_number) AS update_number FROM log GROUP BY ALL),
firsts AS (SELECT * FROM polls QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY asked_at, poll_id) = 1)
SELECT f.run_id, f.cbridge, f.asked_at, f.asked_number, n.update_number AS logged_number,
       f.asked_number IS NOT DISTINCT FROM n.update_number AS agrees
FROM firsts f ASOF LEFT JOIN newest n ON f.cbridge = n.cbridge AND f.asked_at > n.time
"""
