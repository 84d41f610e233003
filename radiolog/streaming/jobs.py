"""Streaming jobs.

Writers used per micro-batch (all append-only; nothing is deleted or replaced):

* call table: new calls are compared with the stored keys before each append, so
  a replayed micro-batch finds its own rows already stored and adds nothing;
* quarantine and cursor log: each micro-batch writes its own ``batch_id=<n>``
  folder once; a replayed batch finds the completed folder and skips it;
* running aggregates: update output mode; each micro-batch writes the groups it
  changed to its own ``batch_id=<n>`` folder, and readers take the newest row per
  group (:func:`read_running`). State holds one row per talkgroup, radio or bridge.

No watermark is used: the feed's calls may arrive hours late or be dated a year
ahead, and every late row must still count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog import schemas, sources
from radiolog.functions import parse_int32, talkgroup
from radiolog.operators import frames as fr
from radiolog.plans import feed
from radiolog.plans.registry import append_registry_loads
from radiolog.plans.tables import distinct_entries
from radiolog.sinks import write_once
from radiolog.streaming.sources import read_stream


def _run(query, wait: bool):
    if wait:
        query.awaitTermination()
        ex = query.exception()
        if ex is not None:
            raise RuntimeError(f"stream failed: {ex}")
    return query


def _trigger(writer, trigger):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger)


def ingest_micro_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    calls_path: str,
    log_path: str,
    rejects_path: str,
    stored_paths: list[str],
) -> None:
    """One micro-batch of the ingest: quarantine, then calls, then cursor rows.

    The split frames feed all three writes and are kept in executor memory
    (spilling to disk) for the micro-batch."""
    split = fr.split_frames(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = fr.rejects(split)
        write_once(rejects, f"{rejects_path}/batch_id={batch_id}")

        feed.append_calls(spark, fr.decoded_calls_from_split(split), calls_path, stored_paths)

        cursor = parse_int32("update_number")
        log = fr.accepted_frames(split).filter((F.size("done_records") > 0) & cursor.isNotNull()).select(
            "cbridge", F.col("fetched_at").alias("time"), cursor.alias("update_number")
        )
        write_once(log, f"{log_path}/batch_id={batch_id}")
    finally:
        split.unpersist()


def start_ingest(
    spark: SparkSession,
    frames_stream: DataFrame,
    target: str,
    checkpoint: str,
    stored_paths: list[str] = (),
    trigger: dict | None = None,
):
    """Start the continuous ingest of a frame stream into ``target`` (folders
    ``calls``, ``ingest_log`` and ``call_rejects``). Returns the StreamingQuery."""
    calls_path, log_path, rejects_path = f"{target}/calls", f"{target}/ingest_log", f"{target}/call_rejects"

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_micro_batch(spark, batch, batch_id, calls_path, log_path, rejects_path, list(stored_paths))

    writer = frames_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def ingest_frames_stream(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Stream the data root's frames into a call table, with its ``call_log`` as
    calls already stored; run until the available input is processed and return
    every call appended so far. Rerunning with the same ``target`` and
    ``checkpoint`` resumes where the last run stopped."""
    target = target or sources.work_root(spark)
    checkpoint = checkpoint or f"{target}/_checkpoints/ingest"
    stream = read_stream(spark, sources.table_path(root, "frames"), schemas.FRAMES, max_files_per_trigger)
    _run(start_ingest(spark, stream, target, checkpoint, [sources.table_path(root, "call_log")], trigger), True)
    return sources.read_calls(spark, f"{target}/calls")


def start_call_rejects(spark: SparkSession, frames_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start the quarantine stream: each micro-batch's rejects go to
    ``path/batch_id=<n>`` once. Returns the StreamingQuery."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_once(fr.call_rejects(batch), f"{path}/batch_id={batch_id}")

    writer = frames_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def stream_call_rejects(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Quarantine stream over the data root's frames, run until the available
    input is processed; returns every reject written so far."""
    target = target or sources.work_root(spark)
    checkpoint = checkpoint or f"{target}/_checkpoints/rejects"
    path = f"{target}/call_rejects"
    stream = read_stream(spark, sources.table_path(root, "frames"), schemas.FRAMES, max_files_per_trigger)
    _run(start_call_rejects(spark, stream, path, checkpoint, trigger), True)
    return sources.read_table(spark, path, schemas.CALL_REJECTS).select(*[f.name for f in schemas.CALL_REJECTS.fields])


def _running(agg: DataFrame, path: str, checkpoint: str, trigger):
    """Run an aggregate in update mode, appending each micro-batch's changed groups
    to ``path/batch_id=<n>`` once."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{path}/batch_id={batch_id}")

    write_once(agg.sparkSession.createDataFrame([], agg.schema), f"{path}/batch_id=-1")  # readable before any input
    writer = agg.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_running(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current result of a running aggregate: for each group, the row written by
    the latest micro-batch that changed it."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def _calls_stream(spark: SparkSession, root: str, max_files_per_trigger):
    return read_stream(spark, sources.table_path(root, "call_log"), schemas.CALL_LOG, max_files_per_trigger)


def start_talkgroup_activity(calls_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start running call counts and last activity per talkgroup over a stream of
    stored calls. Read the current result with ``read_running(spark, path, ["talkgroup"])``."""
    agg = calls_stream.groupBy(talkgroup("dest_group").alias("talkgroup")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.max("time").alias("last_heard")
    )
    return _running(agg, path, checkpoint, trigger)


def start_last_heard(calls_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start running last-heard time and call count per known radio. Read the
    current result with ``read_running(spark, path, ["radio_id"])``."""
    agg = calls_stream.filter(F.col("radio_id") > 0).groupBy("radio_id").agg(
        F.max("time").alias("last_heard"), F.count(F.lit(1)).alias("n_calls")
    )
    return _running(agg, path, checkpoint, trigger)


def stream_talkgroup_activity(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Running calls and last activity per talkgroup as stored calls stream in."""
    target = target or sources.work_root(spark)
    checkpoint = checkpoint or f"{target}/_checkpoints/talkgroup_activity"
    path = f"{target}/talkgroup_activity"
    _run(start_talkgroup_activity(_calls_stream(spark, root, max_files_per_trigger), path, checkpoint, trigger), True)
    return read_running(spark, path, ["talkgroup"])


def stream_last_heard(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Running last-heard time and call count per known radio."""
    target = target or sources.work_root(spark)
    checkpoint = checkpoint or f"{target}/_checkpoints/last_heard"
    path = f"{target}/last_heard"
    _run(start_last_heard(_calls_stream(spark, root, max_files_per_trigger), path, checkpoint, trigger), True)
    return read_running(spark, path, ["radio_id"])


def bridge_activity_aggregate(frames_df: DataFrame) -> DataFrame:
    """Per bridge: accepted and rejected frame rows, busy rows, finished records
    delivered and the latest accepted capture. Works on a table or a stream."""
    split = fr.split_frames(frames_df)
    accepted = F.col("has_separator") & ~F.col("short")
    n_done = F.coalesce(F.size("done_records"), F.lit(0))
    busy = accepted & ((F.size("active_records") > 0) | (n_done > 0))
    return split.groupBy("cbridge").agg(
        F.sum(F.when(accepted, 1).otherwise(0)).cast("long").alias("n_frames"),
        F.sum(F.when(accepted, 0).otherwise(1)).cast("long").alias("n_rejected"),
        F.sum(F.when(busy, 1).otherwise(0)).cast("long").alias("n_busy"),
        F.sum(F.when(accepted, n_done).otherwise(0)).cast("long").alias("n_done"),
        F.max(F.when(accepted, F.col("fetched_at"))).alias("last_fetched_at"),
    )


def start_bridge_activity(frames_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start running per-bridge feed health over a frame stream. Read the current
    result with ``read_running(spark, path, ["cbridge"])``."""
    return _running(bridge_activity_aggregate(frames_stream), path, checkpoint, trigger)


def start_active_calls(frames_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start keeping each bridge's newest accepted frame. The state is one newest
    frame per bridge (whole active arrays are compared, so an idle frame clears a
    bridge); read the calls in progress with :func:`read_active_calls`."""
    return _running(feed.newest_active(frames_stream), path, checkpoint, trigger)


def read_active_calls(spark: SparkSession, path: str) -> DataFrame:
    """Calls in progress per bridge from a :func:`start_active_calls` output."""
    return feed.explode_active(read_running(spark, path, ["cbridge"]))


def stream_bridge_activity(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Running per-bridge feed health over the frame stream."""
    target = target or sources.work_root(spark)
    checkpoint = checkpoint or f"{target}/_checkpoints/bridge_activity"
    stream = read_stream(spark, sources.table_path(root, "frames"), schemas.FRAMES, max_files_per_trigger)
    path = f"{target}/bridge_activity"
    _run(start_bridge_activity(stream, path, checkpoint, trigger), True)
    return read_running(spark, path, ["cbridge"])


def active_calls_stream(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Calls in progress per bridge, kept current as frames stream in."""
    target = target or sources.work_root(spark)
    checkpoint = checkpoint or f"{target}/_checkpoints/active_calls"
    stream = read_stream(spark, sources.table_path(root, "frames"), schemas.FRAMES, max_files_per_trigger)
    path = f"{target}/active_calls"
    _run(start_active_calls(stream, path, checkpoint, trigger), True)
    return read_active_calls(spark, path)


def start_registry_loads(
    spark: SparkSession, entries_stream: DataFrame, history_paths: list[str], target: str, checkpoint: str,
    trigger: dict | None = None,
):
    """Start applying registry snapshots (whole loads per micro-batch, increasing
    load order) to the history table at ``target``. Returns the StreamingQuery."""

    def each(batch: DataFrame, batch_id: int) -> None:
        append_registry_loads(spark, distinct_entries(batch), list(history_paths), target)

    writer = entries_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def stream_registry_loads(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Apply registry snapshots as they arrive (whole loads per micro-batch, in
    increasing load order) to a history table; returns every row added."""
    target = target or f"{sources.work_root(spark)}/history"
    checkpoint = checkpoint or f"{target}/_checkpoints/registry"
    stream = read_stream(
        spark, sources.table_path(root, "registry_entries"), schemas.REGISTRY_ENTRIES, max_files_per_trigger
    )
    base = [sources.table_path(root, "id_history")]
    _run(start_registry_loads(spark, stream, base, target, checkpoint, trigger), True)
    return sources.read_id_history(spark, target).select(*schemas.HISTORY_COLUMNS)
