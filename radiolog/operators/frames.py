"""Decoding captured feed responses into records, calls and rejects.

A response body is ``active BS cursor {TAB record}``: records before the BS are
calls in progress (or an idle marker), records after the cursor are finished
calls, and a record is eight VT-separated texts. Everything here is a narrow
transformation (split, explode, column expressions): decoding never shuffles, so
it scales with the number of frames and partitions, and one very large body
(thousands of records after an outage) costs one task a few megabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions import call_time, call_time_valid, dmr_id, leading_number, loss_rate_value, talkgroup, whole_number

BS, TAB, VT = "\x08", "\t", "\x0b"
# An active part containing this text means no call is in progress.
IDLE_MARKER = "&nbsp;\x0b \x0b"
# Record fields, in feed order.
RECORD_FIELDS = ("time", "duration", "source_peer", "source_radio", "dest_group", "rssi", "site", "loss_rate")
RAW_FIELDS = [f"f_{name}" for name in RECORD_FIELDS]


def split_frames(frames: DataFrame) -> DataFrame:
    """Per frame row: ``has_separator``, cursor text, the active and finished record
    texts, and ``short`` when any record has fewer than eight fields.

    Only text before a second BS counts. An idle active part holds no records; an
    empty active part is one empty record, as is the empty text after a trailing TAB.
    """
    body = F.col("body")
    frame_text = F.substring_index(body, BS, 2)
    parts = F.split(frame_text, BS, -1)
    active = F.get(parts, 0)
    items = F.split(F.get(parts, 1), TAB, -1)
    active_records = F.when(active.contains(IDLE_MARKER), F.array().cast("array<string>")).otherwise(
        F.split(active, TAB, -1)
    )
    done_records = F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
    has_sep = body.contains(BS)
    return frames.select(
        "cbridge",
        "fetched_at",
        "body",
        has_sep.alias("has_separator"),
        F.when(has_sep, F.get(items, 0)).alias("update_number"),
        F.when(has_sep, active_records).alias("active_records"),
        F.when(has_sep, done_records).alias("done_records"),
    ).withColumn(
        "short",
        F.coalesce(
            F.exists(
                F.concat("active_records", "done_records"),
                lambda r: F.size(F.split(r, VT, -1)) < 8,
            ),
            F.lit(False),
        ),
    )


def accepted_frames(split: DataFrame) -> DataFrame:
    """Frame rows not rejected whole: a separator is present and no record is short."""
    return split.filter(F.col("has_separator") & ~F.col("short"))


def _explode(split: DataFrame, which: tuple[str, ...]) -> DataFrame:
    """One row per record. The generator already splits each record into its
    fields, so filters placed later (and pushed down by the optimizer) read
    array elements instead of splitting the record text again."""

    def item(status):
        return lambda r, i: F.struct(
            F.lit(status).alias("status"), i.alias("pos"), r.alias("record"), F.split(r, VT, -1).alias("fields")
        )

    arrays = []
    if "active" in which:
        arrays.append(F.transform("active_records", item("active")))
    if "done" in which:
        arrays.append(F.transform("done_records", item("done")))
    recs = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    return split.select("cbridge", "fetched_at", "update_number", F.inline(recs))


def records(split: DataFrame, which: tuple[str, ...] = ("active", "done")) -> DataFrame:
    """One row per record: frame columns, cursor text, status, position, the field
    count, the eight raw field texts (null when missing) and the record text."""
    out = _explode(split.filter("has_separator"), which)
    return out.select(
        "cbridge",
        "fetched_at",
        "update_number",
        "status",
        "pos",
        F.size("fields").alias("n_fields"),
        *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(RAW_FIELDS)],
        "record",
    )


def frame_records(frames: DataFrame) -> DataFrame:
    """Every record of every frame row, raw texts kept exactly."""
    return records(split_frames(frames)).drop("record")


def typed_records(recs: DataFrame) -> DataFrame:
    """Record texts turned into call values (no rows dropped)."""
    return recs.select(
        "*",
        call_time("f_time", "fetched_at").alias("time"),
        whole_number("f_duration").alias("duration"),
        dmr_id("f_source_peer").alias("peer_id"),
        dmr_id("f_source_radio").alias("radio_id"),
        leading_number("f_rssi").alias("rssi"),
        loss_rate_value("f_loss_rate").alias("loss_rate"),
    )


def reject_reason() -> F.Column:
    """Why a finished record is rejected, or null for a good call: the first of an
    unreadable time, an unreadable duration, or an ID beyond 32 bits. Uses only
    validity tests, so filtering on it never evaluates the values themselves."""
    return (
        F.when(~call_time_valid("f_time", "fetched_at"), F.lit("bad_time"))
        .when(whole_number("f_duration").isNull(), F.lit("bad_duration"))
        .when(dmr_id("f_source_peer").isNull() | dmr_id("f_source_radio").isNull(), F.lit("id_overflow"))
    )


def finished_calls(split: DataFrame) -> DataFrame:
    """Finished records of accepted frames, each with its reject ``reason``
    (null for a good call)."""
    return records(accepted_frames(split), ("done",)).withColumn("reason", reject_reason())


def rejects(split: DataFrame) -> DataFrame:
    """Frame rows rejected whole (``no_separator`` or ``short_record``, with the body) and
    rejected finished calls of the others, in one pass over the frames."""
    whole = F.when(~F.col("has_separator"), F.lit("no_separator")).when(F.col("short"), F.lit("short_record"))
    no_pos, no_fields = F.lit(None).cast("int"), F.lit(None).cast("array<string>")
    frame = F.array(F.struct(no_pos.alias("pos"), whole.alias("whole"), F.col("body").alias("raw"), no_fields.alias("fields")))
    calls = F.transform(
        "done_records",
        lambda r, i: F.struct(i.alias("pos"), F.lit(None).cast("string").alias("whole"), r.alias("raw"), F.split(r, VT, -1).alias("fields")),
    )
    rows = split.select("cbridge", "fetched_at", F.inline(F.when(whole.isNotNull(), frame).otherwise(calls)))
    rows = rows.select("*", *[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(RAW_FIELDS)])
    reason = F.when(F.col("whole").isNotNull(), F.col("whole")).otherwise(reject_reason())
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("cbridge", "fetched_at", "pos", "reason", "raw")


def call_rejects(frames: DataFrame) -> DataFrame:
    """Frames rejected whole and single finished calls rejected for bad values."""
    return rejects(split_frames(frames))


def decoded_calls_from_split(split: DataFrame) -> DataFrame:
    good = finished_calls(split).filter(F.col("reason").isNull())
    return typed_records(good).select(
        "cbridge",
        "fetched_at",
        "update_number",
        "pos",
        "time",
        "duration",
        F.col("f_source_peer").alias("source_peer"),
        "peer_id",
        F.col("f_source_radio").alias("source_radio"),
        "radio_id",
        F.col("f_dest_group").alias("dest_group"),
        talkgroup("f_dest_group").alias("talkgroup"),
        F.col("f_site").alias("site"),
        "rssi",
        "loss_rate",
    )


def validate_calls(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split captured frames into good decoded calls and rejects with reasons."""
    split = split_frames(frames)
    return decoded_calls_from_split(split), rejects(split)


def decoded_calls(frames: DataFrame) -> DataFrame:
    """Every accepted finished record as a typed call row, before de-duplication.
    Repeated frame rows and re-delivered calls give repeated rows."""
    return decoded_calls_from_split(split_frames(frames))


def frame_activity(frames: DataFrame) -> DataFrame:
    """Per accepted frame row: cursor text, active and finished record counts, busy."""
    acc = accepted_frames(split_frames(frames))
    n_active = F.size("active_records")
    n_done = F.size("done_records")
    return acc.select(
        "cbridge",
        "fetched_at",
        "update_number",
        n_active.alias("n_active"),
        n_done.alias("n_done"),
        ((n_active > 0) | (n_done > 0)).alias("busy"),
    )
