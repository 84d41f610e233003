"""Requests to the bridges that got no response in time, from streams of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog import schemas, sources
from radiolog.plans import params
from radiolog.sinks import write_once
from radiolog.streaming.jobs import _run, _trigger
from radiolog.streaming.sources import read_stream

_ANSWER = ["cbridge", "fetched_at"]


def _collected(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None):
    """Add the rows of each micro-batch to ``path`` once, as ``batch_id=<n>``."""
    write_once(rows.sparkSession.createDataFrame([], rows.schema), f"{path}/batch_id=-1")  # readable before any input

    def each(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{path}/batch_id={batch_id}")

    return _trigger(rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()


def start_poll_watch(polls_stream: DataFrame, frames_stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> list:
    """Start collecting requests and the times of responses under ``target``; returns both
    queries. Read the present result with :func:`read_unanswered_polls`.

    A response may reach its stream long after the request reached the other one, and still
    answers it. So neither stream drops rows by a watermark: both are kept in storage, not in
    the state of a join, and of a response only its bridge and time.
    """
    answers = frames_stream.select(*_ANSWER)
    return [
        _collected(polls_stream, f"{target}/polls", f"{checkpoint}/polls", trigger),
        _collected(answers, f"{target}/answers", f"{checkpoint}/answers", trigger),
    ]


def read_unanswered_polls(spark: SparkSession, target: str, wait="30 seconds") -> DataFrame:
    """Collected requests without a response within ``wait``. A request younger than that,
    seen from the latest one, may still get its response and is left out."""
    limit = round(params.interval_seconds(spark, wait, "30 seconds") * 1_000_000)
    polls = spark.read.schema(schemas.POLLS).parquet(f"{target}/polls")
    latest = polls.agg(F.max(F.unix_micros("asked_at"))).first()[0]
    due = F.unix_micros("asked_at") + limit
    in_time = F.unix_micros("answered_at").between(F.unix_micros("asked_at"), due)
    old = polls.filter(due < F.lit(latest).cast("long"))
    answers = spark.read.parquet(f"{target}/answers").select(*_ANSWER)
    match = (old["cbridge"] == answers["cbridge"]) & (old["answered_at"] == answers["fetched_at"])
    answered = old.filter(in_time).join(answers, match, "left_anti")
    return answered.unionByName(old.filter(~F.coalesce(in_time, F.lit(False)))).select(*schemas.POLLS.fieldNames())


def stream_unanswered_polls(
    spark: SparkSession, root: str, wait="30 seconds", target: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Stream the requests and responses of a data root until the available input is
    processed, and return the requests that got no response within ``wait``."""
    target = target or f"{sources.work_root(spark)}/poll_watch"
    checkpoint = checkpoint or f"{target}/_checkpoints"
    polls = read_stream(spark, sources.table_path(root, "polls"), schemas.POLLS, max_files_per_trigger)
    frames = read_stream(spark, sources.table_path(root, "frames"), schemas.FRAMES, max_files_per_trigger)
    for query in start_poll_watch(polls, frames, target, checkpoint, trigger):
        _run(query, True)
    return read_unanswered_polls(spark, target, wait)


UNANSWERED_POLLS_SQL = """
SELECT * FROM polls p
WHERE asked_at + INTERVAL {seconds} SECOND < (SELECT max(asked_at) FROM polls)
  AND NOT EXISTS (SELECT 1 FROM frames f WHERE f.cbridge = p.cbridge AND f.fetched_at = p.answered_at
                  AND f.fetched_at BETWEEN p.asked_at AND p.asked_at + INTERVAL {seconds} SECOND)
"""
