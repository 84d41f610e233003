"""Readers for the tables of a data root.

A data root is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of files). Every reader passes a fixed
schema, so scans prune columns and push filters down to Parquet from the start.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radiolog import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Typed scan of one Parquet dataset; a dataset not yet written reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_frames(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured feed responses: ``cbridge, fetched_at, body``; with ``streaming``,
    a stream of the files as they arrive, oldest first."""
    if streaming:
        from radiolog.streaming.sources import read_stream

        return read_stream(spark, path, schemas.FRAMES, max_files_per_trigger)
    return read_table(spark, path, schemas.FRAMES)


def read_call_log(spark: SparkSession, path: str) -> DataFrame:
    """Calls stored by earlier ingests, with their insertion ``id``."""
    return read_table(spark, path, schemas.CALL_LOG)


def read_calls(spark: SparkSession, path: str) -> DataFrame:
    """The call table written by this package, partitioned by ``call_date``."""
    return read_table(spark, path, schemas.CALLS)


def read_cursor_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.CURSOR_LOG)


def read_id_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.ID_HISTORY)


def read_registry_entries(spark: SparkSession, path: str) -> DataFrame:
    """Registry snapshots as delivered, every value as text, one row per list entry."""
    return read_table(spark, path, schemas.REGISTRY_ENTRIES)


def read_registry_json(spark: SparkSession, path: str, load_no: int, loaded_at) -> DataFrame:
    """Registry snapshot documents ``{"users": [...]}`` as registry entries.

    Every attribute is read as text (a JSON number ``0`` and the text ``"0"`` read
    alike), and ``pos`` is the entry's position in its document's list.
    """
    user = T.StructType(
        [T.StructField("radio_id", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in schemas.USER_ATTRIBUTES]
    )
    doc = T.StructType([T.StructField("users", T.ArrayType(user))])
    raw = spark.read.schema(doc).json(path, multiLine=True)
    return raw.select(
        F.lit(load_no).cast("int").alias("load_no"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.posexplode("users").alias("pos", "u"),
    ).select(
        "load_no",
        "loaded_at",
        F.col("pos").cast("bigint").alias("pos"),
        *[F.col(f"u.{c}").alias(c) for c in ["radio_id"] + schemas.USER_ATTRIBUTES],
    )


def time_span(df: DataFrame, col: str):
    """The smallest and largest instant of ``col`` in microseconds (null without rows)."""
    return tuple(df.agg(F.min(F.unix_micros(col)), F.max(F.unix_micros(col))).first())


def in_span(col: str, span: tuple):
    """``col`` lies in a span from :func:`time_span`: two comparisons, which Parquet uses
    to skip row groups, however many days there are in between."""
    return F.col(col).between(*[F.timestamp_micros(F.lit(x).cast("long")) for x in span])


def call_keys(spark: SparkSession, paths: list[str], calls: DataFrame | None = None) -> DataFrame:
    """Keys ``(time, source_peer, source_radio, dest_group)`` of the calls stored at ``paths``.

    Reads only the four key columns, and given ``calls``, only the stretch of time that
    these cover; of the call table partitioned by ``call_date``, only their days. A table
    to which no call has been added yet has no keys.
    """
    key = [schemas.CALLS[c] for c in schemas.CALL_KEY]
    out = spark.createDataFrame([], T.StructType(key))
    span = time_span(calls, "time") if calls is not None else None
    for path in paths:
        if not _exists(spark, path):
            continue
        df = spark.read.schema(T.StructType([*key, schemas.CALLS["call_date"]])).parquet(path)
        if span is not None:
            days = calls.select("call_date").distinct()
            df = df.filter(in_span("time", span))
            dated = df.join(days, "call_date", "left_semi")
            df = dated.unionByName(df.filter("call_date is null"))
        out = out.unionByName(df.select(*schemas.CALL_KEY))
    return out


def work_root(spark: SparkSession) -> str:
    """A fresh folder for a job's own outputs in the cluster's shared storage.

    Uses ``radiolog.work.dir`` when set, else the session's checkpoint folder
    (``spark.checkpoint.dir``), else the SQL warehouse folder. Each call returns a
    new sub-folder, so runs never collide.
    """
    conf = spark.conf
    base = conf.get("radiolog.work.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        base = conf.get("spark.sql.warehouse.dir", None) or os.path.abspath("spark-warehouse")
    return f"{base.rstrip('/')}/radiolog/{uuid.uuid4().hex}"
