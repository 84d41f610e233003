"""File-system helpers on the Hadoop API, so they work on any storage Spark reads.

Only folders and files created by these helpers in the same call are ever
removed (their own staging folders).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from radiolog.functions.text import JSON_OPTIONS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is configured, one is set under
    the SQL warehouse folder so that ``DataFrame.checkpoint`` can run."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    sc.setCheckpointDir(f"{base.rstrip('/')}/radiolog-checkpoints")
    return sc.getCheckpointDir()


def write_single_text_file(lines: DataFrame, path: str, line_sep: str = "\n", order_by: str | None = None) -> str:
    """Write a one-column text DataFrame as exactly one UTF-8 file at ``path``.

    Rows are ordered by ``order_by`` inside the single writer task. The rows are
    written to a staging folder next to ``path`` and the one part file is renamed
    into place, so readers never see a partial file. An existing file at ``path``
    is never replaced: the call fails instead.
    """
    spark = lines.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    one = lines.repartition(1)
    if order_by is not None:
        one = one.sortWithinPartitions(order_by)
        one = one.drop(order_by)
    one.write.option("lineSep", line_sep).text(staging)
    fs, stage_p = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    parts = [s.getPath() for s in fs.listStatus(stage_p) if s.getPath().getName().startswith("part-")]
    if parts:
        fs.rename(parts[0], target)
    else:
        fs.create(target).close()
    fs.delete(stage_p, True)
    # A local file system keeps a checksum file beside each file it writes; the
    # one that followed the part file into place is this job's own and is removed.
    sidecar = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.crc")
    if fs.exists(sidecar):
        fs.delete(sidecar, False)
    return path


def publish_folder(spark: SparkSession, staging: str, target: str) -> bool:
    """Move a fully written staging folder to ``target`` in one rename.

    Returns False, leaving the staging folder, when ``target`` already exists, so
    a retried step never publishes twice. Rename is atomic on HDFS and local
    disks; on object stores it is a copy, so a single writer per table is assumed.
    """
    fs, src = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def write_json_rows(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Any result as JSON lines: nulls kept, timestamps as UTC ``...T...mmmZ`` text.
    By default an existing folder is an error, never replaced."""
    writer = df.write.mode(mode)
    for k, v in JSON_OPTIONS.items():
        writer = writer.option(k, v)
    writer.json(path)


def write_once(df: DataFrame, folder: str) -> bool:
    """Write ``df`` as Parquet to ``folder`` unless that exists. The rows are staged beside
    it and renamed into place, so the folder is there whole or not at all and a replayed
    micro-batch adds nothing. Returns whether it wrote."""
    spark = df.sparkSession
    if exists(spark, folder):
        return False
    parent, _, name = folder.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{uuid.uuid4().hex}-{name}"
    df.write.parquet(staging)
    return publish_folder(spark, staging, folder)


def publish_version(spark: SparkSession, target: str, write: Callable[[str], None]) -> str:
    """Add a ``version=<UTC stamp>`` folder under ``target``. ``write`` fills a staging folder,
    which is renamed once it is whole; readers take the newest version."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    folder = f"{target.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    staging = f"{target.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    write(staging)
    if not publish_folder(spark, staging, folder):
        raise OSError(f"could not rename {staging} to {folder}")
    return folder


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest ``version=<stamp>`` folder under ``path`` (stamps sort by time)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("version=")
    )
    return f"{path.rstrip('/')}/{names[-1]}" if names else None
