"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``.

    A local session without that setting uses its own temporary folder; on a
    cluster the setting is required, as executors cannot see each other's disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="radiolog-llm-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/llm-{uuid.uuid4().hex}"


#: Folders of the intermediate tables that the running operator has written.
_own_folders: ContextVar[list[str] | None] = ContextVar("own_folders", default=None)


def _folder(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back.

    This cuts the lineage: a lost executor costs only its running tasks. The
    folder is new for each call and goes when the application ends, or with the operator
    that made it (see ``leaves_only_its_result``).
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    if _own_folders.get() is not None:
        _own_folders.get().append(path)
    df.write.parquet(path)
    fs, folder = _folder(spark, path)
    fs.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of texts or vectors that are handed to Python at once.
BATCH_ROWS = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand at most ``BATCH_ROWS`` rows to Python at once. Spark's usual number suits narrow
    rows; as many long texts would fill the memory of both sides, which keep it for later."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def leaves_only_its_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the (narrow) result of an operator and remove the intermediate tables that it
    stored on the way, so that a pipeline does not pile them up."""

    @wraps(operator)
    def run(*args, **named) -> DataFrame:
        folders: list[str] = []
        before = _own_folders.set(folders)
        try:
            with small_batches(SparkSession.active()):
                result = operator(*args, **named)
                _own_folders.reset(before)
                before = None
                return stored(result)
        finally:
            if before is not None:
                _own_folders.reset(before)
            for path in folders:
                fs, folder = _folder(SparkSession.active(), path)
                fs.delete(folder, True)

    return run


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data root, with the columns it has."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
