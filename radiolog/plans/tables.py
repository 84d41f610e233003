"""Access to the tables of a data root, as the jobs use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog import sources


def call_log(spark: SparkSession, root: str) -> DataFrame:
    """Stored calls."""
    return sources.read_call_log(spark, sources.table_path(root, "call_log"))


def frames(spark: SparkSession, root: str) -> DataFrame:
    """Captured responses."""
    return sources.read_frames(spark, sources.table_path(root, "frames"))


def cursor_log(spark: SparkSession, root: str) -> DataFrame:
    return sources.read_cursor_log(spark, sources.table_path(root, "cursor_log"))


def id_history(spark: SparkSession, root: str) -> DataFrame:
    return sources.read_id_history(spark, sources.table_path(root, "id_history"))


def registry_entries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered registry entries, one row per ``(load_no, pos)``: a delivery may
    repeat an entry, and such copies are identical, so one is kept."""
    return distinct_entries(sources.read_registry_entries(spark, sources.table_path(root, "registry_entries")))


def distinct_entries(entries: DataFrame) -> DataFrame:
    return entries.dropDuplicates(["load_no", "pos"])


def known_radio(col: str = "radio_id"):
    """The radio ID when it names a radio (above 0), else null, for distinct counts."""
    return F.when(F.col(col) > 0, F.col(col))
