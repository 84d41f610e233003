"""Merging the small files that continuous ingest leaves in the call table."""

from __future__ import annotations

import math
import re

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog import schemas, sources
from radiolog.plans.calls import read_call_table
from radiolog.sinks import newest_version, publish_version

#: The curve runs through 2**GRID_BITS stretches of a day and as many ranges of radio IDs.
GRID_BITS = 8
FILE_BYTES = 256 << 20
_DAY = 86_400_000_000


def _place_on_curve(rows: DataFrame) -> DataFrame:
    """Add ``_place`` on a curve that passes all cells of a day's grid of times and radios and
    keeps to one quarter, sixteenth and so on of the grid as long as it can. The ranges of
    radio IDs hold about equally many calls."""
    shares = [i / 2**GRID_BITS for i in range(1, 2**GRID_BITS)]
    borders = sorted(set(rows.approxQuantile("radio_id", shares, 0.25 / 2**GRID_BITS)))
    radio = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="radio_id", outputCol="_radio")
    time = F.floor(F.pmod(F.unix_micros("time"), F.lit(_DAY)) * F.lit(2**GRID_BITS) / _DAY)
    bits = [
        F.shiftleft(F.shiftright(value.cast("int"), i).bitwiseAND(1), 2 * i + side)
        for side, value in enumerate((F.col("_radio"), time))
        for i in range(GRID_BITS)
    ]
    return radio.transform(rows).withColumn("_place", sum(bits[1:], bits[0])).drop("_radio")


def _writes(rows: DataFrame) -> set[str]:
    """The writes that the files of a table come from: each names its files by an id."""
    return {re.sub(r".*part-\d+-([0-9a-f-]{36}).*", r"\1", path) for path in rows.inputFiles()}


def _lay_out(rows: DataFrame, size: int, file_bytes: int) -> DataFrame:
    """Deal out ``rows``, which take ``size`` bytes, so that a task writes one file of at most
    about ``file_bytes`` or a few whole dates, and sort them along the curve. A date that fits
    a file is never divided, so no task sorts more than it can write together."""
    share = size / max(1, rows.count()) / file_bytes
    dates = rows.groupBy("call_date").agg(F.ceil(F.count("*") * F.lit(share)).alias("_files"))
    n_files = dates.agg(F.sum("_files")).first()[0] or 1
    placed = _place_on_curve(rows).join(F.broadcast(dates), "call_date", "left")
    placed = placed.withColumn("_cut", F.when(F.col("_files") > 1, F.col("_place")))
    dealt = placed.repartitionByRange(max(1, min(n_files, math.ceil(8 * size / file_bytes))), "call_date", "_cut")
    return dealt.sortWithinPartitions("call_date", "_place", "radio_id", "time").select(*schemas.CALL_COLUMNS)


def compact_call_table(spark: SparkSession, target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the call table at ``target`` anew in files of about ``file_bytes``, or one for a
    smaller date, and return it.

    Each date's calls are laid out along a curve through time of day and radio ID, so a file
    covers a short stretch of one and a narrow range of the other, and lookups by either, or
    by both, skip most files by their Parquet statistics.

    The new table is a version of its own that appears in one rename. Until then readers see
    the old one, which stays. A table that was written at once, to which nothing has been
    appended, is left as it is. The whole table is rewritten: run this at intervals, not
    after each load, and with no ingest running, as calls that are appended to the old
    version meanwhile are not in the new one.
    """
    folder = newest_version(spark, target)
    if folder is None:
        return read_call_table(spark, target)
    rows = sources.read_calls(spark, folder)
    if len(_writes(rows)) > 1:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
        publish_version(spark, target, _lay_out(rows, size, file_bytes).write.partitionBy("call_date").parquet)
    return read_call_table(spark, target)
