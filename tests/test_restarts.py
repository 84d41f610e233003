"""Writers after quiet input, long histories, aborted runs and replays."""

import os

from pyspark.sql import functions as F

from radiolog import schemas, sources
from radiolog.operators import frames as fr
from radiolog.plans import calls, feed, registry
from radiolog.plans.tables import frames, registry_entries
from radiolog.sinks import write_once


def test_appending_nothing_leaves_a_table_that_can_be_appended_to(spark, sf001, tmp_path):
    path = str(tmp_path / "calls")
    decoded = fr.decoded_calls(frames(spark, sf001))
    assert feed.append_calls(spark, decoded.limit(0), path).count() == 0
    assert os.path.isdir(path)
    added = feed.append_calls(spark, decoded, path).count()
    assert added > 0 == feed.append_calls(spark, decoded, path).count()
    assert sources.read_calls(spark, path).count() == added


def test_calls_of_more_than_a_thousand_dates(spark, sf001, tmp_path):
    """Both layouts: the call table by day, and a flat file of calls stored earlier."""
    path, flat = str(tmp_path / "calls"), str(tmp_path / "flat")
    one = fr.decoded_calls(frames(spark, sf001)).limit(1)
    shifted = one.crossJoin(spark.range(1100)).withColumn("time", F.col("time") - F.make_interval(days=F.col("id").cast("int"))).drop("id")
    shifted = shifted.checkpoint()
    shifted.filter("unix_micros(time) % 2 = 0").limit(3).select(*schemas.CALL_KEY).write.parquet(flat)
    first = feed.append_calls(spark, shifted.filter(F.dayofyear("time") % 2 == 0), path, [flat]).count()
    second = feed.append_calls(spark, shifted, path, [flat]).count()
    assert first + second + spark.read.parquet(flat).count() == 1100 and first > 400


def test_readers_never_see_an_unfinished_call_table(spark, sf001, tmp_path):
    target = str(tmp_path / "calls")
    n = calls.materialize_call_table(spark, sf001, target).count()
    os.makedirs(f"{target}/_staging-stopped/call_date=2024-01-01")
    assert calls.read_call_table(spark, target).count() == n
    assert calls.materialize_call_table(spark, sf001, target).count() == n > 0


def test_replay_without_success_markers(spark, tmp_path):
    jobs = spark.sparkContext._jsc.hadoopConfiguration()
    jobs.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(2):
            write_once(spark.range(5), str(tmp_path / "rows" / "batch_id=0"))
    finally:
        jobs.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 5


def test_a_load_number_of_the_base_history_is_still_loaded(spark, sf001, tmp_path):
    base, target = str(tmp_path / "base"), str(tmp_path / "target")
    history = sources.read_id_history(spark, f"{sf001}/id_history.parquet")
    history.withColumn("load_no", F.lit(4)).write.parquet(base)
    entries = registry_entries(spark, sf001)
    expected = registry.replay_registry_rows(spark, sf001).count()
    for load in (4, 6):  # the target exists when the second one comes
        registry.append_registry_loads(spark, entries.filter(F.col("load_no") == load), [base], target)
    assert sources.read_id_history(spark, target).count() == expected > 0
    assert registry.append_registry_loads(spark, entries, [base], target).count() == 0
