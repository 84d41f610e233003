"""Compacting the call table: nothing lost, lookups skip files, reruns."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from radiolog import schemas
from radiolog.plans import calls
from radiolog.plans.compaction import compact_call_table
from radiolog.sinks import newest_version, publish_version

DAY = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def invented_calls(spark, n, seed, days=2):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        at = DAY + dt.timedelta(seconds=rng.randrange(days * 86_400))
        radio = 1000001 if rng.random() < 0.3 else rng.randrange(1000002, 1005000)
        rssi = rng.choice([float("nan"), -90.5])
        rows.append((at, 1.5, "P", 1, "R", radio, "Oregon-2", "Oregon", "s", rssi, 0.0, rng.choice([None, "b"]), at.date()))
    return spark.createDataFrame(rows, schemas.CALLS)


def as_rows(df):
    return sorted(map(repr, df.select(*schemas.CALL_COLUMNS).collect()))


@pytest.fixture()
def table(spark, tmp_path):
    """A call table of five pieces, one of which repeats rows of another."""
    target = f"{tmp_path}/calls"
    pieces = [invented_calls(spark, 4000, seed) for seed in (1, 2, 3, 4, 1)]
    publish_version(spark, target, pieces[0].write.partitionBy("call_date").parquet)
    for piece in pieces[1:]:
        piece.write.mode("append").partitionBy("call_date").parquet(newest_version(spark, target))
    return target


def test_all_rows_stay_and_lookups_skip_files(spark, table):
    before = as_rows(calls.read_call_table(spark, table))
    compacted = compact_call_table(spark, table, file_bytes=8_000)
    assert as_rows(compacted) == before
    second = F.unix_seconds("time")
    files = compacted.groupBy(F.input_file_name()).agg(
        *[f(c).alias(n) for n, f, c in (("r0", F.min, "radio_id"), ("r1", F.max, "radio_id"), ("t0", F.min, second), ("t1", F.max, second))]
    ).collect()
    assert len(files) >= 16
    noon = int(DAY.timestamp()) + 43_200
    by_time = [f for f in files if f.t0 <= noon + 600 and f.t1 >= noon]
    by_radio = [f for f in files if f.r0 <= 1002500 <= f.r1]
    both = [f for f in by_time if f in by_radio]
    assert len(by_time) <= len(files) / 3 and len(by_radio) <= len(files) / 2 and len(both) <= len(files) / 6


def test_dates_that_fit_a_file_stay_whole(spark, tmp_path):
    target = f"{tmp_path}/calls"
    first, second = (invented_calls(spark, 6000, seed, days=10) for seed in (1, 2))
    folder = publish_version(spark, target, first.write.partitionBy("call_date").parquet)
    second.write.mode("append").partitionBy("call_date").parquet(folder)
    size = sum(f.stat().st_size for f in Path(folder).rglob("*.parquet"))
    assert len(compact_call_table(spark, target, file_bytes=size // 4).inputFiles()) == 10


def test_reruns_rewrite_only_for_new_calls(spark, table):
    compact_call_table(spark, table)
    version = newest_version(spark, table)
    before = as_rows(compact_call_table(spark, table))
    assert newest_version(spark, table) == version
    late = invented_calls(spark, 50, 9, days=1)
    late.write.mode("append").partitionBy("call_date").parquet(version)
    assert as_rows(compact_call_table(spark, table)) == sorted(before + as_rows(late))
    assert newest_version(spark, table) != version


def test_no_table(spark, tmp_path):
    assert compact_call_table(spark, f"{tmp_path}/none").collect() == []
