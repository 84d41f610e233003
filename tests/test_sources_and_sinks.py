"""Registry documents, JSON rows and empty or missing tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from radiolog import schemas, sources
from radiolog.operators.registry import registry_rows
from radiolog.sinks import write_json_rows, write_once


def test_registry_document_positions_and_text_values(spark, tmp_path):
    # Made-up registry document for the test: numbers and texts mixed, a missing
    # attribute, and the same radio listed twice.
    doc = {"users": [
        {"radio_id": 3100001, "callsign": "K7AAA", "name": "mary", "surname": "smith", "city": "salem",
         "state": "oregon", "country": "united states", "remarks": 0},
        {"radio_id": "3100002", "callsign": "k7bbb", "name": "", "surname": "jones", "state": "idaho",
         "country": "united states", "remarks": "0"},
        {"radio_id": 3100001, "callsign": "K7AAA", "name": "mary", "surname": "smith", "city": "bend",
         "state": "oregon", "country": "united states", "remarks": ""},
    ]}
    path = tmp_path / "users.json"
    path.write_text(json.dumps(doc, indent=2))
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    entries = sources.read_registry_json(spark, str(path), 9, at)
    assert entries.schema.fieldNames() == schemas.REGISTRY_ENTRIES.fieldNames()
    rows = {r.pos: r for r in registry_rows(entries).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[0].radio_id == 3100001 and rows[0].remarks == "0"
    assert rows[1].radio_id == 3100002 and rows[1].remarks == "0" and rows[1].name is None and rows[1].city is None
    assert rows[2].city == "bend" and rows[2].remarks is None
    assert {r.load_no for r in rows.values()} == {9}


def test_missing_table_reads_empty(spark, tmp_path):
    df = sources.read_call_log(spark, str(tmp_path / "nothing.parquet"))
    assert df.count() == 0 and df.schema == schemas.CALL_LOG


def test_json_rows_keep_nulls_and_utc_millis(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, None, dt.datetime(2024, 12, 30, 23, 59, 59, 123456))], "n long, s string, t timestamp"
    )
    out = str(tmp_path / "json")
    write_json_rows(df, out)
    lines = [line for f in os.listdir(out) if f.startswith("part-") for line in open(f"{out}/{f}")]
    assert [json.loads(x) for x in lines] == [{"n": 1, "s": None, "t": "2024-12-30T23:59:59.123Z"}]


def test_write_once_skips_a_completed_folder(spark, tmp_path):
    folder = str(tmp_path / "batch_id=3")
    df = spark.range(5).select(F.col("id"))
    assert write_once(df, folder) is True
    assert write_once(df, folder) is False
    assert spark.read.parquet(folder).count() == 5


def test_window_queries_prune_a_partitioned_call_table(spark, sf01, tmp_path):
    from radiolog.plans import calls
    from tests.compare import diff, rows_of_spark

    table = calls.materialize_call_table(spark, sf01, target=str(tmp_path / "calls"))
    version = sorted(os.listdir(tmp_path / "calls"))[-1]
    root = tmp_path / "root"
    root.mkdir()
    os.symlink(tmp_path / "calls" / version, root / "call_log.parquet")
    as_of = "2024-12-31 00:00:00"
    on_table = calls.talkgroup_activity(spark, str(root), as_of=as_of)
    assert diff(rows_of_spark(on_table), rows_of_spark(calls.talkgroup_activity(spark, sf01, as_of=as_of)), ordered=True) is None
    plan = on_table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(call_date" in plan and "call_date#" in plan and ">= 2024-12-29" in plan
    assert table.count() == spark.read.parquet(f"{sf01}/call_log.parquet").count()


def test_look_back_windows_do_not_depend_on_the_session_zone(spark):
    from radiolog.plans.params import instant_micros, window_start_micros

    as_of = "2024-11-04 00:00:00"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert window_start_micros(spark, as_of, "2 days") == instant_micros("2024-11-02 00:00:00")
        assert window_start_micros(spark, as_of, "") == instant_micros("2024-11-02 00:00:00")
        assert window_start_micros(spark, as_of, "1 week 3 hours") == instant_micros("2024-10-27 21:00:00")
        assert window_start_micros(spark, "2024-03-31 12:00:00", "1 month") == instant_micros("2024-02-29 12:00:00")
        assert window_start_micros(spark, as_of, "90 seconds") == instant_micros("2024-11-03 23:58:30")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    with pytest.raises(ValueError):
        window_start_micros(spark, as_of, "2d")
