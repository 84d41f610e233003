"""Registry documents: what counts as readable, missing values, and loading whole documents."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from radiolog.plans import documents
from radiolog.plans.registry import read_load_outcomes
from radiolog.schemas import USER_ATTRIBUTES


def _root(folder, texts, history=()):
    """A data root with invented documents, one a day."""
    day = dt.datetime(2025, 1, 3, 6, tzinfo=dt.timezone.utc)
    rows = [{"doc_id": i, "delivered_at": day + dt.timedelta(days=i), "document": t} for i, t in enumerate(texts)]
    stamp = pa.timestamp("us", tz="UTC")
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("delivered_at", stamp), ("document", pa.string())])),
        f"{folder}/registry_documents.parquet",
    )
    fields = [("id", pa.int64()), ("radio_id", pa.int32()), *[(c, pa.string()) for c in USER_ATTRIBUTES], ("updated_ts", stamp), ("load_no", pa.int32())]
    pq.write_table(pa.Table.from_pylist(list(history), pa.schema(fields)), f"{folder}/id_history.parquet")
    return str(folder)


def test_documents_add_each_version_once_and_only_whole(spark, tmp_path):
    first = {"radio_id": 1, "callsign": "AA1A", "name": "Ann", "remarks": 0, "city": "", "extra": [1]}
    texts = [
        json.dumps({"users": [first, {"radio_id": "2", "callsign": "", "remarks": "0", "state": False}, first]}),
        json.dumps({"users": [{"radio_id": 3, "callsign": "CC3C"}, {"radio_id": None, "callsign": "DD4D"}]}),  # bad radio ID
        json.dumps({"users": [{"radio_id": 4, "callsign": "A" * 17}]}),
        json.dumps({"users": [{"radio_id": 5, "callsign": "EE5E"}]})[:-1],  # breaks off
        json.dumps({"users": [{"radio_id": 5, "callsign": "EE5E"}, 7]}),
        "<html></html>",
        '{"users": {}}',
        '{"users": []}',
        json.dumps({"users": [{"radio_id": 1, "callsign": "AA1A", "name": "Ann"}, {"radio_id": 1, "callsign": "AA1A"}, {"radio_id": 9, "callsign": "II9I"}]}, indent=1),
    ]
    root = _root(tmp_path, texts, [{"id": 1, "radio_id": 9, "callsign": "II9I", "name": "", "load_no": 1}])
    target = f"{tmp_path}/out"
    added = documents.load_registry_documents(spark, root, target)
    rows = sorted((r["doc_id"], r["pos"], r["radio_id"], r["callsign"], r["name"], r["state"], r["remarks"]) for r in added.collect())
    assert rows == [(0, 0, 1, "AA1A", "Ann", None, None), (0, 1, 2, "", None, None, "0"), (8, 1, 1, "AA1A", None, None, None)]
    assert documents.load_registry_documents(spark, root, target).count() == 0
    assert spark.read.parquet(target).count() == 3
    outcomes = {r["doc_id"]: (r["n_entries"], r["accepted"], r["n_added"]) for r in documents.registry_document_outcomes(spark, root).collect()}
    runs = read_load_outcomes(spark, target)
    first = runs.filter(F.col("version") == runs.agg(F.min("version")).first()[0])
    assert {r["doc_id"]: (r["n_entries"], r["accepted"], r["n_added"]) for r in first.collect()} == outcomes
    assert runs.count() == 2 * len(texts)
    assert outcomes == {
        0: (3, True, 2), 1: (2, False, 0), 2: (1, False, 0), 3: (0, False, 0), 4: (2, False, 0),
        5: (0, False, 0), 6: (0, False, 0), 7: (0, True, 0), 8: (3, True, 1),
    }


def test_odd_characters_and_values_concern_only_their_document(spark, tmp_path):
    # Invented texts: half a surrogate pair, a number too long for any type, nested values.
    texts = [
        r'{"users": [{"radio_id": 1, "callsign": "AA1A", "name": "cut \ud83d"}]}',
        r'{"users": [{"radio_id": 2, "callsign": "BB2B", "name": "Z\u00fc \ud83d\ude42", "city": 0.0, "state": 7, "remarks": {"a": [1]}}]}',
        '{"users": [{"radio_id": 1%s, "callsign": "CC3C"}]}' % ("0" * 400),
        '{"users": [{"radio_id": 4, "callsign": "DD4D"}]} {}',
        "[" * 100_000,
    ]
    rows = documents.load_registry_documents(spark, _root(tmp_path, texts)).collect()
    got = sorted((r["radio_id"], r["name"], r["city"], r["state"], r["remarks"]) for r in rows)
    assert got == [(1, "cut ?", None, None, None), (2, "Zü \U0001f642", None, "7", '{"a":[1]}')]


def test_load_completes_after_a_stop(spark, tmp_path):
    users = [{"radio_id": i, "callsign": f"AB{i}"} for i in (1, 2)]
    root = _root(tmp_path, [json.dumps({"users": users[:1]})])
    target = f"{tmp_path}/out"
    documents.load_registry_documents(spark, root, target)
    _root(tmp_path, [json.dumps({"users": users[:1]}), json.dumps({"users": users})])
    assert [(r["doc_id"], r["radio_id"]) for r in documents.load_registry_documents(spark, root, target).collect()] == [(1, 2)]


def test_empty_tables(spark, tmp_path):
    assert documents.load_registry_documents(spark, _root(tmp_path, [])).count() == 0
