"""Every job on a data root whose tables exist but hold no rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from radiolog import schemas
from radiolog.plans import  exports

A = "2024-12-31 00:00:00"

ARROW = {
    "string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC"), "float": pa.float32(), "double": pa.float64(),
    "int": pa.int32(), "bigint": pa.int64(),
}


def _empty(path, schema):
    fields = [(f.name, ARROW[f.dataType.simpleString()]) for f in schema.fields]
    pq.write_table(pa.Table.from_pylist([], schema=pa.schema(fields)), path)


@pytest.fixture(scope="module")
def empty_root(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    _empty(f"{root}/frames.parquet", schemas.FRAMES)
    _empty(f"{root}/call_log.parquet", schemas.CALL_LOG)
    _empty(f"{root}/cursor_log.parquet", schemas.CURSOR_LOG)
    _empty(f"{root}/id_history.parquet", schemas.ID_HISTORY)
    _empty(f"{root}/registry_entries.parquet", schemas.REGISTRY_ENTRIES)
    _empty(f"{root}/polls.parquet", schemas.POLLS)
    return root


def test_exports_on_empty_tables(spark, empty_root, tmp_path):
    assert [r.line for r in exports.anytone_contacts_csv(spark, empty_root, path=str(tmp_path / "a.csv")).collect()] == [
        "No.,Radio ID,Callsign,Name,City,State,Country,Remarks,Call Type,Call Alert"
    ]
    assert exports.roster_json_export(spark, empty_root, path=str(tmp_path / "r.json")).first().json == "[]"
    counts = {r.kind: r.n_lines for r in exports.export_contact_bundle(spark, empty_root, out_dir=str(tmp_path / "b")).collect()}
    assert counts == {"tyt": 0, "anytone": 1, "roster_json": 1}
    assert os.path.getsize(tmp_path / "b" / "contacts-tyt.csv") == 0
