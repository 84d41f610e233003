"""Registry loads, contact files and operator groups, on small made-up tables
and on the sf0.01 tables."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from radiolog import schemas
from radiolog.plans import exports, registry
from tests.compare import diff, rows_of_spark

UTC = dt.timezone.utc


def _write(path, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)


CALL_LOG = pa.schema([
    ("id", pa.int64()), ("time", pa.timestamp("us", tz="UTC")), ("duration", pa.float32()), ("source_peer", pa.string()),
    ("peer_id", pa.int32()), ("source_radio", pa.string()), ("radio_id", pa.int32()), ("dest_group", pa.string()),
    ("site", pa.string()), ("rssi", pa.float64()), ("loss_rate", pa.float64()), ("cbridge", pa.string()),
])
HISTORY = pa.schema([("id", pa.int64()), ("radio_id", pa.int32())] + [(c, pa.string()) for c in schemas.USER_ATTRIBUTES]
                    + [("updated_ts", pa.timestamp("us", tz="UTC")), ("load_no", pa.int32())])
ENTRIES = pa.schema([("load_no", pa.int32()), ("loaded_at", pa.timestamp("us", tz="UTC")), ("pos", pa.int64()),
                     ("radio_id", pa.string())] + [(c, pa.string()) for c in schemas.USER_ATTRIBUTES])


def _user(load, at, pos, rid, callsign, name, surname, city, state, remarks=""):
    # Made-up registry entries for the test.
    return {"load_no": load, "loaded_at": at, "pos": pos, "radio_id": rid, "callsign": callsign, "name": name,
            "surname": surname, "city": city, "state": state, "country": "united states", "remarks": remarks}


@pytest.fixture()
def small_root(tmp_path):
    """A made-up network: three registry loads, a handful of calls."""
    root = str(tmp_path / "root")
    os.makedirs(root)
    l1, l2, l3 = (dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 10, tzinfo=UTC), dt.datetime(2024, 1, 15, 12, tzinfo=UTC))
    entries = [
        _user(1, l1, 0, "3100001", "K7AAA", "mary-ann", "smith", "salem", "oregon"),
        _user(1, l1, 1, "3100002", "k7bbb", "", "jones", "coeur d'alene", "idaho"),
        _user(1, l1, 2, "3100003", "K7AAA", "mary-ann", "smith", "salem", "oregon"),
        _user(2, l2, 0, "3100001", "K7AAA", "mary-ann", "smith", "bend, east", "oregon"),
        _user(2, l2, 1, "3100002", "k7bbb", "", "jones", "coeur d'alene", "idaho"),
        _user(2, l2, 2, "3100003", "K7AAA", "mary-ann", "smith", "salem", "oregon"),
        _user(3, l3, 0, "3100001", "K7AAA", "mary-ann", "smith", "salem", "oregon"),
        _user(3, l3, 1, "3100002", "k7bbb", None, "jones", "coeur d'alene", "idaho", "mobile"),
        _user(3, l3, 2, " 3100004 ", "K7DDD", "dan", "doe", "hood river", "oregon"),
        _user(3, l3, 3, "3100004", "K7DDD", "dan", "doe", "hood river", "oregon"),
    ]
    _write(f"{root}/registry_entries.parquet", entries, ENTRIES)
    _write(f"{root}/id_history.parquet", [], HISTORY)
    t = dt.datetime(2024, 1, 15, 18, 0, 0, 100000, tzinfo=UTC)
    # Made-up calls for the test.
    calls = [
        (1, t, 2.5, "Hill 311001", 311001, "K7AAA 3100001", 3100001, "Oregon 1-2"),
        (2, t + dt.timedelta(minutes=5), 4.0, "Hill 311001", 311001, "K7BBB 3100002", 3100002, "Oregon 1~2-15"),
        (3, t + dt.timedelta(hours=1), 1.5, "Vale 311002", 311002, "3100009", 3100009, "I.84.CC"),
        (4, t + dt.timedelta(hours=2), 0.5, "Vale 311002", 311002, "Unknown", -1, "oregon"),
        (5, t - dt.timedelta(days=2), 3.0, "Hill 311001", 311001, "K7AAA 3100001", 3100001, "Parrot 1"),
    ]
    rows = [{"id": i, "time": tt, "duration": d, "source_peer": p, "peer_id": pid, "source_radio": r, "radio_id": rid,
             "dest_group": g, "site": p.split()[0], "rssi": -90.0, "loss_rate": 0.0, "cbridge": "bridge-a.example.net"}
            for i, tt, d, p, pid, r, rid, g in calls]
    _write(f"{root}/call_log.parquet", rows, CALL_LOG)
    return root


def test_replay_adds_versions_in_order(spark, small_root, tmp_path):
    target = str(tmp_path / "history")
    added = registry.replay_registry_loads(spark, small_root, target=target)
    counts = {r.load_no: r.n for r in added.groupBy("load_no").count().withColumnRenamed("count", "n").collect()}
    assert counts == {1: 3, 2: 1, 3: 2}
    rerun = registry.replay_registry_loads(spark, small_root, target=target)
    assert rerun.count() == 0
    stored = spark.read.parquet(target)
    assert stored.count() == 6
    users = {r.radio_id: r for r in registry.views.current_users(stored).collect()}
    assert users[3100001].city == "bend, east"
    assert 3100003 in users
    assert users[3100004].radio_id == 3100004 and users[3100004].callsign == "K7DDD"


def test_load_rows_without_writing_match_the_load(spark, small_root, tmp_path):
    for load_no in (1, 2, 3):
        planned = registry.load_registry_rows(spark, small_root, load_no)
        written = registry.load_registry(spark, small_root, load_no, target=str(tmp_path / f"h{load_no}"))
        assert diff(rows_of_spark(planned), rows_of_spark(written)) is None


def test_invalid_load_writes_nothing(spark, tmp_path):
    root = str(tmp_path / "root")
    os.makedirs(root)
    at = dt.datetime(2024, 2, 1, tzinfo=UTC)
    # Made-up entries for the test: one over-long callsign, one unreadable radio ID.
    entries = [
        _user(7, at, 0, "3100001", "K7AAA", "a", "b", "c", "d"),
        _user(7, at, 1, "3100002", "K7AAAAAAAAAAAAAAA", "a", "b", "c", "d"),
        _user(8, at, 0, "3100001", "K7AAA", "a", "b", "c", "d"),
        _user(9, at, 0, "31x0001", "K7AAA", "a", "b", "c", "d"),
    ]
    _write(f"{root}/registry_entries.parquet", entries, ENTRIES)
    _write(f"{root}/id_history.parquet", [], HISTORY)
    target = str(tmp_path / "history")
    assert registry.load_registry(spark, root, 7, target=target).count() == 0
    assert not os.path.exists(f"{target}/load_no=7")
    counts = {r.load_no: (r.valid, r.n_added) for r in registry.load_registry_counts(spark, root).collect()}
    assert counts == {7: (False, 0), 8: (True, 1), 9: (False, 0)}
    rejects = {(r.load_no, r.pos): r.reason for r in registry.registry_rejects(spark, root).collect()}
    assert rejects == {(7, 1): "bad_callsign", (9, 0): "bad_radio_id"}


def test_repeated_entries_count_once(spark, small_root, tmp_path):
    entries = pq.read_table(f"{small_root}/registry_entries.parquet")
    doubled = pa.concat_tables([entries, entries.slice(0, 4)])  # made-up repeated delivery of four entries
    root = str(tmp_path / "doubled")
    os.makedirs(root)
    pq.write_table(doubled, f"{root}/registry_entries.parquet")
    os.symlink(f"{small_root}/id_history.parquet", f"{root}/id_history.parquet")
    assert registry.registry_rows(spark, root).count() == entries.num_rows
    counts = {r.load_no: (r.n_entries, r.n_added) for r in registry.load_registry_counts(spark, root).collect()}
    assert counts == {1: (3, 3), 2: (3, 1), 3: (4, 2)}
    assert diff(rows_of_spark(registry.replay_registry_rows(spark, root)), rows_of_spark(registry.replay_registry_rows(spark, small_root))) is None


def _history_from(spark, root, tmp_path):
    target = str(tmp_path / "history")
    registry.replay_registry_loads(spark, root, target=target)
    os.rename(f"{root}/id_history.parquet", f"{root}/id_history.empty")
    os.symlink(target, f"{root}/id_history.parquet")
    return root


def test_contact_files_bytes(spark, small_root, tmp_path):
    root = _history_from(spark, small_root, tmp_path)
    out = str(tmp_path / "bundle")
    counts = {r.kind: r.n_lines for r in exports.export_contact_bundle(spark, root, out_dir=out).collect()}
    assert counts == {"tyt": 2, "anytone": 3, "roster_json": 1}
    tyt = open(f"{out}/contacts-tyt.csv", "rb").read()
    assert tyt == (b'3100002,K7BBB,"",Coeur D\'Alene,Idaho,,United States\n'
                   b'3100001,K7AAA,Mary-Ann,"Bend, East",Oregon,,United States\n')
    anytone = open(f"{out}/contacts-anytone.csv", "rb").read()
    assert anytone == (b"No.,Radio ID,Callsign,Name,City,State,Country,Remarks,Call Type,Call Alert\r\n"
                       b'1,3100002,K7BBB,"",Coeur D\'Alene,Idaho,United States,,Private Call,None\r\n'
                       b'2,3100001,K7AAA,Mary-Ann,"Bend, East",Oregon,United States,,Private Call,None\r\n')
    doc = open(f"{out}/roster.json", "rb").read().decode()
    assert doc.startswith('[{"radio_id":3100009,"callsign":null,"name":null,"city":null,"state":null,"country":null,'
                          '"last_heard":"2024-01-15T19:00:00.100Z"},')
    assert sorted(os.listdir(out)) == ["contacts-anytone.csv", "contacts-tyt.csv", "roster.json"]
    named = str(tmp_path / "named")
    exports.export_contact_bundle(spark, root, out_dir=named, file_names={"tyt": "radio-a.csv"})
    assert sorted(os.listdir(named)) == ["contacts-anytone.csv", "radio-a.csv", "roster.json"]


def test_contacts_with_initial(spark, small_root, tmp_path):
    root = _history_from(spark, small_root, tmp_path)
    names = {r.radio_id: r.name for r in exports.contacts_with_initial(spark, root).collect()}
    assert names == {3100001: "Mary-AnnS", 3100002: "J"}


def test_empty_roster_json(spark, tmp_path):
    root = str(tmp_path / "root")
    os.makedirs(root)
    _write(f"{root}/call_log.parquet", [], CALL_LOG)
    _write(f"{root}/id_history.parquet", [], HISTORY)
    assert exports.roster_json_export(spark, root, path=str(tmp_path / "r.json")).first().json == "[]"
    assert open(tmp_path / "r.json").read() == "[]\n"


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_cs = {}
    for rid, cs in pairs:
        find(rid)
        if cs:
            if cs in by_cs:
                parent[find(rid)] = find(by_cs[cs])
            else:
                by_cs[cs] = rid
    groups = {}
    for rid in parent:
        groups.setdefault(find(rid), []).append(rid)
    return {rid: (min(g), len(g)) for g in groups.values() for rid in g}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_operator_groups_brute_force(spark, data_dir, where):
    root = f"{data_dir}/{where}"
    rows = pq.read_table(f"{root}/id_history.parquet", columns=["radio_id", "callsign"]).to_pylist()
    want = _components([(r["radio_id"], (r["callsign"] or "").upper()) for r in rows])
    got = {r.radio_id: (r.group_id, r.group_size) for r in registry.operator_radio_groups(spark, root).collect()}
    assert got == want


def test_operator_groups_chain(spark, tmp_path):
    root = str(tmp_path / "root")
    os.makedirs(root)
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up chain: 5-4 share A, 4-3 share b/B (case), 3-2 share C, 2-1 share D; 9 alone; 8 has only ''.
    links = [(5, "A"), (4, "a"), (4, "b"), (3, "B"), (3, "C"), (2, "c"), (2, "D"), (1, "d"), (9, "Z"), (8, "")]
    rows = [{"id": i, "radio_id": r, "callsign": cs, "name": None, "surname": None, "city": None, "state": None,
             "country": None, "remarks": None, "updated_ts": at, "load_no": 1} for i, (r, cs) in enumerate(links)]
    _write(f"{root}/id_history.parquet", rows, HISTORY)
    got = {r.radio_id: (r.group_id, r.group_size) for r in registry.operator_radio_groups(spark, root).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 9: (9, 1), 8: (8, 1)}


def test_operator_groups_long_chain(spark, tmp_path):
    root = str(tmp_path / "root")
    os.makedirs(root)
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up chain of 40 radios, each sharing a callsign with the next, listed in reverse.
    links = []
    for i in range(40):
        links.append((100 + i, f"C{i}"))
        links.append((100 + i, f"C{i + 1}"))
    rows = [{"id": n, "radio_id": r, "callsign": cs, "name": None, "surname": None, "city": None, "state": None,
             "country": None, "remarks": None, "updated_ts": at, "load_no": 1} for n, (r, cs) in enumerate(reversed(links))]
    _write(f"{root}/id_history.parquet", rows, HISTORY)
    got = {r.radio_id: (r.group_id, r.group_size) for r in registry.operator_radio_groups(spark, root).collect()}
    assert got == {100 + i: (100, 40) for i in range(40)}


def test_users_by_callsign_matches_current_callsign_only(spark, small_root, tmp_path):
    root = _history_from(spark, small_root, tmp_path)
    assert {r.radio_id for r in registry.users_by_callsign(spark, root, "k7aaa").collect()} == {3100001, 3100003}
    assert registry.users_by_callsign(spark, root, "k7bbb").count() == 0
    assert registry.users_by_callsign(spark, root, None).count() == 0


def test_worked_examples_on_the_small_network(spark, small_root, tmp_path):
    from radiolog.plans import calls

    root = _history_from(spark, small_root, tmp_path)
    as_of = "2024-01-16 00:00:00"
    assert [r.radio_id for r in registry.roster(spark, root).collect()] == [3100009, 3100002, 3100001]
    activity = {r.talkgroup: r.n_calls for r in calls.talkgroup_activity(spark, root, as_of=as_of).collect()}
    assert activity == {"oregon": 1, "I-84 2": 1, "Oregon": 2}
    user = registry.user_by_id(spark, root, 3100002).collect()
    assert len(user) == 1 and user[0].name is None and user[0].callsign == "k7bbb"
    changed = registry.changed_id_history(spark, root, as_of=as_of).collect()
    assert [r.radio_id for r in changed] == [3100002, 3100002]
    assert [r.remarks for r in changed] == [None, "mobile"]


def test_nobody_is_retired_without_a_valid_snapshot(spark, sf01, tmp_path):
    history = spark.read.parquet(f"{sf01}/id_history.parquet")
    entries = spark.read.parquet(f"{sf01}/registry_entries.parquet")
    for name, loads, retired in (("none", [], False), ("invalid", [5], False), ("newest", [4, 5, 6], True)):
        history.write.parquet(f"{tmp_path}/{name}/id_history.parquet")
        entries.filter(entries.load_no.isin(loads)).write.parquet(f"{tmp_path}/{name}/registry_entries.parquet")
        found = rows_of_spark(registry.retired_ids(spark, f"{tmp_path}/{name}"))
        assert bool(found) == retired
