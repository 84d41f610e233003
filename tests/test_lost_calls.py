"""Calls in progress that never arrived, against the plain-Python decoder."""

import datetime as dt

import pytest

from radiolog import schemas
from radiolog.plans.losses import lost_calls
from tests import feed_reference as ref
from tests.compare import _norm, diff, rows_of_spark

UTC = dt.timezone.utc


def key(time, peer, radio, dest):
    local = time.astimezone(ref.LA)
    return local.month, local.day, local.time().replace(microsecond=local.microsecond // 1000 * 1000, fold=0), peer, radio, dest


def brute_force(frames, stored):
    _, calls, accepted = ref.decode(frames)
    known = {key(*(c[k] for k in ("time", "source_peer", "source_radio", "dest_group"))) for c in [*calls, *stored] if c["time"]}
    newest, seen = {}, {}
    for f, _, active, _ in accepted:
        shown = {}
        for fields in (record.split(ref.VT) for record in active):
            time = ref.call_time(fields[0], f["fetched_at"])
            if time:
                call = key(time, *fields[2:5])
                shown[call] = True
                seen.setdefault(call, []).append((f["fetched_at"], time, ref.duration(fields[1])))
        newest[f["cbridge"]] = max(newest.get(f["cbridge"], (f["fetched_at"], active, shown)), (f["fetched_at"], active, shown), key=lambda n: n[:2])
    going_on = {call for _, _, shown in newest.values() for call in shown}
    rows = []
    for call, shows in seen.items():
        if call not in known and call not in going_on:
            first = min(shows, key=lambda s: s[0])
            rows.append((first[1], *call[3:], ref.dmr_id(call[4]), first[0], max(s[0] for s in shows), max((s[2] for s in shows if s[2] is not None), default=None)))
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    want = brute_force(ref.read_rows(f"{root}/frames.parquet"), ref.read_rows(f"{root}/call_log.parquet"))
    assert want
    assert diff(rows_of_spark(lost_calls(spark, root)), want) is None


def test_what_saves_a_call(spark, tmp_path):
    """Invented frames: each label says what becomes of its call."""

    def record(label, time="23:30:00.1239 Dec 31", duration="2"):
        return ref.VT.join([time, duration, "P 310001", label, "Oregon 1", "-90", "s", "0"])

    def frame(minute, active, done=(), bridge="b"):
        body = ref.TAB.join(active) + ref.BS + ref.TAB.join(["7", *done])
        return {"cbridge": bridge, "fetched_at": dt.datetime(2025, 1, 1, 7, 31 + minute, tzinfo=UTC), "body": body}

    labels = ["lost 1000001", "finished", "stored a year ahead", "on another bridge", "rejected", "too large 99999999999"]
    frames = [
        frame(0, [record(x) for x in labels] + [record("no time", "bad")]),
        frame(1, [record(labels[0], duration="n/a"), record(labels[0], duration="9")]),
        frame(2, [ref.IDLE], [record("finished"), record("rejected", duration="n/a")]),
        frame(0, [record("on another bridge")], bridge="c"),
    ]
    stored = (1, dt.datetime(2026, 1, 1, 7, 30, 0, 123000, tzinfo=UTC), 2.0, "P 310001", 310001, "stored a year ahead", -1, "Oregon 1", "s", 0.0, 0.0, "b")
    spark.createDataFrame(frames + frames[:1], schemas.FRAMES).write.parquet(f"{tmp_path}/frames.parquet")
    spark.createDataFrame([stored], schemas.CALL_LOG).write.parquet(f"{tmp_path}/call_log.parquet")
    found = {r.source_radio: r for r in lost_calls(spark, str(tmp_path)).collect()}
    assert found.keys() == {"lost 1000001", "rejected", "too large 99999999999"}
    lost = found["lost 1000001"]
    assert (lost.radio_id, lost.seen_seconds, lost.last_seen_at - lost.first_seen_at) == (1000001, 9.0, dt.timedelta(minutes=1))
    assert found["too large 99999999999"].radio_id is None
