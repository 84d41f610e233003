"""Feed jobs against a plain-Python decoder on the sf0.01 tables and the odd copy."""

import datetime as dt
from collections import defaultdict

import pytest

from radiolog import schemas, streaming
from radiolog.plans import feed
from tests import feed_reference as ref
from tests.compare import diff, rows_of_spark

DECODED_COLUMNS = ["cbridge", "fetched_at", "update_number", "pos", "time", "duration", "source_peer", "peer_id",
                   "source_radio", "radio_id", "dest_group", "talkgroup", "site", "rssi", "loss_rate"]
KEY = ("time", "source_peer", "source_radio", "dest_group")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    frames = ref.read_rows(f"{root}/frames.parquet")
    return root, frames, ref.decode(frames)


def _norm(rows):
    from tests.compare import _norm as n

    return [tuple(n(v) for v in r) for r in rows]


def test_call_rejects(spark, case):
    root, _, (rejects, _, _) = case
    assert diff(rows_of_spark(feed.call_rejects(spark, root)), _norm(rejects)) is None


def test_decoded_calls(spark, case):
    root, _, (_, calls, _) = case
    want = [tuple(c[k] for k in DECODED_COLUMNS) for c in calls]
    assert diff(rows_of_spark(feed.decoded_calls(spark, root)), _norm(want)) is None


def test_call_times(spark, case):
    root, _, (_, _, accepted) = case
    pairs = {(f["fetched_at"], rec.split(ref.VT)[0]) for f, _, _, done in accepted for rec in done}
    want = [(f, t, ref.call_time(t, f), ref.call_time(t, f, roll=True)) for f, t in pairs]
    assert diff(rows_of_spark(feed.call_times(spark, root)), _norm(want)) is None


def test_duplicate_reports(spark, case):
    root, _, (_, calls, _) = case
    groups = defaultdict(list)
    for c in calls:
        groups[tuple(c[k] for k in KEY)].append(c)
    want = [
        (*k, len(g), len({c["cbridge"] for c in g}), min(c["fetched_at"] for c in g), len({c["duration"] for c in g}))
        for k, g in groups.items() if len(g) > 1
    ]
    assert diff(rows_of_spark(feed.duplicate_reports(spark, root)), _norm(want)) is None


def test_reject_summary(spark, case):
    root, _, (rejects, _, _) = case
    groups = defaultdict(list)
    for r in rejects:
        groups[(r[0], r[3])].append(r[1])
    want = [(b, reason, len(ts), max(ts)) for (b, reason), ts in groups.items()]
    assert diff(rows_of_spark(feed.reject_summary(spark, root)), _norm(want)) is None


def test_late_deliveries(spark, case):
    root, _, (_, calls, _) = case
    want = []
    for c in calls:
        lag = (c["fetched_at"] - c["time"]).total_seconds() - c["duration"]
        if lag > 300:
            want.append((c["cbridge"], c["fetched_at"], c["pos"], c["time"], c["radio_id"], lag))
    assert diff(rows_of_spark(feed.late_deliveries(spark, root)), _norm(want), rel=1e-9) is None


def test_feed_gaps(spark, case):
    root, _, (_, _, accepted) = case
    per = defaultdict(set)
    for f, _, _, _ in accepted:
        per[f["cbridge"]].add(f["fetched_at"])
    want = []
    for b, ts in per.items():
        ts = sorted(ts)
        for a, c in zip(ts, ts[1:]):
            if (c - a) > dt.timedelta(minutes=10):
                want.append((b, a, c, (c - a).total_seconds()))
    assert diff(rows_of_spark(feed.feed_gaps(spark, root)), _norm(want)) is None


def _active(accepted):
    newest = {}
    for f, _, acts, _ in accepted:
        key = (f["fetched_at"], acts)
        cur = newest.get(f["cbridge"])
        if cur is None or key > cur:
            newest[f["cbridge"]] = key
    want = []
    for b, (fetched, acts) in newest.items():
        for pos, rec in enumerate(acts):
            p = rec.split(ref.VT)
            want.append((b, pos, fetched, ref.call_time(p[0], fetched), p[3], ref.dmr_id(p[3]), p[4]))
    return _norm(want)


def test_active_calls(spark, case):
    root, _, (_, _, accepted) = case
    assert diff(rows_of_spark(feed.active_calls(spark, root)), _active(accepted)) is None


def test_active_calls_of_busy_idle_and_rejected_frames(spark, case, tmp_path):
    """The captured frames without idle ones, so that each ends with calls in progress; then
    one bridge sends a frame without an end, and another falls idle."""
    _, frames, _ = case
    busy = [f for f in frames if ref.IDLE not in f["body"]]
    bridges = sorted({f["cbridge"] for f in busy})
    later = max(f["fetched_at"] for f in frames) + dt.timedelta(seconds=5)
    frames = busy + [{"cbridge": bridges[0], "fetched_at": later, "body": "garbage"}]
    for name, extra in (("busy", []), ("idle", [{"cbridge": bridges[-1], "fetched_at": later, "body": f"{ref.IDLE}{ref.BS}7"}])):
        root = f"{tmp_path}/{name}"
        spark.createDataFrame(frames + extra, schemas.FRAMES).repartition(3).write.parquet(f"{root}/frames.parquet")
        want = _active(ref.decode(frames + extra)[2])
        assert {r[0] for r in want} == set(bridges[: len(bridges) - len(extra)])
        assert diff(rows_of_spark(feed.active_calls(spark, root)), want) is None
        assert diff(rows_of_spark(streaming.active_calls_stream(spark, root, max_files_per_trigger=1)), want) is None


def test_redelivered_stored_calls(spark, case):
    root, _, (_, calls, _) = case
    stored = {tuple(r[k] for k in KEY): r for r in ref.read_rows(f"{root}/call_log.parquet")}
    groups = defaultdict(list)
    for c in calls:
        groups[tuple(c[k] for k in KEY)].append(c["duration"])
    want = []
    for k, durs in groups.items():
        if k in stored:
            s = stored[k]
            want.append((*k, len(durs), s["duration"], all(d == s["duration"] for d in durs), s["cbridge"]))
    assert diff(rows_of_spark(feed.redelivered_stored_calls(spark, root)), _norm(want)) is None


def brute_force_ingest(root, calls):
    stored = {tuple(r[k] for k in KEY) for r in ref.read_rows(f"{root}/call_log.parquet")}
    best = {}
    for c in calls:
        k = tuple(c[x] for x in KEY)
        if k in stored:
            continue
        rank = (c["fetched_at"], c["cbridge"], c["pos"])
        if k not in best or rank < best[k][0]:
            best[k] = (rank, c)
    out = []
    for _, c in best.values():
        out.append((c["time"], c["duration"], c["source_peer"], c["peer_id"], c["source_radio"], c["radio_id"],
                    c["dest_group"], c["talkgroup"], c["site"], c["rssi"], c["loss_rate"], c["cbridge"],
                    c["time"].astimezone(dt.timezone.utc).date()))
    return out


def test_ingest_frames_and_rerun(spark, case, scratch):
    root, _, (_, calls, _) = case
    appended = rows_of_spark(feed.ingest_frames(spark, root, target=scratch))
    assert diff(appended, _norm(brute_force_ingest(root, calls))) is None
    again = feed.ingest_frames(spark, root, target=scratch)
    assert again.count() == 0
    table = spark.read.parquet(f"{scratch}/calls")
    assert table.count() == len(appended)
    log = spark.read.parquet(f"{scratch}/ingest_log")
    assert log.count() == feed.ingest_log_rows(spark, root).count()


def test_ingest_retry_after_a_stop_between_calls_and_cursor_log(spark, sf01, scratch):
    frames_df = feed.frames(spark, sf01)
    stored = [f"{sf01}/call_log.parquet"]
    calls_path, log_path, rejects_path = f"{scratch}/calls", f"{scratch}/log", f"{scratch}/rejects"
    from radiolog.operators import frames as fr

    first = feed.append_calls(spark, fr.decoded_calls(frames_df), calls_path, stored).count()
    retried = feed.ingest_frames_into(spark, frames_df, calls_path, log_path, rejects_path, stored)
    assert first > 0 and retried.count() == 0
    assert spark.read.parquet(calls_path).count() == first
    assert spark.read.parquet(log_path).count() == feed.ingest_log_rows(spark, sf01).count()
    assert spark.read.parquet(rejects_path).count() == feed.call_rejects(spark, sf01).count()
