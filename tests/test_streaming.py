"""Streams against batch results, with inputs split over several micro-batches
and a stop and restart in the middle."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from radiolog import streaming
from radiolog.functions import talkgroup
from radiolog.plans import feed, registry
from tests import feed_reference as ref
from tests.compare import diff, rows_of_spark
from tests.test_feed_brute_force import KEY, _norm

N_FILES = 4


def _split_into_files(src: str, folder: str, n: int, by: str | None = None) -> list[str]:
    """Write the rows of ``src`` in order as ``n`` files (or one file per value of
    ``by``), with increasing modification times so they stream in that order."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    paths = []
    if by:
        values = sorted(set(table.column(by).to_pylist()))
        chunks = [table.filter(pq_equal(table, by, v)) for v in values]
    else:
        size = -(-table.num_rows // n)
        chunks = [table.slice(i * size, size) for i in range(n)]
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def pq_equal(table, col, value):
    import pyarrow.compute as pc

    return pc.equal(table.column(col), value)


def _root_with_stream_input(scratch, src_root, table, n, by=None, keep=None):
    """A data root whose ``table`` is a folder of files; the other tables link to ``src_root``."""
    root = f"{scratch}/root"
    os.makedirs(root, exist_ok=True)
    for t in ("frames", "call_log", "id_history", "registry_entries", "cursor_log"):
        if t != table and not os.path.exists(f"{root}/{t}.parquet"):
            os.symlink(f"{src_root}/{t}.parquet", f"{root}/{t}.parquet")
    staged = _split_into_files(f"{src_root}/{table}.parquet", f"{scratch}/staged", n, by)
    folder = f"{root}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    return root, staged, folder


def _publish(staged, folder, upto):
    for p in staged[:upto]:
        dst = f"{folder}/{os.path.basename(p)}"
        if not os.path.exists(dst):
            os.link(p, dst)


def _sequential_ingest(src_root, staged):
    stored = {tuple(r[k] for k in KEY) for r in ref.read_rows(f"{src_root}/call_log.parquet")}
    out = {}
    for path in staged:
        _, calls_, _ = ref.decode(ref.read_rows(path))
        best = {}
        for c in calls_:
            k = tuple(c[x] for x in KEY)
            if k in stored or k in out:
                continue
            rank = (c["fetched_at"], c["cbridge"], c["pos"])
            if k not in best or rank < best[k][0]:
                best[k] = (rank, c)
        for k, (_, c) in best.items():
            out[k] = c
    return [
        (c["time"], c["duration"], c["source_peer"], c["peer_id"], c["source_radio"], c["radio_id"], c["dest_group"],
         c["talkgroup"], c["site"], c["rssi"], c["loss_rate"], c["cbridge"], c["time"].astimezone(dt.timezone.utc).date())
        for c in out.values()
    ]


def test_ingest_stream_with_restart(spark, sf01, scratch):
    root, staged, folder = _root_with_stream_input(scratch, sf01, "frames", N_FILES)
    target, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _publish(staged, folder, 2)
    streaming.ingest_frames_stream(spark, root, target=target, checkpoint=ckpt, max_files_per_trigger=1)
    _publish(staged, folder, N_FILES)
    final = streaming.ingest_frames_stream(spark, root, target=target, checkpoint=ckpt, max_files_per_trigger=1)
    got = rows_of_spark(final)
    assert diff(got, _norm(_sequential_ingest(sf01, staged))) is None
    log = spark.read.parquet(f"{target}/ingest_log").drop("batch_id")
    assert diff(rows_of_spark(log), rows_of_spark(feed.ingest_log_rows(spark, sf01))) is None


def test_replayed_micro_batch_adds_nothing(spark, sf01, scratch):
    target = f"{scratch}/out"
    batch = feed.frames(spark, sf01)
    for _ in range(2):
        streaming.jobs.ingest_micro_batch(
            spark, batch, 0, f"{target}/calls", f"{target}/ingest_log", f"{target}/call_rejects", [f"{sf01}/call_log.parquet"]
        )
    assert diff(rows_of_spark(spark.read.parquet(f"{target}/calls")), rows_of_spark(feed.ingest_frames(spark, sf01))) is None
    assert spark.read.parquet(f"{target}/ingest_log").count() == feed.ingest_log_rows(spark, sf01).count()
    assert spark.read.parquet(f"{target}/call_rejects").count() == feed.call_rejects(spark, sf01).count()


def test_reject_stream(spark, sf01, scratch):
    root, staged, folder = _root_with_stream_input(scratch, sf01, "frames", N_FILES)
    _publish(staged, folder, N_FILES)
    got = streaming.stream_call_rejects(spark, root, target=f"{scratch}/out", max_files_per_trigger=1)
    assert diff(rows_of_spark(got), rows_of_spark(feed.call_rejects(spark, sf01))) is None


def test_bridge_activity_stream(spark, sf01, scratch):
    root, staged, folder = _root_with_stream_input(scratch, sf01, "frames", N_FILES)
    _publish(staged, folder, N_FILES)
    got = streaming.stream_bridge_activity(spark, root, target=f"{scratch}/out", max_files_per_trigger=1)
    want = streaming.jobs.bridge_activity_aggregate(feed.frames(spark, sf01))
    assert diff(rows_of_spark(got.select(*want.columns)), rows_of_spark(want)) is None


def test_active_calls_stream(spark, sf01, scratch):
    root, staged, folder = _root_with_stream_input(scratch, sf01, "frames", N_FILES)
    _publish(staged, folder, N_FILES)
    got = streaming.active_calls_stream(spark, root, target=f"{scratch}/out", max_files_per_trigger=1)
    assert diff(rows_of_spark(got), rows_of_spark(feed.active_calls(spark, sf01))) is None


def test_call_aggregate_streams(spark, sf01, scratch):
    root, staged, folder = _root_with_stream_input(scratch, sf01, "call_log", N_FILES)
    _publish(staged, folder, N_FILES)
    tg = streaming.stream_talkgroup_activity(spark, root, target=f"{scratch}/tg", max_files_per_trigger=1)
    log = spark.read.parquet(f"{sf01}/call_log.parquet")
    want_tg = log.groupBy(talkgroup("dest_group").alias("talkgroup")).agg(F.count(F.lit(1)).alias("n_calls"), F.max("time").alias("last_heard"))
    assert diff(rows_of_spark(tg.select(*want_tg.columns)), rows_of_spark(want_tg)) is None
    lh = streaming.stream_last_heard(spark, root, target=f"{scratch}/lh", max_files_per_trigger=1)
    want_lh = log.filter("radio_id > 0").groupBy("radio_id").agg(F.max("time").alias("last_heard"), F.count(F.lit(1)).alias("n_calls"))
    assert diff(rows_of_spark(lh.select(*want_lh.columns)), rows_of_spark(want_lh)) is None


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_registry_stream_with_restart(spark, data_dir, scratch, where):
    src = f"{data_dir}/{where}"
    root, staged, folder = _root_with_stream_input(scratch, src, "registry_entries", 0, by="load_no")
    target, ckpt = f"{scratch}/history", f"{scratch}/ckpt"
    _publish(staged, folder, 1)
    streaming.stream_registry_loads(spark, root, target=target, checkpoint=ckpt, max_files_per_trigger=1)
    _publish(staged, folder, len(staged))
    got = streaming.stream_registry_loads(spark, root, target=target, checkpoint=ckpt, max_files_per_trigger=1)
    assert diff(rows_of_spark(got), rows_of_spark(registry.replay_registry_rows(spark, src))) is None


def test_running_aggregate_while_files_arrive(spark, sf01, scratch):
    root, staged, folder = _root_with_stream_input(scratch, sf01, "call_log", N_FILES)
    stream = streaming.read_stream(spark, folder, streaming.jobs.schemas.CALL_LOG, max_files_per_trigger=1)
    path, ckpt = f"{scratch}/lh", f"{scratch}/ckpt"
    query = streaming.start_last_heard(stream, path, ckpt, trigger={"processingTime": "1 second"})
    try:
        for upto in (1, N_FILES):
            _publish(staged, folder, upto)
            query.processAllAvailable()
            seen = spark.read.parquet(*staged[:upto]) if upto == 1 else spark.read.parquet(f"{sf01}/call_log.parquet")
            want = seen.filter("radio_id > 0").groupBy("radio_id").agg(
                F.max("time").alias("last_heard"), F.count(F.lit(1)).alias("n_calls")
            )
            got = streaming.read_running(spark, path, ["radio_id"])
            assert diff(rows_of_spark(got.select(*want.columns)), rows_of_spark(want)) is None
    finally:
        query.stop()
