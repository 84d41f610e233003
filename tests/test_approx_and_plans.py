"""Approximate answers within their stated error, and plan shape: no Python
evaluation anywhere, and window and key filters pushed into the Parquet scans."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from radiolog.plans import calls, exports, feed, registry
from tests.feed_reference import talkgroup


@pytest.fixture(scope="module")
def call_rows(sf01):
    return pq.read_table(f"{sf01}/call_log.parquet", columns=["time", "duration", "radio_id", "dest_group"]).to_pylist()


def test_talkgroup_radios_approx(spark, sf01, call_rows):
    exact = defaultdict(set)
    n = defaultdict(int)
    for r in call_rows:
        tg = talkgroup(r["dest_group"])
        n[tg] += 1
        if r["radio_id"] > 0:
            exact[tg].add(r["radio_id"])
    got = {r.talkgroup: r for r in calls.talkgroup_radios_approx(spark, sf01).collect()}
    assert set(got) == set(n)
    for tg, row in got.items():
        want = len(exact[tg])
        assert row.n_calls == n[tg]
        assert row.n_radios_est == want if want == 0 else abs(row.n_radios_est - want) <= 0.05 * want


def test_daily_active_radios_approx(spark, sf01, call_rows):
    exact = defaultdict(set)
    n = defaultdict(int)
    for r in call_rows:
        d = r["time"].date()
        n[d] += 1
        if r["radio_id"] > 0:
            exact[d].add(r["radio_id"])
    got = {r.call_date: r for r in calls.daily_active_radios_approx(spark, sf01).collect()}
    assert set(got) == set(n)
    for d, row in got.items():
        assert row.n_calls == n[d]
        assert abs(row.n_radios_est - len(exact[d])) <= 0.02 * len(exact[d])


def test_call_duration_quantiles_rank_error(spark, sf01, call_rows):
    per = defaultdict(list)
    for r in call_rows:
        per[talkgroup(r["dest_group"])].append(r["duration"])
    got = {r.talkgroup: r for r in calls.call_duration_quantiles(spark, sf01).collect()}
    assert set(got) == set(per)
    for tg, values in per.items():
        values.sort()
        n = len(values)
        assert got[tg].n_calls == n
        for q, est in ((0.5, got[tg].p50), (0.95, got[tg].p95)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-6]
            assert ranks, (tg, q, est)
            assert min(ranks) <= target + slack and max(ranks) >= target - slack, (tg, q, est)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "talkgroup_activity": lambda s, d: calls.talkgroup_activity(s, d, as_of="2024-12-31 00:00:00"),
    "recent_calls_with_users": lambda s, d: calls.recent_calls_with_users(s, d, as_of="2024-12-31 00:00:00"),
    "radio_activity": calls.radio_activity,
    "decoded_calls": feed.decoded_calls,
    "call_times": feed.call_times,
    "feed_gaps": feed.feed_gaps,
    "contacts": exports.contacts,
    "last_heard_users": registry.last_heard_users,
    "registry_load_diff": lambda s, d: registry.registry_load_diff(s, d, 6),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf01, name):
    plan = _plan(JOBS[name](spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_window_filter_reaches_scan(spark, sf01):
    plan = _plan(calls.talkgroup_activity(spark, sf01, as_of="2024-12-31 00:00:00"))
    assert "PushedFilters: [IsNotNull(time), GreaterThan(time," in plan
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert {c.split(":")[0] for c in schema.split(",")} == {"time", "dest_group"}


def test_radio_filter_reaches_both_scans(spark, sf01):
    plan = _plan(calls.calls_by_radio(spark, sf01, 1000001))
    assert plan.count("EqualTo(radio_id,1000001)") == 2


def test_user_lookup_filter_passes_the_newest_version_pick(spark, sf01):
    plan = _plan(registry.user_by_id(spark, sf01, 1000001))
    assert "EqualTo(radio_id,1000001)" in plan


def test_callsign_filter_stays_above_the_pick(spark, sf01):
    plan = _plan(registry.users_by_callsign(spark, sf01, "qa1bc"))
    assert "EqualTo(callsign" not in plan.split("FileScan")[-1]
