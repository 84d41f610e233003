"""Results do not depend on the session time zone."""

import pytest

from radiolog.plans import calls, feed
from tests.compare import diff, rows_of_spark


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_results_match_utc_session(spark, sf01, zone):
    jobs = [
        lambda: feed.call_times(spark, sf01),
        lambda: feed.decoded_calls(spark, sf01),
        lambda: calls.future_dated_calls(spark, sf01, as_of="2024-12-31 00:00:00"),
        lambda: calls.bridge_daily_volume(spark, sf01),
        lambda: calls.talkgroup_hourly_profile(spark, sf01),
        lambda: calls.talkgroup_activity(spark, sf01, as_of="2024-12-31 00:00:00"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    want = [rows_of_spark(job()) for job in jobs]
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [rows_of_spark(job()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for a, b in zip(got, want):
        assert diff(a, b) is None
