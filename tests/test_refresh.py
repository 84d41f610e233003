"""The regular update lists what the refreshed tables hold, and a second run stores nothing more."""

from radiolog.operators import views
from radiolog.plans import calls, exports, feed, refresh, registry
from radiolog.plans.tables import call_log, id_history
from tests.compare import diff, rows_of_spark


def test_refresh_twice(spark, sf001, scratch):
    first = rows_of_spark(refresh.refresh_contact_lists(spark, sf001, scratch))
    stored = {t: spark.read.parquet(f"{scratch}/{t}").count() for t in ("calls", "ingest_log", "call_rejects", "history")}
    heard = call_log(spark, sf001).select("radio_id", "time").union(feed.decoded_calls(spark, sf001).select("radio_id", "time"))
    history = id_history(spark, sf001).unionByName(registry.replay_registry_rows(spark, sf001))
    expected = rows_of_spark(exports.contacts_of(views.last_heard_users(heard, history)))
    assert diff(first, expected) is None
    assert diff(first, rows_of_spark(refresh.refresh_contact_lists(spark, sf001, scratch))) is None
    assert stored == {t: spark.read.parquet(f"{scratch}/{t}").count() for t in stored}


def test_repaired_calls_need_no_repair(spark, sf001, scratch):
    as_of = "2024-12-31 00:00:00"
    repairs = calls.repair_year_ahead_calls(spark, sf001, as_of, scratch)
    repaired = calls.read_repaired_calls(spark, scratch)
    assert repaired.count() == call_log(spark, sf001).count() - repairs.filter("dropped").count()
    assert calls.year_ahead_repairs(repaired, as_of).count() == 0
    assert repaired.join(repairs.filter("not dropped"), "id").filter("time <> new_time").count() == 0
