"""The regular update: take in what was delivered, then publish the contact lists."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from radiolog import sources
from radiolog.operators import views
from radiolog.plans import exports, feed, registry
from radiolog.plans.tables import call_log, id_history
from radiolog.sinks import checkpoint_dir


def refresh_contact_lists(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest the delivered frames and registry snapshots, write both contact files and the
    roster from the refreshed tables, and return the contacts.

    Calls, rejects, cursors and versions are kept under ``target``; each run writes its
    lists to a new folder ``lists-<id>`` there. Every step skips what is already stored, so
    a run after a stop, or over the same deliveries, completes the work and repeats none."""
    target = (target or sources.work_root(spark)).rstrip("/")
    feed.ingest_frames(spark, root, target)
    registry.replay_registry_loads(spark, root, f"{target}/history")
    calls = call_log(spark, root).select("radio_id", "time")
    calls = calls.unionByName(sources.read_calls(spark, f"{target}/calls").select("radio_id", "time"))
    history = id_history(spark, root).unionByName(sources.read_id_history(spark, f"{target}/history"))
    checkpoint_dir(spark)
    heard = views.last_heard_users(calls, history).checkpoint(eager=True)
    exports.export_bundle(heard, f"{target}/lists-{uuid.uuid4().hex}")
    return exports.contacts_of(heard)
