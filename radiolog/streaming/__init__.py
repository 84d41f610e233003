"""Structured Streaming versions of the ingest and of the running aggregates.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` in a way that a replayed micro-batch (after a failure between
the write and the commit of progress) changes nothing.
"""

from radiolog.streaming.jobs import (
    active_calls_stream,
    ingest_frames_stream,
    read_active_calls,
    read_running,
    start_active_calls,
    start_bridge_activity,
    start_call_rejects,
    start_ingest,
    start_last_heard,
    start_registry_loads,
    start_talkgroup_activity,
    stream_bridge_activity,
    stream_call_rejects,
    stream_last_heard,
    stream_registry_loads,
    stream_talkgroup_activity,
)
from radiolog.streaming.polls import read_unanswered_polls, start_poll_watch, stream_unanswered_polls
from radiolog.streaming.sources import read_stream

__all__ = [
    "active_calls_stream",
    "ingest_frames_stream",
    "read_active_calls",
    "read_running",
    "read_stream",
    "read_unanswered_polls",
    "start_active_calls",
    "start_bridge_activity",
    "start_call_rejects",
    "start_ingest",
    "start_last_heard",
    "start_poll_watch",
    "start_registry_loads",
    "start_talkgroup_activity",
    "stream_bridge_activity",
    "stream_call_rejects",
    "stream_last_heard",
    "stream_registry_loads",
    "stream_talkgroup_activity",
    "stream_unanswered_polls",
]
