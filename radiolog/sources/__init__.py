"""Typed readers for the stored tables and the captured feed."""

from radiolog.sources.tables import (
    call_keys,
    read_call_log,
    read_calls,
    read_cursor_log,
    read_frames,
    read_id_history,
    read_registry_entries,
    read_registry_json,
    read_table,
    table_path,
    work_root,
)

__all__ = [
    "call_keys",
    "read_call_log",
    "read_calls",
    "read_cursor_log",
    "read_frames",
    "read_id_history",
    "read_registry_entries",
    "read_registry_json",
    "read_table",
    "table_path",
    "work_root",
]
