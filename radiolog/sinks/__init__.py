"""Writers: tables, single ordered files and atomically published folders."""

from radiolog.sinks.files import (
    checkpoint_dir,
    exists,
    newest_version,
    publish_folder,
    publish_version,
    write_json_rows,
    write_once,
    write_single_text_file,
)

__all__ = [
    "checkpoint_dir",
    "exists",
    "newest_version",
    "publish_folder",
    "publish_version",
    "write_json_rows",
    "write_once",
    "write_single_text_file",
]
