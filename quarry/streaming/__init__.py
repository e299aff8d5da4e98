"""Structured Streaming jobs: file and rate sources, checkpointed table sinks, running counts."""

from quarry.streaming.core import (
    AVAILABLE_NOW,
    EVERY_5_SECONDS,
    align_to,
    drain,
    prefer_rocksdb_state,
    read_stream_files,
    read_stream_rate,
    read_stream_table,
    running_count,
    stop_all,
    stream_to_table,
)

__all__ = [
    "AVAILABLE_NOW",
    "EVERY_5_SECONDS",
    "align_to",
    "drain",
    "prefer_rocksdb_state",
    "read_stream_files",
    "read_stream_rate",
    "read_stream_table",
    "running_count",
    "stop_all",
    "stream_to_table",
]
