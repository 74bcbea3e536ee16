"""Readers and writers with declared schemas."""

from somnus.sources.io import (
    read_annotations,
    read_candidates,
    read_events_csv,
    read_series,
    read_table,
    table_exists,
    write_events_csv,
    write_table,
)

__all__ = [
    "read_annotations",
    "read_candidates",
    "read_events_csv",
    "read_series",
    "read_table",
    "table_exists",
    "write_events_csv",
    "write_table",
]
