"""Readers for the pipeline's inputs and tables."""

from ticklake.sources.tables import (
    envelope_stream,
    envelope_stream_of,
    keyed_changes_stream_of,
    read_checkpoints,
    read_envelopes,
    read_json_lines,
    read_keyed_changes,
    read_keyed_table_files,
    read_metric_points,
    read_producer_log,
    table_path,
)

__all__ = [
    "envelope_stream",
    "envelope_stream_of",
    "keyed_changes_stream_of",
    "read_checkpoints",
    "read_envelopes",
    "read_json_lines",
    "read_keyed_changes",
    "read_keyed_table_files",
    "read_metric_points",
    "read_producer_log",
    "table_path",
]
