"""Column expressions used across the pipeline; all run inside the JVM."""

from ticklake.functions.codec import decode_payload, encode_payload, wire_payload
from ticklake.functions.time import (
    commit_stamp,
    epoch_millis,
    floor_div,
    iso_millis_text,
    millis_between,
    ms_part,
    parse_commit_time,
    timestamp_text,
)

__all__ = [
    "decode_payload",
    "encode_payload",
    "wire_payload",
    "commit_stamp",
    "floor_div",
    "iso_millis_text",
    "millis_between",
    "ms_part",
    "parse_commit_time",
    "timestamp_text",
]
