"""Column expressions shared by the operators."""

from somnus.functions.columns import (
    calendar_parts,
    normalise_event,
    offset_text,
    parse_local_timestamp,
    quantize_angle,
    quantize_motion,
    series_md5_fold,
)

__all__ = [
    "calendar_parts",
    "normalise_event",
    "offset_text",
    "parse_local_timestamp",
    "quantize_angle",
    "quantize_motion",
    "series_md5_fold",
]
