"""Skew-safe building blocks for ordered work inside very long recordings.

A recording may hold a large share of all rows, so nothing here partitions by
``series_id`` alone. Positions, halos and numbering are computed per bounded
bucket or chunk, with small per-bucket tables carrying offsets between them.
"""

from somnus.plans.ordered import (
    add_positions,
    chunk_with_halo,
    dense_row_ids,
    next_in_series,
    prefix_over_chunks,
)

__all__ = [
    "add_positions",
    "chunk_with_halo",
    "dense_row_ids",
    "next_in_series",
    "prefix_over_chunks",
]
