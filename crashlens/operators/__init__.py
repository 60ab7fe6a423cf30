"""Reusable DataFrame operators shared by the analyses."""

from crashlens.operators.ranking import (
    asc, desc, nth_per_group, position_band, rank_band, rank_within, top_n,
)
from crashlens.operators.versions import distinct_rows, latest_versions, row_counts

__all__ = [
    "asc", "desc", "distinct_rows", "latest_versions", "nth_per_group",
    "position_band", "rank_band", "rank_within", "row_counts", "top_n",
]
