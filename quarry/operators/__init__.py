"""Relational building blocks over DataFrames: rankings, ordinals, scalars, dedup and merges."""

from quarry.operators.ranking import (
    asc,
    best_row,
    desc,
    extremes,
    first_n_per_group,
    sort_rows,
    top_k,
)
from quarry.operators.ordinal import row_ordinal
from quarry.operators.running import positions, running_total

__all__ = [
    "asc",
    "best_row",
    "desc",
    "extremes",
    "first_n_per_group",
    "positions",
    "row_ordinal",
    "running_total",
    "sort_rows",
    "top_k",
]
