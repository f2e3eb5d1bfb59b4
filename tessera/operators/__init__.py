"""Reusable DataFrame operators with column names and years as parameters."""

from tessera.operators.change import paired_year_change, period_change
from tessera.operators.components import connected_components
from tessera.operators.crosswalk import key_crosswalk
from tessera.operators.pivot import pivot_max
from tessera.operators.rollup import daily_rollup
from tessera.operators.shares import group_totals, share_of_total
from tessera.operators.snapshot import dedup_year, mixed_year_snapshot

__all__ = [
    "connected_components",
    "paired_year_change", "period_change", "key_crosswalk", "pivot_max",
    "daily_rollup", "group_totals", "share_of_total", "dedup_year",
    "mixed_year_snapshot",
]
