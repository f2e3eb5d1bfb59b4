"""Long-to-wide pivot by conditional maximum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_max(table: DataFrame, *, keys: list[str], category: str, value: str,
              labels: dict[str, str]) -> DataFrame:
    """One row per key with the largest ``value`` of each listed category.

    ``labels`` maps a category text (matched exactly) to its output column.
    Unlisted categories only make their key appear. Written as one
    aggregation with partial aggregation, instead of ``pivot``, so the plan
    has a single shuffle.
    """
    return table.groupBy(*keys).agg(*[
        F.max(F.when(F.col(category) == label, F.col(value))).alias(column)
        for label, column in labels.items()])
