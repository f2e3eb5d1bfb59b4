"""Shares of a group total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import percent_of


def _year_rows(table: DataFrame, group: str, year: str, at_year: int | None,
               excluded: str | None) -> DataFrame:
    rows = table
    if at_year is not None:
        rows = rows.filter(F.col(year) == at_year)
    if excluded is not None:
        rows = rows.filter(F.col(group) != excluded)
    return rows


def group_totals(table: DataFrame, *, group: str = "country", year: str = "year",
                 value: str = "population", category: str = "religion",
                 excluded: str | None = "All Countries") -> DataFrame:
    """Sum of positive values per (group, year), with the distinct categories counted."""
    rows = _year_rows(table, group, year, None, excluded).filter(F.col(value) > 0)
    return (rows.groupBy(group, year)
            .agg(F.sum(value).alias("total_population"),
                 F.countDistinct(category).alias("religions_counted")))


def share_of_total(table: DataFrame, *, group: str = "country", category: str = "religion",
                   value: str = "population", year: str = "year", at_year: int = 2020,
                   excluded: str | None = "All Countries") -> DataFrame:
    """Each row's percentage of its group's positive total, in long form.

    Only positive values count in the total, but every row of the year gets a
    share: zero gives 0.0, a negative value a negative share. Groups without a
    positive total are dropped. The totals are pre-aggregated (one row per
    group) before they meet the detail rows.
    """
    rows = _year_rows(table, group, year, at_year, excluded)
    totals = (rows.groupBy(group)
              .agg(F.sum(F.when(F.col(value) > 0, F.col(value))).alias("_total"))
              .filter(F.col("_total").isNotNull()))
    return (rows.join(totals, group, "inner")
            .select(group, category, value,
                    percent_of(F.col(value), F.col("_total")).alias("share")))
