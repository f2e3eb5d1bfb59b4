"""Indicators taken from different years, one row per entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import first_by_key


def dedup_year(table: DataFrame, *, entity: str, year: str, at_year: int,
               measures: dict[str, Column]) -> DataFrame:
    """One row per entity among the rows of ``at_year``.

    ``measures`` are computed per row; the kept row is the least by the
    measures in the given order, ascending with NULLs last. The pick is an
    aggregate, so repeated rows of a hot entity are combined before the
    shuffle.
    """
    rows = table.filter(F.col(year) == at_year).select(
        F.col(entity), *[expr.alias(name) for name, expr in measures.items()])
    cols = [F.col(name) for name in measures]
    picked = rows.groupBy(entity).agg(
        first_by_key(cols, {name: F.col(name) for name in measures}).alias("_pick"))
    return picked.select(entity, *[F.col(f"_pick.{name}").alias(name) for name in measures])


def mixed_year_snapshot(table: DataFrame, *, entity: str, year: str,
                        base_year: int, base_measures: dict[str, Column],
                        dedup_year_value: int, dedup_measures: dict[str, Column]) -> DataFrame:
    """Measures of ``base_year`` rows beside deduplicated measures of another year.

    Every ``base_year`` row is kept (repeats too) when its entity also has a
    row in ``dedup_year_value``; the pairing is an inner join, so an entity
    missing either year has no row.
    """
    base = table.filter(F.col(year) == base_year).select(
        F.col(entity), *[expr.alias(name) for name, expr in base_measures.items()])
    other = dedup_year(table, entity=entity, year=year, at_year=dedup_year_value,
                       measures=dedup_measures)
    return base.join(other, entity, "inner")
