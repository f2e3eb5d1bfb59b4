"""Change of a yearly measure between two years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import round2


def period_change(table: DataFrame, *, entity: str = "country", code: str = "iso3",
                  year: str = "year", measure: str = "life_expectancy",
                  from_year: int = 1965, to_year: int = 2015,
                  output: str = "life_exp_difference") -> DataFrame:
    """Pair each ``from_year`` row having a code with each ``to_year`` row of the same entity.

    Rows are paired by entity name, not code; the code comes from the later
    row. The change is later minus earlier, rounded to two decimals; repeated
    rows multiply pairs and a missing year gives no row.
    """
    earlier = (table.filter((F.col(year) == from_year) & F.col(code).isNotNull())
               .select(F.col(entity), F.col(measure).alias("_from")))
    later = (table.filter(F.col(year) == to_year)
             .select(F.col(entity), F.col(code), F.col(measure).alias("_to")))
    return (earlier.join(later, entity, "inner")
            .select(entity, code, round2(F.col("_to") - F.col("_from")).alias(output)))


def paired_year_change(table: DataFrame, *, entity: str, year: str,
                       from_year: int, to_year: int,
                       measures: dict[str, "F.Column"]) -> DataFrame:
    """Rounded change of each derived measure between two years, one row per pair.

    ``measures`` maps an output name to an expression evaluated on a single
    row (for example GDP per person); each pair of a ``from_year`` row and a
    ``to_year`` row of the same entity gives ``to - from`` rounded to two
    decimals.
    """
    def side(y: int, suffix: str) -> DataFrame:
        return (table.filter(F.col(year) == y)
                .select(F.col(entity), *[expr.alias(f"{name}{suffix}")
                                         for name, expr in measures.items()]))

    pairs = side(from_year, "_from").join(side(to_year, "_to"), entity, "inner")
    return pairs.select(entity, *[
        round2(F.col(f"{name}_to") - F.col(f"{name}_from")).alias(name) for name in measures])
