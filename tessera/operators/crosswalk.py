"""Link two name vocabularies through a shared code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_crosswalk(lookup: DataFrame, attributes: DataFrame, *, name: str = "country",
                  code: str = "iso3", sublevel: str = "province",
                  attribute_name: str = "country",
                  attribute_columns: tuple[str, ...] = (),
                  lookup_alias: str = "country_lt",
                  attribute_alias: str = "country_countries") -> DataFrame:
    """Top-level lookup rows joined to every attribute row with the same code.

    Rows of ``lookup`` whose ``sublevel`` is NULL are the top level; each is
    kept, repeats included, even with a NULL or unmatched code (NULL matches
    nothing). Output: ``lookup_alias``, ``code``, ``attribute_alias`` and the
    ``attribute_columns`` of the matching attribute row.
    """
    top = (lookup.filter(F.col(sublevel).isNull())
           .select(F.col(name).alias(lookup_alias), F.col(code)))
    right = attributes.select(
        F.col(code).alias("_xw_code"), F.col(attribute_name).alias(attribute_alias),
        *[F.col(c) for c in attribute_columns])
    joined = top.join(right, top[code] == right["_xw_code"], "left")
    return joined.select(lookup_alias, code, attribute_alias, *attribute_columns)
