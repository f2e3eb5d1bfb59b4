"""Deterministic picks among rows that share a key.

``min`` over a struct compares field by field with NULL first. Prefixing each
field with its NULL flag turns that into "ascending, NULLs last", so picking
the first row of a group is an ordinary aggregate that Spark combines on the
map side before the shuffle, with no sort of whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*columns: Column, prefix: str = "k") -> list[Column]:
    """Struct fields that order ascending with NULLs last."""
    fields: list[Column] = []
    for i, col in enumerate(columns):
        fields.append(col.isNull().alias(f"{prefix}{i}_isnull"))
        fields.append(col.alias(f"{prefix}{i}"))
    return fields


def first_by_key(order: list[Column], payload: dict[str, Column]) -> Column:
    """Aggregate giving a struct of the payload of the row least by ``order``.

    Ties on ``order`` are broken by the payload values (also NULLs last), so
    the pick does not depend on row or partition order. Read the result's
    fields by their payload names.
    """
    fields = nulls_last_key(*order, prefix="o")
    fields += nulls_last_key(*payload.values(), prefix="t")
    fields += [col.alias(name) for name, col in payload.items()]
    return F.min(F.struct(*fields))
