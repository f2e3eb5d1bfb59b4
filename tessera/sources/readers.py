"""Schema-checked readers for the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in another type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"source {name}: " + "; ".join(problems))


def read_source(spark: SparkSession, path: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet source at ``path`` and return its declared columns.

    Only the file footer is read to check the schema; the scan itself stays
    lazy, so later filters and projections still reach the Parquet reader.
    """
    declared = schema if schema is not None else SOURCE_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(name, df.schema, declared)
    return df.select(*[df[f.name] for f in declared.fields])


class SourceSet:
    """The raw sources of one data set, kept as ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.path(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
