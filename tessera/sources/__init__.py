"""Declared source schemas, schema-checked readers and stored tables."""

from tessera.sources.readers import SourceSet, read_source
from tessera.sources.schemas import SOURCE_SCHEMAS, SOURCE_KEYS
from tessera.sources.tables import read_table, store_table, table_exists

__all__ = [
    "SOURCE_SCHEMAS", "SOURCE_KEYS", "SourceSet", "read_source",
    "read_table", "store_table", "table_exists",
]
