"""CSV files that other tools can read and that lose nothing on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from tessera.sources.tables import store_table

#: Quotes are doubled inside quoted text; white space at either end belongs to the text.
FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}
#: What an empty field without quotes is read as, and then taken for NULL. An empty text is ``""``.
MISSING = "\ufffeNULL\ufffe"
#: A file with line breaks in its texts is read by one task, so files are kept small.
ROWS_A_FILE = 1_000_000


def store_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files in the new folder ``path``; fail if it exists.

    ``df`` needs two columns or more: a NULL alone on its line is an empty
    line, which readers skip.
    """
    if len(df.columns) < 2:
        raise ValueError("a CSV table of one column would lose its NULL rows")
    def write(writer: DataFrameWriter, folder: str) -> None:
        (writer.options(**FORMAT, nullValue="", emptyValue='""', quoteAll=False,
                        maxRecordsPerFile=ROWS_A_FILE).csv(folder))

    return store_table(df, path, write=write)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of ``store_csv`` back; a value that does not fit ``schema`` is an error."""
    return (spark.read.schema(schema)
            .options(**FORMAT, nullValue=MISSING, emptyValue="", multiLine=True, mode="FAILFAST")
            .csv(path))
