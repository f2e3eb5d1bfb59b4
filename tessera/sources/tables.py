"""Stored tables in a shared folder.

A stored table is a Parquet folder that is only ever created whole: rows are
written to a fresh staging folder and renamed into place once the write has
committed, so a job that dies mid-write leaves no half table behind and a
rerun can tell finished stages from missing ones. A stored table is never
overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class TableExists(RuntimeError):
    """Refusal to overwrite a stored table."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed table is stored at ``path``."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                write: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet) -> str:
    """Write ``df`` as a new stored table at ``path``; fail if one exists.

    ``write`` picks the file format and its options; it is Parquet by default.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        raise TableExists(f"table already stored at {path}")
    # Names starting with "_" are skipped by Spark's file listing, so an
    # abandoned staging folder never shows up as data or as a partition.
    parent_path, _, leaf = path.rstrip("/").rpartition("/")
    staging = f"{parent_path}/_staging-{leaf}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    write(writer, staging)
    fs, src = _fs_path(spark, staging)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    _, dst = _fs_path(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # Unlike FileSystem.rename, this never moves a folder into an existing one.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(src), fs.makeQualified(dst), no_options)
    except Py4JJavaError as error:
        if fs.exists(dst):
            raise TableExists(f"another writer stored a table at {path}") from error
        raise
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back."""
    return spark.read.parquet(path)
