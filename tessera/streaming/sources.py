"""Streaming reads of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import SOURCE_SCHEMAS


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of source ``name`` at ``path`` in arrival order.

    ``path`` is a folder that receives new files, or a single file (then its
    folder is watched for that file name only). Files are taken oldest
    first; the declared schema is used, so no file is sampled to infer one.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        return reader.parquet(jpath.getParent().toString())
    return reader.parquet(path)
