"""Weighted shards by rendezvous hashing, with gapless places inside each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read, store, unit_hash

#: Rows numbered together in one task.
ROWS_PER_TASK = 50_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard that ``key`` belongs to, by its value and the weights alone.

    Every shard draws an exponential waiting time for the key, shorter on
    average for a heavier shard, and the shortest wins. A further shard thus
    only takes keys to itself; no key moves between the others.
    """
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("shards need positive weights")
    draws = [F.struct((-F.log(unit_hash(key, seed=i)) / F.lit(float(w))).alias("wait"),
                      F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_rows(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large it is.

    Rows are dealt into small parts by a hash of ``order``; the parts' counts
    give each its first number, so no task sorts a whole group. ``df`` should
    be stored, as it is read more than once. Rows equal in all of ``order``
    get consecutive numbers.
    """
    part, first, count = (free_name(df, n) for n in ("_part", "_first", "_count"))
    parts = df.count() // ROWS_PER_TASK + 1
    df = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, part).agg(F.count(F.lit(1)).alias(count))
              .withColumn(first, F.coalesce(F.sum(count).over(before), F.lit(0))).drop(count))
    place = F.row_number().over(Window.partitionBy(group, part).orderBy(*order))
    return (df.withColumn(name, place).join(starts, [group, part])
            .withColumn(name, F.col(name) + F.col(first) - 1).drop(part, first))


def _record_key(id_col: str, text_col: str) -> Column:
    """What places a row: its id, or the text of a row without one."""
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    return F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(text)


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                  text_col: str = "text", next_weight: float = 1.0) -> DataFrame:
    """One row per document: ``id_col``, its shard and its place there.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator,
    ``text_crc32`` its checksum, ``grown_shard`` the shard it would have after
    one more of weight ``next_weight`` is added. A null text counts as empty.
    Rows with a null id are placed by their text instead, so that they do not
    all meet in one shard. Repeated ids share a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = _record_key(id_col, text_col)
    rows = store(docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, weights).alias("shard"),
        shard_of(key, [*weights, next_weight]).alias("grown_shard")), "sharding")
    return number_rows(rows, "shard", [id_col, "text_crc32", "size"], "slot")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float],
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole documents as Parquet, one folder ``shard=<n>`` per shard.

    Rows go to the shards that ``assign_shards`` gives them. Each task writes its
    own file per shard, so no shard passes through one task. A column ``shard`` of
    ``docs`` is replaced.
    """
    docs.withColumn("shard", shard_of(_record_key(id_col, text_col), weights)).write.partitionBy(
        "shard").parquet(path)


def document_shards(spark, folder: str) -> DataFrame:
    """All documents on eight equal shards."""
    return (assign_shards(read(spark, folder, "documents"), [1.0] * 8)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), "grown_shard"))
