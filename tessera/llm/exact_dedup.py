"""Exact deduplication that keeps frequent texts out of the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Scratch, free_name, read, store, with_ids_in, without_ids_in

#: Texts equal after each run of ASCII white space became one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


#: Misra-Gries counting finds every digest that more than this share of all rows has.
SUPPORT = 0.001


def _digest(text_col: str) -> Column:
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    return F.sha2(text, 256)


def _frequent(rows: DataFrame, digest_col: str, support: float) -> DataFrame:
    """At most ``1 / support`` digests, with all frequent ones, for every task."""
    found = rows.stat.freqItems([digest_col], support).first()[0] or []
    return F.broadcast(rows.sparkSession.createDataFrame(
        [(digest,) for digest in found], f"{digest_col} string"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Adds ``text_sha256`` (of the normalised text), ``keep_id`` (least id of
    the group), ``group_size`` and ``kept``; columns of these names in
    ``docs`` are replaced. Exactly one row of a group is kept: the one with
    the least id, where null ids come last and repeated ids are told apart by
    their place in the input. A null text counts as empty.

    A text may be shared by a large part of all rows. One pass of Misra-Gries
    counting names at most ``1 / support`` digests, among them every digest
    that holds more than ``support`` of the rows. Their groups are counted
    exactly, and the few results are broadcast, so rows with frequent texts
    are settled where they are read. All other digests go through an ordinary
    aggregation and join, with small groups only.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added and c != id_col])
    place, best = free_name(docs, "_place"), free_name(docs, "_best")
    rows = store(docs.withColumn("text_sha256", _digest(text_col))
                 .withColumn(place, F.monotonically_increasing_id()), "exact-dedup")

    order = F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col(place).alias("place"))
    group = [F.min(order).alias(best), F.count(F.lit(1)).alias("group_size")]
    frequent = _frequent(rows, "text_sha256", support)
    winners = rows.join(frequent, "text_sha256").groupBy("text_sha256").agg(*group)
    others = rows.join(frequent, "text_sha256", "left_anti")
    repeated = others.groupBy("text_sha256").agg(*group).filter("group_size > 1")
    marked = (rows.join(F.broadcast(winners), "text_sha256")
              .unionByName(others.join(repeated, "text_sha256", "left")))
    alone = F.col(best).isNull()
    return marked.select(
        *docs.columns, "text_sha256",
        F.when(alone, F.col(id_col)).otherwise(F.col(best)["id"]).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col(best)["place"] == F.col(place))).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``.

    It is the row with the least id, as in ``mark_copies``; of several rows with
    that id, any one. Only digests and ids are stored and grouped. Copies of
    frequent texts go where they are read, by their broadcast winners; the ids
    of other copies are looked up, and most texts are never shuffled.
    """
    winner, key = free_name(docs, "_winner"), free_name(docs, "_key")
    with Scratch(docs.sparkSession, "exact-dedup") as scratch:
        rows = scratch.store(docs.select(_digest(text_col).alias("digest"),
                                         F.col(id_col).alias("id")), "rows")
        frequent = _frequent(rows, "digest", support)
        pairs = rows.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n"))
        best = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "n")).alias("best")
        winners = store(pairs.join(frequent, "digest").groupBy("digest").agg(best)
                        .select(F.struct("digest", "best.id").alias(winner), "best.n"), "exact-dedup")
        others = scratch.store(pairs.join(frequent, "digest", "left_anti"), "others")
        groups = scratch.store(others.groupBy("digest").agg(best, F.sum("n").alias("size"))
                               .filter("size > 1"), "groups")
        copies = store(others.join(groups.select("digest", "best"), "digest")
                       .filter(~F.col("id").eqNullSafe(F.col("best.id")))
                       .select(F.struct("digest", "id").alias("key")), "exact-dedup")
        # Rows that repeat the id of the row that stays.
        repeated = store(groups.filter("best.n > 1").select(F.struct("digest", "best.id").alias("key"))
                         .union(winners.filter("n > 1").select(winner)), "exact-dedup")
    keyed = docs.withColumn(key, F.struct(_digest(text_col).alias("digest"), F.col(id_col).alias("id")))
    settled = keyed.join(F.broadcast(winners.select(winner)),
                         F.col(key)["digest"] == F.col(winner)["digest"], "left")
    left = settled.filter(F.col(winner).isNull() | (F.col(winner) == F.col(key))).drop(winner)
    left = without_ids_in(left, copies, key)
    if not repeated.isEmpty():
        left = without_ids_in(left, repeated, key).unionByName(
            with_ids_in(left, repeated, key).dropDuplicates([key]))
    return left.drop(key)


def exact_copies(spark, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return mark_copies(docs).drop("text")


EXACT_COPIES_SQL = r"""
WITH digests AS (
  SELECT doc_id,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, text_sha256, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
