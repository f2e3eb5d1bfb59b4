"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(least, "u").filter(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))))


def connected_components(nodes: DataFrame, edges: DataFrame, *, key: list[str],
                         label: str) -> DataFrame:
    """Label every node with the least ``label`` value of its component.

    ``nodes`` has the key columns and ``label``; ``edges`` has the key columns
    prefixed ``a_`` and ``b_`` (one row per edge, either direction). Edges with
    a null key on either side link nothing.

    Each round links nodes to the least node around them, first from larger
    neighbours, then from smaller ones, until every component is a star
    around its least node. Distances shrink geometrically, so the number of
    rounds follows the logarithm of the longest chain. Every step is a join
    and a combined aggregation; edges are never gathered per node. Each
    round's edges go to the session's checkpoint folder, so the plan does not
    grow and a lost executor costs at most one round.
    """
    shared_dir(nodes.sparkSession)
    plain = key == [label]
    names = nodes.select(*key, F.col(label).alias("_label")).distinct()
    names = names.withColumn(
        "_node", F.col("_label") if plain else F.struct("_label", *key)).checkpoint()
    if plain:
        ends = edges.select(F.col(f"a_{label}").alias("u"), F.col(f"b_{label}").alias("v"))
    else:
        ends = edges
        for side, name in (("a", "u"), ("b", "v")):
            ends = ends.join(
                names.select(*[F.col(k).alias(f"{side}_{k}") for k in key],
                             F.col("_node").alias(name)), [f"{side}_{k}" for k in key])
        ends = ends.select("u", "v")
    stars = (ends.filter(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = _small_star(_large_star(stars).distinct()).distinct().checkpoint()
    return (names.join(stars.withColumnRenamed("u", "_node"), "_node", "left")
            .select(*key, (F.coalesce("v", "_node") if plain
                           else F.coalesce("v", "_node")["_label"]).alias("component")))
