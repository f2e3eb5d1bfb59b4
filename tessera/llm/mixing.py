"""Mix sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read, store
from tessera.llm.sharding import ROWS_PER_TASK

#: A document is taken at most so many times.
MOST_COPIES = 2
#: Sources weigh so much in turn, in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words in the mix against words in all sources.
TOTAL_SHARE = 1.5


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE) -> DataFrame:
    """Per source: ``documents``, ``source_size`` and its ``target`` in words.

    Targets share ``total_share`` of all words by weight. None exceeds
    ``MOST_COPIES`` times its source; what is cut off goes to the others by
    weight. With the fullest sources first, the level of the rest rises until
    it covers the first source that is not full, so the highest level holds.
    The windows see one row per source.
    """
    total = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"),
                                        F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(MOST_COPIES)
    earlier = (Window.orderBy(F.col("full") / F.col("weight"), F.col("source"))
               .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) * F.lit(total_share)
              - F.coalesce(F.sum("full").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (total.withColumn("weight", weight).withColumn("full", full)
            .withColumn("level", level)
            .withColumn("target", F.least("full", F.max("level").over(everything) * F.col("weight")))
            .select("source", "documents", "source_size", "target"))


def _rate(relative: Column) -> Column:
    tilted = F.least(F.exp(F.col("tilt") * relative), F.lit(float(MOST_COPIES)))
    return F.when(relative > 0, tilted).otherwise(1.0)  # 0 times an infinite tilt is no number


def balance(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-7,
            most_steps: int = 100) -> DataFrame:
    """Per source, its ``mean`` size and the ``tilt`` of its documents' rates.

    A document of ``r`` times its source's mean size is taken at the rate
    ``exp(tilt * r)``, or ``MOST_COPIES`` where that is less. Of all rates up to
    there that meet the source's target in words, these stay closest to one in
    entropy. The tilt minimises a convex dual function; each Newton step is one
    aggregation over all sources at once. A step that would leave the bounds
    known so far halves them instead. A source whose target is ``MOST_COPIES``
    times its size has an infinite tilt, one without words has none. Raises an
    error when the steps do not converge.
    """
    mean = F.col("source_size") / F.col("documents")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / mean).otherwise(0.0)
    full = F.col("target") >= F.col("source_size") * (MOST_COPIES * (1 - 1e-9))
    state = store(targets.select(
        "source", mean.alias("mean"), wanted.alias("wanted"),
        F.when((F.col("source_size") > 0) & full, float("inf")).otherwise(0.0).alias("tilt"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high")), "mixing")
    lengths = store(sizes.groupBy("source", "size").count(), "mixing")
    relative = F.col("size") / F.greatest("mean", F.lit(1e-9))
    rate = _rate(relative)
    words = F.col("count") * relative * rate
    for _ in range(most_steps):
        keys = state.withColumnRenamed("source", "_source")
        sums = (lengths.join(keys, lengths["source"].eqNullSafe(keys["_source"]))
                .groupBy("source", *[c for c in state.columns if c != "source"])
                .agg(F.sum(words).alias("taken"),
                     F.sum(F.when(rate < MOST_COPIES, words * relative).otherwise(0.0)).alias("slope")))
        over = F.col("taken") - F.col("wanted")
        off = F.when(F.col("wanted") > 0, F.abs(over) / F.col("wanted")).otherwise(0.0)
        bounds = sums.select("source", "mean", "wanted", "tilt", off.alias("off"),
                             F.when(over < 0, F.col("tilt")).otherwise(F.col("low")).alias("low"),
                             F.when(over > 0, F.col("tilt")).otherwise(F.col("high")).alias("high"),
                             F.try_divide(over, "slope").alias("step"))
        least = F.coalesce("low", 2 * F.col("high") - 1)
        most = F.coalesce("high", 2 * F.col("low") + 1)
        newton = F.col("tilt") - F.col("step")
        moved = F.when((newton > least) & (newton < most), newton).otherwise((least + most) / 2)
        state = store(bounds.select(
            "source", "mean", "wanted", F.when(F.col("off") < tolerance, F.col("tilt")).otherwise(moved)
            .alias("tilt"), "low", "high", "off"), "mixing")
        if (state.agg(F.max("off")).first()[0] or 0.0) < tolerance:
            # Sums of fractions depend on their order in the last digits.
            return state.select("source", "mean", F.when(F.col("tilt") == float("inf"), F.col("tilt"))
                                .otherwise(F.round("tilt", 6)).alias("tilt"))
        state = state.drop("off")
    raise RuntimeError(f"entropy balancing has not converged in {most_steps} steps")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``id_col``, ``size`` in words, its
    ``source_size`` and ``target``, ``copies`` (0 to ``MOST_COPIES``) and
    ``taken`` words. A null text has no words, a null source is a source of
    its own, documents without words are taken once. Where a source must grow,
    its longer documents are repeated first; where it must shrink, they go first.

    Rates become copies within strata of one source and nearly one size, from
    long documents to short ones; what rounding leaves over in one stratum
    passes on to the next, so a source's words end up within about one short
    document of its target. Within a stratum a hash of the id decides, so
    reruns agree. Large sources are cut into parts that are rounded on their
    own, so no task sees a whole source.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    rows = store(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             size.cast("long").alias("size")), "mixing")
    targets = store(source_targets(rows), "mixing")
    tilt = balance(rows, targets)
    per_source = (targets.join(tilt, targets["source"].eqNullSafe(tilt["source"]))
                  .select(targets["source"].alias("_source"), "documents", "source_size",
                          "target", "mean", "tilt"))
    rated = (rows.join(per_source, rows["source"].eqNullSafe(per_source["_source"])).select(
        "id", "source", "size", "source_size", "target",
        _rate(F.col("size") / F.greatest("mean", F.lit(1e-9))).alias("rate"),
        F.pmod(F.xxhash64("id"), F.expr(f"documents div {ROWS_PER_TASK} + 1")).alias("part"),
        F.floor(8 * F.log2(F.col("size") + 1)).cast("int").alias("length")))
    stratum = ["source", "part", "length"]

    # Millionths are summed as integers: the same in every order.
    strata = rated.groupBy(*stratum).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"),
        (F.sum(F.round(F.col("size") * F.col("rate") * 1e6).cast("long")) / 1e6).alias("want"))
    lists = strata.groupBy("source", "part").agg(F.reverse(F.array_sort(F.collect_list(
        F.struct("length", "n", "words", "want")))).alias("strata"))

    def round_next(done: Column, s: Column) -> Column:
        open_words = done["over"] + s["want"]
        copies = F.when(s["words"] == 0, s["n"]).otherwise(F.least(
            s["n"] * MOST_COPIES, F.greatest(F.lit(0).cast("long"), F.round(
                open_words * s["n"] / F.greatest(s["words"], F.lit(1))).cast("long"))))
        return F.struct(
            (open_words - copies * s["words"] / s["n"]).alias("over"),
            F.concat(done["plan"], F.array(F.struct(
                s["length"].alias("length"), s["n"].alias("n"), copies.alias("copies")))).alias("plan"))

    start = F.struct(F.lit(0.0).alias("over"), F.expr(
        "cast(array() as array<struct<length:int,n:bigint,copies:bigint>>)").alias("plan"))
    plan = (lists.select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                         F.explode(F.aggregate("strata", start, round_next)["plan"]).alias("p"))
            .select("_source", "_part", F.col("p.length").alias("_length"), "p.n", "p.copies"))
    place = F.row_number().over(Window.partitionBy(*stratum).orderBy(
        F.xxhash64(F.lit(5), "id"), "id", "size")) - 1
    copies = F.expr("copies div n") + (F.col("place") < F.col("copies") % F.col("n")).cast("int")
    return (rated.withColumn("place", place)
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
                  & (F.col("length") == F.col("_length")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    copies.cast("int").alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def repeat_documents(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as ``copies`` says for its id.

    Rows that share an id are all repeated as often as the most taken of them.
    """
    key, n = free_name(docs, "_key"), free_name(docs, "_copies")
    often = copies.groupBy(F.col(id_col).alias(key)).agg(F.max("copies").alias(n)).filter(F.col(n) > 0)
    return (docs.join(often, docs[id_col].eqNullSafe(often[key]))
            .withColumn(n, F.explode(F.sequence(F.lit(1), F.col(n)))).select(*docs.columns))


def document_mix(spark, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mix_sources(read(spark, folder, "documents"))
