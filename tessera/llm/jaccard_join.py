"""Join documents whose word shingles overlap, by a size-aware heavy-light join.

Two documents link when the Jaccard similarity of their shingle sets is 0.8 or
more. All links count: candidates come from signatures that every linked pair
must share. A short sketch of each set bounds how much a candidate's sets differ and
rules most others out; the rest are checked on the whole sets.

Signatures. All sets are put in one common order, frequent shingles last. Of
two linked sets, the first ones in this order must share some shingles (see
``_prefix``). A *light* set, one with few shingles, lists all pairs of its first
shingles, and light sets meet in a common pair. A *heavy* set lists its first
shingles one by one, and its partners are found by scanning these lists. The
cost of both ways, measured on all documents, sets the size that parts them.

Large groups. Sets that are equal are joined as one. Then every set is first
compared with one partner only, a central set it shares most lists with, so a
group of thousands of near copies becomes one component without listing its
pairs. What remains are pairs across components; in each list only members
outside its largest component look for partners.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import FEW_TEXTS, Scratch, read, store, with_ids_in, without_ids_in
from tessera.llm.text import mix, pieces, word_sets
from tessera.operators import connected_components

WORDS = 5
#: At most so many frequent shingles go last in the order; they are sent to every task.
MOST_FREQUENT = 1 << 17
#: One in so many sets is used to estimate costs, which bear on speed only.
COSTED = 8


def _prefix(n: int, shared: int) -> int:
    """How many first shingles of a set of ``n`` must hold ``shared`` common ones.

    At least ``t`` = 0.8 n shingles are common, and ``t - shared`` of these can
    stand behind the prefix.
    """
    return n - (4 * n + 4) // 5 + shared


def _band(n: np.ndarray) -> np.ndarray:
    """Four bands for each doubling of ``n``."""
    return np.floor(4 * np.log2(n)).astype(np.int64)


def _count_shared(texts: DataFrame) -> DataFrame:
    """Shingles seen more than once near each other, and what lists would cost.

    Rows of kind 0 hold a shingle and how many documents of one batch have it.
    Rows of kind 1 hold a size band and, by how frequent shingles are in the
    batch (``level``), the share of all documents that a shingle's list meets,
    summed over every ``COSTED``-th document. At level null they count these.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, data, bounds in pieces(batch.column(0))
                    for s in word_sets(data, bounds, WORDS) if len(s)]
            if not sets:
                continue
            key, count = np.unique(np.concatenate(sets), return_counts=True)
            often = count > 1
            key, count = key[often], count[often]
            yield _rows(0, key.view(np.int64), None, count, None)
            bands, n = np.unique(_band(np.array([len(s) for s in sets[::COSTED]])),
                                 return_counts=True)
            yield _rows(1, bands, None, n, None)
            lists = Counter()
            for s in sets[::COSTED] if len(key) else []:
                at = np.minimum(np.searchsorted(key, s), len(key) - 1)
                met, times = np.unique(count[at[key[at] == s]], return_counts=True)
                for level, share in zip(_band(met / len(sets)), (met - 1) * times / len(s) / len(sets)):
                    lists[int(_band(len(s))), int(level)] += share
            if lists:
                band, level = np.array(list(lists)).T
                yield _rows(1, band, level, None, np.array(list(lists.values())))

    return texts.mapInArrow(scan, "kind long, key long, level long, n long, met double")


def _rows(kind: int, key, level, n, met) -> pa.RecordBatch:
    columns = [np.full(len(key), kind), key, level, n, met]
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(key), t) if c is None else pa.array(c, t) for c, t in
         zip(columns, [pa.int64()] * 4 + [pa.float64()])], names=["kind", "key", "level", "n", "met"])


def _light_size(bands: list, least_level: float) -> int:
    """The largest set size for which listing pairs costs less than scanning lists.

    Listing costs a row for each pair of first shingles; scanning costs a row
    for each first shingle and for each document met in its list. Frequent
    shingles, those from ``least_level`` on, are not among the first.
    """
    size = {b["key"]: b["n"] for b in bands if b["level"] is None}
    documents, light = sum(size.values()) * COSTED, 1
    for band in sorted(size):
        met = sum(b["met"] for b in bands if b["key"] == band and b["level"] is not None
                  and b["level"] + 4 * np.log2(documents) < least_level)
        n = int(2 ** ((band + 1) / 4))
        first = _prefix(n, 2)
        if first * (first - 1) / 2 > _prefix(n, 1) * (1 + met / size[band] * documents):
            break
        light = n
    return light


def _sketch(s: np.ndarray) -> np.ndarray:
    """Parities of how many shingles fall into each of ``len(s)`` to ``2 len(s)`` places.

    Of two sets, at most as many parities differ as there are shingles in only one.
    """
    places = max(64, 1 << max(len(s) - 1, 0).bit_length())
    odd = np.bincount((s & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Candidate pairs ``a``, ``b`` without those whose sketches differ too much."""
    for side in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("id").alias(side), F.col("n").alias(f"{side}_n"),
                                         F.col("sketch").alias(f"{side}_sketch")), side)
    xor = lambda x, y: x.bitwiseXOR(y)

    def folded(x: str, y: str) -> Column:
        """The sketch ``x`` over as many places as ``y``, which has half of them at least."""
        size = F.size(y)
        return F.when(F.size(x) > size, F.zip_with(F.slice(x, F.lit(1), size), F.slice(x, size + 1, size), xor)
                      ).otherwise(F.col(x))

    total = F.col("a_n") + F.col("b_n")
    differ = F.aggregate(F.zip_with(folded("a_sketch", "b_sketch"), folded("b_sketch", "a_sketch"), xor),
                         F.lit(0), lambda n, word: n + F.bit_count(word))
    # Sets of 0.8 and more have a ninth of their sizes' sum in only one of them, at most.
    near = (F.greatest("a_n", "b_n") * 4 <= F.least("a_n", "b_n") * 5) & (differ * 9 <= total)
    return pairs.filter(near).select("a", "b").distinct()


def _signatures(docs: DataFrame, id_col: str, text_col: str, frequent: tuple[np.ndarray, np.ndarray],
                light: int) -> DataFrame:
    """Per document: set size, digest and sketch of the set, and the keys of its lists."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, rank = known.value
        for batch in batches:
            for start, data, bounds in pieces(batch.column(1)):
                size, digest, sketch, single, pairs = [], [], [], [], []
                for s in word_sets(data, bounds, WORDS):
                    n = len(s)
                    size.append(n)
                    digest.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    sketch.append(_sketch(s))
                    at = np.searchsorted(often, s)
                    at[at == len(often)] = 0
                    last = often[at] == s if len(often) else np.zeros(n, bool)
                    ordered = np.concatenate([s[~last], s[last][np.argsort(rank[at[last]])]])
                    # Light sets near the bound can link to heavy ones, so these find them too.
                    listed = n > light or 5 * n >= 4 * (light + 1)
                    single.append(ordered[:_prefix(n, 1)].view(np.int64) if n and listed else [])
                    if 1 < n <= light:
                        first = ordered[:_prefix(n, 2)]
                        b, a = np.tril_indices(len(first), -1)  # by the later one
                        pairs.append(mix(mix(first)[a] + first[b]).view(np.int64))
                    else:
                        pairs.append([])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(size)), pa.array(size, pa.int32()),
                     pa.array(digest, pa.binary()),
                     *[pa.array(x, pa.list_(pa.int64())) for x in (sketch, single, pairs)]],
                    names=["id", "n", "digest", "sketch", "single", "pairs"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, T.StructType([
        rows.schema["id"], T.StructField("n", T.IntegerType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("sketch", T.ArrayType(T.LongType())),
        T.StructField("single", T.ArrayType(T.LongType())),
        T.StructField("pairs", T.ArrayType(T.LongType()))]))


def _linked(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Of candidate pairs ``a``, ``b``, those whose whole sets are similar enough, stored."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = with_ids_in(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                        ends, "id")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in pieces(batch.column(1)):
                sets = [s.view(np.int64) for s in word_sets(data, bounds, WORDS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(sets)), pa.array(sets, pa.list_(pa.int64()))],
                    names=["id", "set"])

    sets = texts.mapInArrow(scan, T.StructType([
        texts.schema["id"], T.StructField("set", T.ArrayType(T.LongType()))]))
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        sets = scratch.store(sets, "sets", FEW_TEXTS)
        both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b"))
        common = F.size(F.array_intersect("x", "y"))
        return store(both.filter(common * 9 >= (F.size("x") + F.size("y")) * 4).select("a", "b"),
                     "jaccard-join")


def _components(members: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(members.select("id"), links.select(
        F.col("a").alias("a_id"), F.col("b").alias("b_id")), key=["id"], label="id")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shingle set size and its component of linked documents.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the least id
    reachable by links. A text with fewer than five words is one shingle; null
    texts and texts without words have none and link to nothing. Rows with a
    null id link to nothing either and have a null component. Rows that share
    an id count as one document: what one links to, all do.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        return _similar_documents(docs, id_col, text_col, scratch)


def _similar_documents(docs: DataFrame, id_col: str, text_col: str, scratch: Scratch) -> DataFrame:
    texts = docs.select(F.col(text_col).alias("text"))
    counts = scratch.store(_count_shared(texts), "counts", 3 * FEW_TEXTS)
    shared = counts.filter("kind = 0").groupBy("key").agg(F.sum("n").alias("n"))
    levels = (shared.groupBy(F.floor(F.log2("n") * 4).alias("level")).count()
              .orderBy(F.desc("level")).collect())
    least, room = float("inf"), MOST_FREQUENT
    for row in levels:
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    often = shared.filter(F.floor(F.log2("n") * 4) >= least).toArrow().to_pandas()
    keys = often["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    rank = np.empty(len(keys), np.int64)  # least frequent first, ties by hash
    rank[np.lexsort((keys, often["n"].to_numpy(np.int64)))] = np.arange(len(keys))
    bands = (counts.filter("kind = 1").groupBy("key", "level")
             .agg(F.sum("n").alias("n"), F.sum("met").alias("met")).collect())
    light = _light_size(bands, least)

    signed = scratch.store(_signatures(docs, id_col, text_col, (keys[order], rank[order]), light),
                           "signed", FEW_TEXTS)
    classes = (signed.filter("n > 0 and id is not null").groupBy("digest", "n")
               .agg(F.min("id").alias("first"), F.max("id").alias("last")))
    repeated = scratch.store(classes.filter(F.col("first") != F.col("last")), "repeated")
    copies = (signed.select("id", "digest").join(repeated, "digest")
              .filter(F.col("id") != F.col("first")))
    # An id may have a second text that is no copy.
    one_each = without_ids_in(signed.filter("id is not null").withColumn("copy", F.struct("id", "digest")),
                              copies.select(F.struct("id", "digest").alias("copy")), "copy")
    # ``place`` counts the shingles before the first that a list is for.
    later = F.floor((F.sqrt(F.col("at") * 8 + 1) + 1) / 2).cast("int")
    lists = (one_each.select("id", "n", (F.col("n") <= light).alias("light"),
                             F.posexplode("single").alias("place", "key"))
             .union(one_each.select("id", "n", F.lit(None).cast("boolean"),
                                    F.posexplode("pairs").alias("at", "key"))
                    .select("id", "n", F.lit(None).cast("boolean"), later - 1, "key")))
    met = lists.groupBy("key").agg(F.count(F.lit(1)).alias("met")).filter("met > 1")
    lists = scratch.store(lists.join(met, "key"), "lists")

    # In each list, the member whose own lists are the fullest waits for the others.
    # Of near copies, that is the one with the fewest changes.
    central = lists.groupBy("id").agg(F.struct(F.sum("met").alias("met"), "id").alias("central"))
    lists = scratch.store(lists.drop("met").join(central, "id"), "lists")
    pivots = lists.groupBy("key").agg(F.max("central")["id"].alias("pivot"))
    lists = scratch.store(lists.drop("central").join(pivots, "key"), "lists")

    # One partner for each set: the pivot it shares most lists with. Sets of one
    # size share at least 0.09 n lists if linked; with less than half of that,
    # the comparison is left to the next step.
    nearest = (lists.filter(F.col("id") != F.col("pivot")).groupBy("id", "pivot")
               .agg(F.count(F.lit(1)).alias("lists"), F.max("n").alias("n"))
               .filter(F.col("lists") > F.col("n") * 0.045)
               .groupBy("id").agg(F.max(F.struct("lists", "pivot"))["pivot"].alias("b"))
               .withColumnRenamed("id", "a"))
    stars = _linked(scratch.store(_may_link(nearest, signed), "pairs"), docs, id_col, text_col)
    members = lists.select("id").distinct()
    parts = scratch.store(_components(members, stars), "parts")

    # Pairs across components. In each list, the largest component only waits.
    placed = lists.drop("pivot").join(parts, "id")
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("m"))
    largest = (sizes.groupBy("key").agg(F.max(F.struct("m", "component"))["component"].alias("main"),
                                        F.count(F.lit(1)).alias("parts"))
               .filter("parts > 1").drop("parts"))
    placed = scratch.store(placed.join(largest, "key"), "lists")
    u = placed.filter(F.col("component") != F.col("main")).select(
        "key", *[F.col(c).alias(f"u_{c}") for c in ("id", "n", "place", "light", "component")])
    v = placed.select("key", "main", *[F.col(c).alias(f"v_{c}")
                                       for c in ("id", "n", "place", "light", "component")])
    # All that two linked sets share stands from their first common shingle on.
    overlap = F.floor((F.col("u_n") + F.col("v_n")) * 4 / 9 + F.lit(0.999))
    across = (u.join(v, "key").filter(
        (F.col("u_component") != F.col("v_component"))
        & ((F.col("v_component") == F.col("main")) | (F.col("u_id") < F.col("v_id")))
        & (F.col("u_n") - F.col("u_place") >= overlap) & (F.col("v_n") - F.col("v_place") >= overlap)
        # Two light sets meet in lists of pairs.
        & ~(F.coalesce(F.col("u_light") & F.col("v_light"), F.lit(False)))))
    candidates = across.select(F.least("u_id", "v_id").alias("a"),
                               F.greatest("u_id", "v_id").alias("b")).distinct()
    more = _linked(scratch.store(_may_link(candidates, signed), "pairs"), docs, id_col, text_col)
    links = stars.union(more).union(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    everyone = signed.select("id").filter("id is not null")
    whole = _components(everyone, links)
    return store(signed.select("id", "n").join(whole, "id", "left")
                 .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                         F.col("component").alias("component_id")), "jaccard-join")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the least id of each component of similar documents."""
    found = similar_documents(docs, id_col, text_col)
    extra = store(found.filter(F.col(id_col) != F.col("component_id")).select(id_col), "jaccard-join")
    return without_ids_in(docs, extra, id_col)


def document_components(spark, folder: str) -> DataFrame:
    """All documents with their components of similar texts."""
    return similar_documents(read(spark, folder, "documents"))
