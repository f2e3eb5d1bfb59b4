"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

Two texts link when their 64-bit fingerprints differ in two bits or fewer. The
fingerprint is seen as a ring of five segments. If all differences add up to at
most two, some chain of segments stays within its proportional budget all the
way: its first ``l`` segments hold at most ``2 l / 5`` differences, for every
``l``. So the first two segments of that chain are equal, and the next two hold
one difference at most, which leaves a third segment equal. Fingerprints meet
by these three segments, about 38 equal bits, and a pair goes on to the whole
comparison only if the chain keeps within its budgets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Scratch, join_per_key, read, store
from tessera.operators import connected_components

BITS = 64
#: Fingerprints with at most so many different bits link.
RADIUS = 2
#: Words in a shingle.
WORDS = 3
#: Bits of the segments around the ring.
SEGMENTS = (13, 13, 13, 13, 12)
#: Groups of fingerprints with equal segments are compared in pairs up to this size.
PAIRED = 64
#: Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 14

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes) -> int:
    """SimHash of a UTF-8 text over its three-word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words is one shingle; one without words has fingerprint 0. A bit
    is set if it is set in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))
    width = min(WORDS, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(line[a + 1:b], 42)
                       for a, b in zip(ends, ends[width:])], ">u8")
    count = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[k:k + BLOCK].view(np.uint8)).reshape(-1, BITS)
        count += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(hashes)).tobytes(), "big")


def _fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"") for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["id", "bits"])

    return rows.mapInArrow(scan, rows.select("id", F.lit(0).cast("long").alias("bits")).schema)


def _ring_masks() -> list[list[int]]:
    """Per segment, the masks of the chains that start there, by growing length."""
    ends = list(accumulate(SEGMENTS, initial=0))
    one = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    return [list(accumulate((one * 2)[k:k + len(one)], int.__or__)) for k in range(len(one))]


def _long(mask: int) -> int:
    """The signed number with the bits of ``mask``."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _differences(a: str, b: str, mask) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(mask))


def _links(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs ``a_bits``, ``b_bits`` that connect all fingerprints which link.

    Each linked pair is listed, or both ends are joined through others.
    """
    chains = _ring_masks()
    keys = []
    for start, chain in enumerate(chains):
        after = [chain[2] & ~chain[1], chain[3] & ~chain[2]]
        keys += [F.struct(F.lit(2 * start + k).alias("way"),
                          F.col("bits").bitwiseAND(F.lit(_long(chain[1] | third))).alias("equal"))
                 for k, third in enumerate(after)]
    listed = classes.select("bits", F.explode(F.array(*keys)).alias("key"))
    met = scratch.store(listed.groupBy("key").agg(F.count(F.lit(1)).alias("met")).filter("met > 1"),
                        "met")

    few = listed.join(met.filter(F.col("met") <= PAIRED), "key").select("key", "bits")
    pairs = (few.withColumnRenamed("bits", "a_bits").join(few.withColumnRenamed("bits", "b_bits"), "key")
             .filter("a_bits < b_bits"))
    start = F.floor(F.col("key.way") / 2).cast("int")
    for length in range(3, len(SEGMENTS) + 1):
        mask = F.array(*[F.lit(_long(chain[length - 1])) for chain in chains])[start]
        pairs = pairs.filter(_differences("a_bits", "b_bits", mask)
                             <= length * RADIUS // len(SEGMENTS))
    pairs = pairs.select("a_bits", "b_bits").distinct()

    # In large groups, no pairs are listed. Two fingerprints link just when some
    # number is at most one bit away from both, so all around a number are
    # linked to the least of them.
    many = listed.join(met.filter(F.col("met") > PAIRED), "key", "left_semi").select("bits").distinct()
    many = scratch.store(many, "many")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_long(1 << k)) for k in range(BITS)])
    around = (many.select("bits", F.explode(flips).alias("flip"))
              .select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("point")))
    least = (around.groupBy("point").agg(F.min("bits").alias("least"), F.max("bits").alias("last"))
             .filter(F.col("least") < F.col("last")).drop("last"))
    stars = (around.join(least, "point").filter(F.col("bits") > F.col("least"))
             .select(F.col("least").alias("a_bits"), F.col("bits").alias("b_bits")).distinct())
    return scratch.store(pairs.union(stars), "links")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and its component of linked documents.

    Returns a row for every row of ``docs``: ``id_col``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the least id reachable by links.
    Null and empty texts have fingerprint 0 and link like any others. Rows with
    a null id get a fingerprint, link nothing and have a null component. Rows
    that share an id are told apart by their texts.

    Equal fingerprints are joined as one first, so copies cost nothing more.
    Groups that meet in too many fingerprints are linked through the numbers
    one bit away, in steps that grow with the group and not with its square.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        marked = store(_fingerprints(docs, id_col, text_col), "simhash")
        classes = scratch.store(marked.groupBy("bits").agg(F.min("id").alias("first"),
                                                           F.count(F.lit(1)).alias("size")), "classes")
        named = classes.filter("first is not null")
        whole = connected_components(named.select("bits", "first"), _links(named, scratch),
                                     key=["bits"], label="first")
        found = store(classes.select("bits", "size").join(whole, "bits", "left"), "simhash")
    return join_per_key(marked, found, "bits", "size").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))


def document_near_copies(spark, folder: str) -> DataFrame:
    """All documents with their fingerprints and components of near copies."""
    return near_copies(read(spark, folder, "documents"))
