"""Prepare a document corpus for training, from raw rows to packed sequences.

Each stage takes the session, the rows that the stage before it kept, and the
folder of the source tables. All but the last return the columns they were
given. Stages are stored one by one, so a stage that fails is run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import read, store
from tessera.llm.exact_dedup import drop_copies
from tessera.llm.jaccard_join import keep_one_each
from tessera.llm.mixing import mix_sources, repeat_documents
from tessera.llm.packing import pack_documents, word_tokenizer_path
from tessera.llm.quality import ACCEPT, score_quality, train_quality


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on ``labels``, accepts."""
    raw = read(spark, sf_dir, "documents")
    model = train_quality(raw, read(spark, sf_dir, "labels"))
    plain = docs.select(*[docs[c].alias(f"in_{c}") for c in docs.columns])
    kept = score_quality(plain, model, "in_text").filter(f"score >= {ACCEPT}")
    return kept.select(*[kept[f"in_{c}"].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar word shingles."""
    return keep_one_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents that fill training sequences, with their token ids."""
    return pack_documents(docs, word_tokenizer_path(), with_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
