"""Judge URLs by host and path rules, else by boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import FEW_TEXTS, free_name, read, store
from tessera.llm.quality import ACCEPT, Model, score_quality, train_quality

#: Labelled URLs that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
#: Scripts, styles and tags of a page; what is left is its text.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>"

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "longest_label",
            "digit_ratio", "hyphens", "parameters", "has_fragment", "secure", "entropy",
            "suffix_rate", "suffix_count")


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Trees, what is known of host suffixes, and the verdict without trees."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    default: float


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, capitals, small), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = (((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path))
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                       F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _suffix(url: Column) -> Column:
    return F.substring_index(url_host(url), ".", -1)


def lexical_features(url: Column) -> dict[str, Column]:
    """Statistics of a URL's text; null counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host, path, size = url_host(url), url_path(url), F.greatest(F.length(url), F.lit(1))
    labels = F.split(host, r"\.")
    chars = F.regexp_extract_all(url, F.lit("(?s)."), F.lit(0))
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / size
    return {
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit("/[^/]")), "host_labels": F.size(labels),
        "longest_label": F.array_max(F.transform(labels, F.length)),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "hyphens": F.regexp_count(host, F.lit("-")), "parameters": F.regexp_count(url, F.lit("[?&][^=&]+=")),
        "has_fragment": F.contains(url, F.lit("#")), "secure": url.startswith("https:"),
        "entropy": F.aggregate(F.transform(F.array_distinct(chars), share), F.lit(0.0),
                               lambda total, p: total - p * F.log2(p))}


def _with_features(urls: DataFrame, suffixes: DataFrame, url: Column, default: float) -> DataFrame:
    key = free_name(urls, "_suffix")
    known = suffixes.withColumnRenamed("suffix", key)
    urls = urls.withColumns({k: v.cast("double") for k, v in lexical_features(url).items()})
    urls = (urls.withColumn(free_name(urls, "_own"), _suffix(url)))
    return (urls.join(known, urls["_own"] == known[key], "left").drop(key, "_own")
            .fillna({"suffix_rate": default, "suffix_count": 0.0}))


def label_by_content(pages: DataFrame, quality: Model, url_col: str = "url",
                     html_col: str = "html") -> DataFrame:
    """``url`` of every page and ``unwanted``, 1 where the quality model rejects its text.

    The model reads the whole text between the tags. Pages without HTML say
    nothing about their URL and get a null.
    """
    texts = pages.select(F.col(url_col).alias("url"),
                         F.regexp_replace(html_col, MARKUP, " ").alias("text"))
    return score_quality(texts, quality).select(
        "url", F.when(F.col("text").isNotNull(), (F.col("score") < ACCEPT).cast("int")).alias("unwanted"))


def train_url_filter(labelled: DataFrame, url_col: str = "url", label_col: str = "unwanted",
                     training_rows: int = TRAINING_ROWS) -> UrlModel:
    """Fit trees on at most ``training_rows`` distinct labelled URLs.

    ``label_col`` is 1 for unwanted URLs and 0 for others; rows with a null in
    either column are left out. A URL with both labels is unwanted. The sample
    is the URLs with the least hashes. Host suffixes are described by how many
    of all labelled rows bear them and how many of these are unwanted. Without
    both labels there are no trees, and every URL gets the one label there is.
    """
    labelled = store(labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double")
                                     .alias("label")).dropna(), "url-filter", FEW_TEXTS)
    rate = labelled.agg(F.avg("label")).first()[0] or 0.0
    suffixes = store(labelled.groupBy(_suffix(F.col("url")).alias("suffix")).agg(
        ((F.sum("label") + 10 * F.lit(rate)) / (F.count("label") + 10)).alias("suffix_rate"),
        F.log2(F.count("label") + 1).alias("suffix_count")), "url-filter")
    if not 0 < rate < 1:
        return UrlModel(None, suffixes, rate)
    sample = (labelled.groupBy("url").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("url"), "url").limit(training_rows))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        _with_features(sample, suffixes, F.col("url"), rate)).select("features", "label")
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=3, checkpointInterval=-1)
    return UrlModel(trees.fit(store(rows.repartition(4), "url-filter")), suffixes, rate)


def judge_urls(pages: DataFrame, model: UrlModel, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[Rule] = RULES) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted`` of every row.

    The longest fitting rule decides; where none fits, the trees do, by
    ``unwanted``, the probability they give. A null URL or one without ``://``
    has an empty host and path.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rows = _with_features(rows, model.suffixes, F.col("url"), model.default)
    if model.trees is None:
        rows = rows.withColumn("unwanted", F.lit(float(model.default)))
    else:
        scored = model.trees.transform(VectorAssembler(
            inputCols=list(FEATURES), outputCol="features").transform(rows))
        rows = scored.withColumn("unwanted", vector_to_array("probability")[1])
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (rows.select("id", host.alias("host"), path.alias("path"), "unwanted")
            .withColumn("found", found)
            .select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("unwanted") >= 0.5, "block")
                               .otherwise("allow")).alias("verdict"), "unwanted"))


def page_verdicts(spark, folder: str) -> DataFrame:
    """Whether to allow or block each page, by its URL.

    The trees learn which URLs lead to poor text. A quality model fitted on the
    labelled documents says so of the pages at hand.
    """
    pages = read(spark, folder, "pages")
    quality = train_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judge_urls(pages, train_url_filter(label_by_content(pages, quality)))
