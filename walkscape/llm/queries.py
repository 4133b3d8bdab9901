"""Ready-to-run corpus jobs: each takes a session and a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkscape.llm import class_model, leaks, packing, passages, repeats, retrieval, simhash, token_alignment, toxicity, url_rules, warc
from walkscape.llm import wrappers
from walkscape.session import checkpoint_root

#: Documents with at least this probability count as toxic.
TOXIC_FROM = 0.3
SITE_RULES = (
    url_rules.SiteRule("net", "/", "block"),
    url_rules.SiteRule("example.net", "/en/", "allow"),
    url_rules.SiteRule("example.com", "/de/", "block"),
    url_rules.SiteRule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl may keep, by site rules and names of unwanted sites."""
    judged = url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 ids."""
    return packing.pack(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles in the shared folder and list the records read back."""
    target = f"{checkpoint_root(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    index = warc.write_archives(_table(spark, folder, "pages"), target)
    return warc.read_archives(index, target)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(folds: int) -> Column:
    """The part of a fixed split that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is under a language model learnt from six sevenths of them."""
    return class_model.score_texts(_table(spark, folder, "documents"), _fold(7) == 2)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that may be learnt from; a quarter is held out to measure with."""
    return _table(spark, folder, "labels").where(_fold(4) != 2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    classifier = toxicity.fit(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), toxicity.score(docs, classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_text(_table(spark, folder, "pages"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth document."""
    docs = _table(spark, folder, "documents")
    asked = docs.where(F.col("doc_id") % 100 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return retrieval.search(docs, asked)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return token_alignment.link_statistics(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    docs = repeats.repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    left = docs.select("doc_id", repeats.cut_spans("text", "spans").alias("left")).select("doc_id", "left.*")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
