"""Prepare a text corpus for training: drop toxic texts and copies, cut repeats, remove leaks, pack.

Each stage takes the session, the documents that the stage before has kept, and
the folder of tables, and returns what it keeps.  All but the last return the
columns of the documents and, from the first stage on, their row numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkscape.llm import leaks, packing, passages, queries, simhash, toxicity
from walkscape.llm.common import settle


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``row``, which rises with ``doc_id``; rows without an id come last.

    Ids may be missing or stand for several texts, so the later stages tell
    documents apart by this number.  It holds once the table is written.
    """
    number = F.monotonically_increasing_id()
    return docs.withColumn("row", number).orderBy(F.asc_nulls_last("doc_id"), "row").withColumn("row", number)


def by_row(docs: DataFrame) -> DataFrame:
    """The texts with their row numbers as ``doc_id``."""
    return docs.select(F.col("row").alias("doc_id"), "text")


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Leave out the documents whose row numbers are listed as ``doc_id``."""
    dropped = settle(rows.select(F.col("doc_id").alias("row")).distinct())
    return docs.join(dropped, "row", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier doesn't call toxic, and number them."""
    classifier = toxicity.fit(docs, queries.training_labels(spark, folder))
    return number_rows(docs.where(toxicity.score(docs, classifier) < queries.TOXIC_FROM))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the first by id and row, of each group of near copies."""
    return without_rows(docs, simhash.near_duplicates(by_row(docs)).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of all but the first document that has them."""
    found = settle(passages.repeated_passages(by_row(docs)))
    numbered = docs.withColumnsRenamed({"doc_id": "own_id", "row": "doc_id"})
    return passages.without_passages(numbered, found).withColumnsRenamed({"doc_id": "row", "own_id": "doc_id"})


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    return without_rows(docs, leaks.find_leaks(by_row(docs), spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again as the next one's input."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, folder))
    return docs
