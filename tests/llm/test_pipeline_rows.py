"""Stages of the corpus pipeline on rows with missing and repeated ids, made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from walkscape.llm.common import settle


def prose(seed: int, n: int = 200) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_one_row_of_each_group_stays(spark, tmp_path):
    texts = {k: prose(k) for k in range(6)}
    rows = [(1, texts[1]), (1, texts[1]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3]),
            (4, texts[4]), (None, texts[4]), (5, texts[5]), (5, texts[0])]
    docs = settle(corpus_pipeline.number_rows(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)))
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = settle(corpus_pipeline.drop_near_copies(spark, docs, ""))
    want = {(1, texts[1]), (2, texts[2]), (None, texts[3]), (4, texts[4]), (5, texts[5]), (5, texts[0])}
    assert kept.count() == len(want) and {(r.doc_id, r.text) for r in kept.collect()} == want
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")  # copies are passages too
    assert cut.count() == len(want) and {(r.doc_id, r.text) for r in cut.collect()} == want
    clean = corpus_pipeline.drop_leaks(spark, kept, str(tmp_path))
    assert {(r.doc_id, r.text) for r in clean.collect()} == want - {(5, texts[0])}
