"""Repeated strings against counting every string of the corpus."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from walkscape.llm import repeats


def by_counting(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)}
        out.append((len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    return out


def made_up_texts():
    """Random words with shared passages, copies, periodic and odd texts, made up for the test."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeéß東"), rng.integers(2, 8))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(words, n))
    passages = [say(n) for n in (12, 20, 45, 90)]
    texts = [say(20) + passages[rng.integers(4)] + say(rng.integers(1, 40)) + passages[rng.integers(4)] + say(9) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1][:-1], texts[2] + "x", passages[3][3:], None, "", "short", "ab" * 400, "a" * 900, "\x00" * 130]
    return texts + [say(400)]


@pytest.mark.parametrize("shard", [repeats.SHARD_BYTES, 3_000])
def test_equals_counting_every_string(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)  # the small one has keys that outgrow it
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, key string, spans string")
    cut = repeats.repeated_spans(docs.repartition(3), 60).select("doc_id", repeats.cut_spans("text", "spans").alias("c"))
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in cut.select("doc_id", "c.*").collect()}
    want = by_counting(texts, 60)
    assert sum(w[0] > 0 for w in want) > 30
    assert [got[i] for i in range(len(texts))] == want


def test_long_texts_are_read_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(6)
    text = "".join(map(chr, rng.integers(97, 123, 300_000)))
    docs = spark.createDataFrame([(1, text), (None, text[260_000:264_000])], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in repeats.repeated_spans(docs).collect()}
    assert got == {1: [(260_000, 264_000)], None: [(0, 4_000)]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.repeated_spans(docs).withColumn("x", F.size("spans")).count() == 0
