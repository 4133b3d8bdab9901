"""Exact BM25 search: inverted indexes per shard, pruned by block maxima and merged with global statistics."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkscape.llm.common import file_system, settle
from walkscape.session import checkpoint_root

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
#: Documents of a shard, documents under one block maximum, and queries scored together.
SHARD, BLOCK, TOGETHER = 4096, 64, 512
#: Most frequent query terms, whose postings are kept as a table of documents by terms.
COMMON = 512
#: Postings that a task holds before it searches them: some 100 MB.
STRETCH = 4_000_000


def term_key(word: str) -> int:
    """64-bit hash of a word as a signed integer."""
    key = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
    return key - (1 << 64) if key >> 63 else key


def document_frequencies(docs: DataFrame) -> DataFrame:
    """In how many texts each term occurs: ``term`` and ``df``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        rows = lambda: pd.DataFrame({"term": [term_key(w) for w in found], "df": list(found.values())})
        for batch in batches:
            for text in batch["text"]:
                found.update(set(WORD.findall((text or "").lower())))
                if len(found) > 500_000:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInPandas(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def query_terms(queries: DataFrame) -> DataFrame:
    """``query_id``, ``term`` and ``n``, how often the query has the term."""

    @F.pandas_udf("array<struct<term:long,n:long>>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [(term_key(w), n) for w, n in Counter(WORD.findall((t or "").lower())).items()])

    return queries.select("query_id", F.explode(terms(F.coalesce("text", F.lit("")))).alias("t")).select("query_id", "t.*")


class Keys(dict):
    """Hashes of words, remembered by word."""

    def __missing__(self, word: str) -> int:
        found = self[word] = term_key(word)
        return found


class Best:
    """The best ``k`` documents of every query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        gains = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[gains], scores[gains]
        if not len(rows):
            return
        scores = np.hstack([self.scores[rows], np.where(scores > 0, scores, -np.inf)])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.ids.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


class Queries:
    """Weights of a block of queries: a table for common terms, postings by term for the others."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, query = np.unique(rows["query_id"].to_numpy(), return_inverse=True)
        by_term = rows.groupby("term")["idf"].first().sort_values(kind="stable")  # the most common first
        self.order = np.argsort(by_term.index.to_numpy())
        self.terms = by_term.index.to_numpy()[self.order]
        term = self.numbers(rows["term"].to_numpy())
        weight = (rows["n"] * rows["idf"]).to_numpy()
        self.parts = []
        for start in range(0, len(self.ids), TOGETHER):
            inside = (query >= start) & (query < start + TOGETHER)
            q, t, w = query[inside] - start, term[inside], weight[inside]
            table = np.zeros((min(TOGETHER, len(self.ids) - start), COMMON))
            often = t < COMMON
            table[q[often], t[often]] = w[often]
            order = np.argsort(t[~often], kind="stable")
            first = np.searchsorted(t[~often][order], np.arange(len(by_term) + 1))
            self.parts.append((start, table, q[~often][order], w[~often][order], first))

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        """The places of terms in the order of their frequency, -1 for those that no query has."""
        at = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        return np.where(self.terms[at] == terms, self.order[at], -1)


class Shards:
    """Postings of a stretch of documents, in shards."""

    def __init__(self, mean: float):
        self.mean, self.keys, self.postings, self.ids = mean, Keys(), 0, []
        self.parts: list = []
        self.full: list = []

    def add(self, doc_id: int, text: str | None) -> None:
        words = WORD.findall((text or "").lower())
        if len(self.keys) > 1_000_000:
            self.keys.clear()
        term, n = np.unique(np.fromiter(map(self.keys.__getitem__, words), np.int64, len(words)), return_counts=True)
        impact = n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / self.mean))
        self.parts.append((np.full(len(n), len(self.ids), np.int32), term, impact))
        self.ids.append(doc_id)
        self.postings += len(n)
        if len(self.ids) == SHARD:
            self.close()

    def close(self) -> None:
        if self.ids:
            doc, term, impact = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            self.full.append((np.array(self.ids), doc, *np.unique(term, return_inverse=True), impact))
        self.parts, self.ids = [], []

    def best(self, queries: Queries, k: int) -> pd.DataFrame:
        """The best documents of the stretch for each query that has any."""
        best = Best(len(queries.ids), k)
        for ids, doc, terms, term, impact in self.full:
            number = queries.numbers(terms)[term]
            asked = number >= 0
            search_shard(queries, best, ids, doc[asked].astype(np.int64), number[asked], impact[asked])
        query, place = np.nonzero(best.scores > 0)
        return pd.DataFrame({"query_id": queries.ids[query], "doc_id": best.ids[query, place],
                             "score": best.scores[query, place]})


def search_shard(queries: Queries, best: Best, ids: np.ndarray, doc: np.ndarray, term: np.ndarray,
                 impact: np.ndarray) -> None:
    """Score a shard of documents against all queries.

    ``doc``, ``term`` and ``impact`` are the shard's postings.  Rare terms are
    scored first, from their postings.  A block of documents can then reach at
    most its best partial score plus the block maxima of the common terms; only
    the queries whose current k-th score lies below that go through the block.
    """
    n = -(-len(ids) // BLOCK) * BLOCK
    ids = np.concatenate([ids, np.full(n - len(ids), np.iinfo(np.int64).max)])
    often = term < COMMON
    table = np.zeros((n, COMMON))
    table[doc[often], term[often]] = impact[often]
    maxima = table.reshape(-1, BLOCK, COMMON).max(axis=1)
    doc, term, impact = doc[~often], term[~often], impact[~often]
    for start, weights, query, weight, first in queries.parts:
        times = first[term + 1] - first[term]
        at = np.repeat(first[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        partial = np.bincount(query[at] * n + np.repeat(doc, times), weight[at] * np.repeat(impact, times),
                              len(weights) * n).reshape(len(weights), -1, BLOCK)
        bound = (partial.max(axis=2) + weights @ maxima.T) * (1 + 1e-9) + 1e-9
        for block in np.argsort(-bound.max(axis=0), kind="stable").tolist():
            alive = np.flatnonzero(bound[:, block] >= best.scores[start : start + len(weights), -1])
            if len(alive):
                part = slice(block * BLOCK, (block + 1) * BLOCK)
                scores = partial[alive, block] + weights[alive] @ table[part].T
                best.add(alive + start, np.round(scores, 9), ids[part])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096) -> DataFrame:
    """The ``k`` best documents by BM25 for every query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and
    ``text``; the whole text is the query.  Returns ``query_id``, ``rank`` from 1,
    ``doc_id`` and ``score``.  Equal scores are ranked by ``doc_id``.  Documents
    without any of a query's words are not listed, so a query may have fewer
    than ``k``; null and empty texts match nothing; rows without an id are ignored.

    The same row repeated, or one id with several texts, takes a rank for each.

    Queries are written to the shared checkpoint folder in blocks of about ``block``.
    Each task indexes a stretch of documents and takes the blocks one after another,
    so neither its memory nor the driver's depends on the number of queries.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    queries = queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text")
    length = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[\p{L}\p{N}_]+"))
    total, mean = docs.agg(F.count("*"), F.avg(length)).first()
    asked = settle(query_terms(queries))
    idf = F.log1p((F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    asked = asked.join(document_frequencies(docs), "term").select("query_id", "term", "n", idf.alias("idf"))
    blocks = max(1, -(-queries.select("query_id").distinct().count() // block))
    folder = f"{checkpoint_root(docs.sparkSession).rstrip('/')}/queries-{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    asked.withColumn("part", part).repartition(blocks, "part").write.partitionBy("part").parquet(folder)

    hits = docs.mapInPandas(_searcher(folder, blocks, k, mean or 1.0), "query_id long, doc_id long, score double")
    ranked = hits.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _searcher(folder: str, blocks: int, k: int, mean: float):
    """Index a task's documents, a stretch at a time, and search each stretch for all blocks of queries."""

    def search_blocks(shards: Shards) -> Iterator[pd.DataFrame]:
        shards.close()
        system, root = file_system(folder)
        for part in range(blocks if shards.full else 0):
            files = FileSelector(f"{root}/part={part}", allow_not_found=True)
            names = [f.path for f in system.get_file_info(files) if f.path.endswith(".parquet")]
            if names:
                rows = pd.concat([pq.ParquetFile(system.open_input_file(n)).read().to_pandas() for n in names])
                yield shards.best(Queries(rows), k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards = Shards(mean)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shards.add(doc_id, text)
                if shards.postings >= STRETCH:
                    yield from search_blocks(shards)
                    shards = Shards(mean)
        yield from search_blocks(shards)

    return run
