"""Class-based n-gram language model: exchange clustering of words, smoothed scores for every text.

Every word belongs to a unit: a frequent word is one by itself, all others share
the unit of their ending.  Exchange clustering puts the units into classes, and a
text's probability is the product, over its words, of

    P(class | previous class) * P(unit | class) * P(word | unit).

Texts are encoded as unit numbers once; every clustering pass counts over those.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkscape.llm.common import settle

END = b""  # closes every text; no word is empty


@dataclass(frozen=True)
class Sizes:
    """Bounds of the model; the corpus counts behind it have none."""

    listed: int = 1 << 18     # most frequent words, whose counts every task holds
    frequent: int = 6144      # of these, words that are units by themselves
    endings: int = 1024       # units for all other words, by their ending
    classes: int = 64
    passes: int = 6           # exchange passes over the corpus

    @property
    def units(self) -> int:
        return self.frequent + self.endings


def words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_key(word: bytes) -> int:
    """64-bit hash of a word as a signed integer; it stands for the word in all tables."""
    key = xxhash.xxh64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


def ending(word: bytes, endings: int) -> int:
    return zlib.crc32(word[-3:]) % endings


def count_words(docs: DataFrame, endings: int) -> DataFrame:
    """How often each word, and the end of a text, occurs: ``word``, ``ending`` and ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(found: Counter) -> pd.DataFrame:
            return pd.DataFrame({"word": [word_key(w) for w in found], "ending": [ending(w, endings) for w in found],
                                 "n": list(found.values())})

        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words(text))
                found[END] += 1
                if len(found) > 500_000:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    partial = docs.select("text").mapInPandas(count, "word long, ending int, n long")
    return settle(partial.groupBy("word", "ending").agg(F.sum("n").alias("n")))


class Codes(dict):
    """Numbers of words: positions in the list of frequent words, then new numbers as rare words turn up."""

    def __init__(self, listed: dict[int, int], endings: int):
        super().__init__()
        self.listed, self.endings = listed, endings
        self.keys_of_rare: list[int] = []
        self.endings_of_rare: list[int] = []

    def __missing__(self, word: bytes) -> int:
        key = word_key(word)
        code = self.listed.get(key)
        if code is None:
            code = len(self.listed) + len(self.keys_of_rare)
            self.keys_of_rare.append(key)
            self.endings_of_rare.append(ending(word, self.endings))
        self[word] = code
        return code


def encode(docs: DataFrame, listed: pd.DataFrame, sizes: Sizes) -> DataFrame:
    """Texts as unit numbers, with what the listed counts already say about them.

    Adds ``units`` (16-bit numbers), ``n_tokens``, ``known`` and ``log_counts``
    (tokens of listed words and their sum of log10(count + 1)), ``log_inner``
    (the same sum over listed words that share a unit), and the keys and counts
    of the other words, ``rare`` and ``rare_n``.
    """
    keys, counts = listed["word"].to_numpy(), listed["n"].to_numpy()
    unit_of = np.where(np.arange(len(keys)) < sizes.frequent, np.arange(len(keys)),
                       sizes.frequent + listed["ending"].to_numpy())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        codes = Codes(known, sizes.endings)
        logs = np.log10(counts + 1.0)
        for batch in batches:
            rows = []
            for doc_id, held_out, row, text in batch[["doc_id", "held_out", "row", "text"]].itertuples(index=False):
                if len(codes) > 1_000_000:
                    codes = Codes(known, sizes.endings)
                tokens = words(text)
                tokens.append(END)
                code = np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens))
                rare = code >= len(keys)
                inner = ~rare & (code >= sizes.frequent)
                units = np.empty(len(code), "<u2")
                units[~rare] = unit_of[code[~rare]]
                which, times = np.unique(code[rare] - len(keys), return_counts=True)
                units[rare] = [sizes.frequent + codes.endings_of_rare[k] for k in (code[rare] - len(keys)).tolist()]
                rows.append((doc_id, held_out, row, units.tobytes(), len(code), int((~rare).sum()),
                             float(logs[code[~rare]].sum()), float(logs[code[inner]].sum()),
                             [codes.keys_of_rare[k] for k in which.tolist()], times.tolist()))
                if len(rows) >= 500:
                    yield frame(rows)
                    rows = []
            yield frame(rows)

    def frame(rows: list) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "held_out", "row", "units", "n_tokens", "known", "log_counts",
                                           "log_inner", "rare", "rare_n"]).astype({"doc_id": "Int64"})

    return settle(docs.mapInPandas(
        run, "doc_id long, held_out boolean, row long, units binary, n_tokens long, known long, log_counts double, "
             "log_inner double, rare array<long>, rare_n array<long>"))


def context_counts(encoded: DataFrame, classes: np.ndarray, end: int, sizes: Sizes) -> tuple[np.ndarray, np.ndarray]:
    """How often each class stands before, and after, each unit: two matrices of units by classes.

    Each task sums over its texts and sends its matrices in blocks of units,
    which are added up in parallel.  The result's size is set by ``sizes``.
    """
    n_units, n_classes, block = sizes.units, sizes.classes, 256

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, n_units * n_classes), np.int64)
        for batch in batches:
            for units in batch["units"]:
                now = np.frombuffer(units, "<u2").astype(np.int64)
                before = np.concatenate([[end], now[:-1]])
                for side, (of, other) in enumerate(((now, before), (before, now))):
                    keys, n = np.unique(of * n_classes + classes[other], return_counts=True)
                    sums[side, keys] += n
        yield from blocks({(side, at): sums[side, at * n_classes : (at + block) * n_classes]
                           for side in range(2) for at in range(0, n_units, block)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for side, at, data in zip(batch["side"], batch["at"], batch["n"], strict=True):
                totals[side, at] = totals.get((side, at), 0) + np.frombuffer(data, "<i8")
        yield from blocks(totals)

    def blocks(parts: dict) -> Iterator[pd.DataFrame]:
        for (side, at), n in parts.items():
            if n.any():
                yield pd.DataFrame({"side": [side], "at": [at], "n": [n.astype("<i8").tobytes()]})

    schema = "side int, at int, n binary"
    sums = encoded.select("units").mapInPandas(count, schema).repartition("side", "at").mapInPandas(add, schema)
    out = np.zeros((2, n_units * n_classes), np.int64)
    for side, at, data in sums.collect():
        part = np.frombuffer(data, "<i8")
        out[side, at * n_classes : at * n_classes + len(part)] = part
    return out[0].reshape(n_units, n_classes), out[1].reshape(n_units, n_classes)


def exchange(encoded: DataFrame, end: int, sizes: Sizes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster the units; returns their classes, their counts and the counts of class pairs.

    In each pass a unit moves to the class under which its neighbours' classes
    are likeliest, which raises the mutual information of adjacent classes.
    Units move in two alternating halves, so that two units never swap for ever.
    """
    classes = np.arange(sizes.units) % sizes.classes
    for turn in range(sizes.passes):
        left, right = context_counts(encoded, classes, end, sizes)
        pairs = _class_pairs(left, classes, sizes.classes)
        expected = np.outer(pairs.sum(1), pairs.sum(0)) / max(1, pairs.sum())
        gain = np.log((pairs + 0.1) / (expected + 0.1))
        best = (left @ gain + right @ gain.T).argmax(axis=1)
        moves = (np.arange(sizes.units) % 2 == turn % 2) | (turn == 0)
        classes = np.where(moves & (np.arange(sizes.units) != end), best, classes)
    left, _ = context_counts(encoded, classes, end, sizes)
    return classes, left.sum(axis=1), _class_pairs(left, classes, sizes.classes)


def _class_pairs(left: np.ndarray, classes: np.ndarray, n: int) -> np.ndarray:
    """Counts of (previous class, class) from the counts of previous classes by unit."""
    pairs = np.zeros((n, n))
    np.add.at(pairs.T, classes, left)
    return pairs


def score_texts(docs: DataFrame, held_out: Column, sizes: Sizes = Sizes()) -> DataFrame:
    """Learn the model from the rows of ``docs`` that are not held out and score every text.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, both as
    log10 probabilities of the whole text, a row for every row of ``docs``.

    Null and empty texts consist of the end alone.  A null ``held_out`` counts as
    false.  Without any training row all tokens are unknown and scores are those
    of an even distribution.  Words are told apart by a 64-bit hash.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = count_words(docs.where("not held_out"), sizes.endings)
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    listed = counts.orderBy(F.desc("n"), "word").limit(sizes.listed).toPandas()
    end_key = word_key(END)
    at_end = listed["word"] == end_key  # the end comes first, whatever its count
    end_row = listed[at_end] if at_end.any() else pd.DataFrame({"word": [end_key], "ending": [0], "n": [0]})
    listed = pd.concat([end_row, listed[~at_end]], ignore_index=True)

    encoded = encode(docs.withColumn("row", F.monotonically_increasing_id()), listed, sizes)
    classes, in_unit, pairs = exchange(encoded.where("not held_out"), 0, sizes)
    shared = {r["ending"]: r["words"] for r in counts.groupBy("ending").agg(F.count("*").alias("words")).collect()}
    alone = Counter(listed["ending"][: sizes.frequent].tolist())
    in_ending = np.array([shared.get(k, 0) - alone[k] for k in range(sizes.endings)]).clip(0)

    of_class = pairs.sum(axis=0)
    even = (of_class + 1) / (of_class.sum() + sizes.classes)
    steps = np.log10((pairs + 10 * even) / (pairs.sum(axis=1, keepdims=True) + 10))
    members = np.bincount(classes, minlength=sizes.classes)
    unit_logs = np.log10((in_unit + 0.5) / (of_class + 0.5 * members)[classes])
    unit_logs[sizes.frequent :] -= np.log10(in_unit[sizes.frequent :] + in_ending + 1)

    @F.pandas_udf("double")
    def in_order(units: pd.Series) -> pd.Series:
        def one(data: bytes) -> float:
            unit = np.frombuffer(data, "<u2")
            of = classes[unit]
            return steps[np.concatenate([[classes[0]], of[:-1]]), of].sum() + unit_logs[unit].sum()

        return units.map(one).astype("float64")

    rare = (encoded.select("row", F.explode(F.arrays_zip("rare", "rare_n")).alias("r")).select("row", "r.*")
            .join(counts.select(F.col("word").alias("rare"), "n"), "rare").groupBy("row")
            .agg(F.sum("rare_n").alias("rare_known"), F.sum(F.col("rare_n") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    seen = F.col("known") if train_tokens else F.lit(0).cast("long")
    return encoded.withColumn("ordered", in_order("units")).join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (seen + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_logs - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1)))
        .alias("base_score"),
        (F.col("ordered") + F.col("log_inner") + rare_logs).alias("score"))
