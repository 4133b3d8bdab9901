"""Find long strings that occur more than once in a corpus, to the byte.

A suffix array of the whole corpus would show every repeated string, but no
machine can hold one.  So the corpus is dealt into shards by content, such that
equal strings meet:

1. Each string of the wanted length gets a key: the least hash of the shorter
   strings inside it.  Neighbouring strings mostly share theirs, so a text
   becomes a few stretches, each with one key, and equal strings have equal keys.
2. Stretches whose key occurs once hold nothing repeated.  Equal stretches are
   counted and kept once.
3. Keys with different stretches are dealt into shards of bounded size.  The
   suffix array of a shard, with its common prefixes, tells which strings in it
   occur twice.  A key with more text than a shard can take is cut into single
   strings first, and these are counted.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkscape.llm.common import settle, text_function
from walkscape.llm.suffixes import repeated_starts

#: Bytes of text in one suffix array.
SHARD_BYTES = 2_000_000
#: String starts that are hashed at a time.
PART = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
#: Low bits of a hash that make room for its place in the text.
_PLACE = np.uint64((1 << 20) - 1)


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    room = PART + (1 << 16)
    inverse = pow(_FACTOR, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.full(room, f, np.uint64)) for f in (_FACTOR, inverse))


def cut_by_key(text: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut all starts of strings of ``length`` bytes into stretches: ``keys``, first starts and ends.

    The strings of a stretch have their least hash of ``gram`` bytes at the same
    place, the first one if it occurs again.  So equal strings never share a stretch.
    """
    powers, inverses = _powers()
    sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[: len(text)]))
    hashes = (sums[gram:] - sums[:-gram]) * inverses[: len(text) - gram + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    width = length - gram + 1
    placed = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.append(placed, np.full(-len(hashes) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(text) - length + 1
    least = np.minimum(back[:count], ahead[width - 1 : width - 1 + count])
    starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    return hashes[(least[starts] & _PLACE).astype(np.int64)], starts, np.append(starts[1:], count)


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of string starts that share a key, of every text that is long enough.

    ``print`` tells different stretches of one key apart, and ``copies`` counts equal texts.
    """
    names = ["key", "print", "text_id", "start", "n", "copies"]

    def parts(text_id, copies, whole):
        for first in range(0, len(whole) - length + 1, PART):
            part = whole[first : first + PART + length - 1]
            keys, starts, ends = cut_by_key(np.frombuffer(part, np.uint8), length, 3 * length // 10)
            prints = [xxhash.xxh3_64_intdigest(part[i : j + length - 1]) for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]
            same = np.full((2, len(keys)), [[text_id], [copies]])
            yield keys.view(np.int64), np.array(prints, np.uint64).view(np.int64), same[0], starts + first, ends - starts, same[1]

    def cut(batches):
        for batch in batches:
            copies = batch["text_id"].value_counts().to_dict()
            once = batch.drop_duplicates("text_id")
            found, size = [], 0
            for text_id, text in zip(once["text_id"].tolist(), once["text"], strict=True):
                for part in parts(text_id, copies[text_id], text.encode("utf-8")):
                    found.append(part)
                    size += len(part[0])
                if size > PART:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))
                    found, size = [], 0
            if found:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    long_enough = texts.where(F.octet_length("text") >= length)
    return long_enough.mapInPandas(cut, "key long, print long, text_id long, start int, n int, copies int")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Add ``spans``: the parts of ``text`` covered by strings that start more than once in the corpus.

    A span has the first byte, ``start``, and the one after its last, ``end``, in
    the text's UTF-8 form.  Each string of ``length`` bytes that also starts at any other place
    of any text, the same one included, is covered as a whole; spans that touch are one.
    Strings don't reach across texts.  Null texts, and texts shorter than
    ``length``, have no spans.  Repeated rows count each, so long texts that occur twice are covered
    whole.  A column named ``spans`` is replaced.  Texts are told apart by their 64-bit hashes.
    """
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text").where("text is not null")
    # One shuffle by key serves both counts.  Rows are small, and equal texts in a batch are one row each.
    alike, key = Window.partitionBy("key", "print"), Window.partitionBy("key")
    stretches = _stretches(texts, length).repartition("key").withColumn("alike", F.sum("copies").over(alike))
    stretches = settle(stretches.withColumn("total", F.sum("copies").over(key)).where("total > 1").drop("copies"))
    mixed = settle(stretches.where("total > alike").groupBy("key", "print").agg(F.min(F.struct("text_id", "start", "n")).alias("at"))
                   .select("key", "print", "at.*"))
    found = _compared(_pieces(mixed, texts, length), mixed, length)
    single = stretches.where("alike = 1").join(found, ["key", "print"])
    runs = stretches.where("alike > 1").select("text_id", "start", "n").unionByName(
        single.select("text_id", (F.col("start") + F.col("first")).alias("start"), F.col("many").alias("n")))

    @text_function("array<struct<start:int,end:int>>")
    def joined(runs):
        spans = []
        for start, n in sorted(map(tuple, runs)):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], start + n + length - 1)
            else:
                spans.append([start, start + n + length - 1])
        return spans

    spans = runs.groupBy("text_id").agg(joined(F.collect_list(F.struct("start", "n"))).alias("spans"))
    rows = docs.drop("spans").select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_id"))
    return rows.join(spans, "text_id", "left").select("row.*", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def _pieces(mixed: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each distinct stretch, taken from one text that has it."""
    wanted = mixed.groupBy("text_id").agg(F.collect_list(F.struct("key", "print", "start", "n")).alias("wanted"))
    once = texts.groupBy("text_id").agg(F.any_value("text").alias("text"))
    cut = once.join(wanted, "text_id").select(F.col("text").cast("binary").alias("bytes"), F.explode("wanted").alias("w"))
    return cut.select("w.key", "w.print", "w.n", F.substring("bytes", F.col("w.start") + 1, F.col("w.n") + length - 1).alias("bytes"))


def _compared(pieces: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """Runs of string starts, ``first`` and ``many``, in each stretch that start elsewhere too."""
    sizes = mixed.groupBy("key").agg(F.sum(F.col("n") + length - 1).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = sizes.where(F.col("size") > SHARD_BYTES).select("key")
    shard = F.pmod(F.xxhash64("key"), F.lit(1 + total // SHARD_BYTES))
    pieces = settle(pieces)
    sharded = pieces.join(large, "key", "left_anti").withColumn("shard", shard)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # UTF-8 never holds the last symbol, which ends each stretch.
        symbols = np.frombuffer(b"\xfe".join([*rows["bytes"], b""]) + b"\xff", np.uint8) + np.uint8(1)
        again = repeated_starts(symbols, length)
        bounds = np.cumsum([0, *(rows["bytes"].str.len() + 1)])[:-1]
        counts = rows["n"].to_numpy()
        inside = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(inside, bounds, 1)
        np.add.at(inside, bounds + counts, -1)
        change = np.diff((again & (np.cumsum(inside[:-1]) > 0)).astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        row = np.searchsorted(bounds, starts, side="right") - 1
        return pd.DataFrame({"key": rows["key"].to_numpy()[row], "print": rows["print"].to_numpy()[row],
                             "first": starts - bounds[row], "many": ends - starts})

    found = sharded.groupBy("shard").applyInPandas(compare, "key long, print long, first int, many int")
    return found.unionByName(_counted(pieces.join(large, "key", "left_semi"), length))


def _counted(pieces: DataFrame, length: int) -> DataFrame:
    """The same for keys that outgrow a shard: count the strings that start in their stretches."""
    places = pieces.select("key", "print", "bytes", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("first"))
    strings = places.select("key", "print", "first", F.unhex(F.md5(F.substring("bytes", F.col("first") + 1, F.lit(length)))).alias("string"))
    again = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(again, "string").select("key", "print", F.col("first").cast("int"), F.lit(1).alias("many"))


def cut_spans(text: str | Column, spans: str | Column) -> Column:
    """What is left without the spans: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes."""

    @text_function("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(text, spans):
        whole = (text or "").encode("utf-8")
        ends = [0, *(at for span in spans for at in span), len(whole)]
        kept = b"".join(whole[i:j] for i, j in zip(ends[::2], ends[1::2], strict=True))
        return len(whole), len(whole) - len(kept), len(spans), kept

    return cut(text, spans)
