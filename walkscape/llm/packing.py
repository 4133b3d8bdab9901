"""Packing tokenized documents into sequences of bounded length by best fit over length counts."""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from functools import lru_cache
from sys import byteorder

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkscape.llm.common import settle, text_function

#: Words that a worker process remembers with their ids.
MEMORY = 400_000
#: Ranks of equal-length pieces that share one key when pieces meet their slots.
BLOCK = 4096


class WordIds(dict):
    """Token ids of white-space separated chunks of text, as little-endian bytes.

    The vocabulary's tokenizer never joins characters across white space, so a
    text's ids are its chunks' ids one after another.  The first chunks met, and so
    all common ones, are remembered for as long as the process lives.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if byteorder == "big":
            ids.byteswap()
        packed = ids.tobytes()
        if len(chunk) <= 64 and len(self) < MEMORY:
            self[chunk] = packed
        return packed

    def of(self, text: str) -> bytes:
        chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, limit: int, end_id: int) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut what is longer than ``limit`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, the
    checksum of the piece's ids as little-endian 32-bit integers.  A null text
    counts as empty and gives one piece with the end id alone.
    """

    end = np.array([end_id], "<u4").tobytes()

    @text_function("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(text):
        ids = _word_ids(tokenizer).of(text or "") + end
        pieces = (ids[at : at + 4 * limit] for at in range(0, len(ids), 4 * limit))
        return [(k, k * limit, len(piece) // 4, zlib.crc32(piece)) for k, piece in enumerate(pieces)]

    return docs.select(F.col("doc_id").cast("long"), F.inline(cut("text")))


def plan_slots(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Each length in turn, longest first, fills the sequences with the least room
    that is still enough.  Sequences with equal contents are handled as one
    run, so the work depends on the number of lengths, not on the documents.
    Returns runs (length, first rank, last rank, first sequence, pieces in each
    sequence, offset of the first piece): the piece of rank r among those of
    its length goes to the sequence first + (r - first rank) // pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free ids -> runs of sequences (first, number)
    sizes: list[int] = []
    runs, used = [], 0

    def free(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in room:
                room[size] = []
                insort(sizes, size)
            room[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(sizes, length)
            if k < len(sizes):
                size = sizes[k]
                first, number = room[size].pop()
                if not room[size]:
                    del room[size], sizes[k]
            else:
                size, first, number = limit, used, -(-left // (limit // length))
                used += number
            each = size // length
            full = min(number, left // each)
            for n, per in ((full, each), (min(1, number - full), left - full * each)):
                per = min(per, left)
                if n and per:
                    runs.append((length, rank, rank + n * per - 1, first, per, limit - size))
                    free(size - per * length, first, n)
                    rank, left, first, number = rank + n * per, left - n * per, first + n, number - n
            free(size, first, number)
    return runs


def pack(docs: DataFrame, tokenizer: str | None = None, limit: int = 4096, end_id: int = 1,
         bucket_rows: int = 20_000) -> DataFrame:
    """Pack all documents into few sequences of at most ``limit`` token ids.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  ``tokenizer`` is the file of
    the vocabulary; by default the word-end vocabulary in ``TOKENIZER_DIR``.

    The histogram of lengths, at most ``limit`` rows, is all that the planner
    sees.  Pieces are then numbered within their length, in hashed buckets of
    about ``bucket_rows`` rows so that a very common length is shared by many
    tasks, and take the planned slot of that number.  Rows with equal ids are
    packed like any others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = settle(token_pieces(docs, tokenizer, limit, end_id))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        plan_slots(counts, limit),
        "length long, first_rank long, last_rank long, first_sequence long, each long, first_offset long")
    blocks = runs.withColumn("block", F.explode(F.expr(
        f"sequence(first_rank div {BLOCK}, last_rank div {BLOCK})")))

    buckets = max(1, sum(counts.values()) // bucket_rows)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = settle(pieces.withColumn("place", F.row_number().over(within)).join(firsts, ["length", "bucket"])
                    .withColumn("rank", F.col("base") + F.col("place") - 1)
                    .withColumn("block", F.expr(f"rank div {BLOCK}")))
    placed = ranked.join(blocks, ["length", "block"]).where("rank between first_rank and last_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length").alias("offset"))
