"""Near-duplicate detection with SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkscape.llm.common import components, settle, text_function

BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles as an unsigned integer; 0 without words.

    A-Z are lower-cased; words are runs of anything but ASCII white space.  A
    text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n, ones = max(1, len(words) - shingle + 1), np.zeros(BITS, np.int64)
    for start in range(0, n, 65_536):  # bounded memory for texts of any length
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42)
                  for i in range(start, min(n, start + 65_536))]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add ``simhash``: the fingerprint of ``text`` as a signed 64-bit integer."""

    @text_function("long")
    def simhash(text):
        value = fingerprint(text, shingle)
        return value - (value >> 63 << 64)

    return docs.withColumn("simhash", simhash("text"))


def _segments(parts: int) -> list[tuple[int, int]]:
    """First bit and width of each part of a fingerprint; widths differ by one at most."""
    widths = [BITS // parts + (k < BITS % parts) for k in range(parts)]
    return list(zip(accumulate([0, *widths[:-1]]), widths, strict=True))


def links(prints: DataFrame, distance: int, parts: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that connect all those within ``distance`` bits.

    ``prints`` has one row per distinct fingerprint, ``simhash``, and the
    number ``n`` of documents that have it.  Two fingerprints within
    ``distance`` bits differ by at most ``distance // parts`` bits in one part.
    So every fingerprint is stored under each of its parts, and looks up each
    part with all changes of that many bits; what it finds is compared in full.
    More parts mean fewer look-ups and larger table entries: 2**(64 / parts)
    should not lie far below the number of fingerprints.

    Copies of one text with small edits crowd around one value.  Where two
    fingerprints are both within reach of the centre of their table entry, its
    most frequent fingerprint, their links to the centre stand for the link
    between them, so a crowd gives about as many links as it has members.
    """
    radius = distance // parts

    def entry(k: int, start: int, width: int, flip: int = 0) -> Column:
        part = F.shiftrightunsigned("simhash", start).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        return F.struct(F.lit(k).alias("part"), part.bitwiseXOR(F.lit(flip).cast("long")).alias("value"))

    def within(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance

    segments = list(enumerate(_segments(parts)))
    table = prints.select("simhash", "n", F.explode(F.array(*[entry(k, *s) for k, s in segments])).alias("entry"))
    table = table.select("entry.*", F.col("simhash").alias("b"), "n")
    centres = settle(table.groupBy("part", "value").agg(F.max_by("b", "n").alias("centre")))
    table = table.drop("n").join(centres, ["part", "value"])
    probes = prints.select("simhash", F.explode(F.array(
        *[entry(k, *s, flip) for k, s in segments for flip in _ball(s[1], radius)])).alias("entry"))
    probes = probes.select("entry.*", F.col("simhash").alias("a"))
    to_centre = (F.col("b") == F.col("centre")) & (F.col("a") != F.col("b"))
    apart = (F.col("a") < F.col("b")) & ~(within("a", "centre") & within("b", "centre"))
    # Without the hint, Spark takes the look-ups for as small as the table they are made from and broadcasts them.
    return probes.join(table.hint("merge"), (probes["part"] == table["part"]) & (probes["value"] == table["value"])
                       & within("a", "b") & (to_centre | apart)).select("a", "b")


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | 1 << k for m in masks for k in range(width)}
    return sorted(masks)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, parts: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``simhash`` and ``component_id``, the smallest
    ``doc_id`` of the group, for every row of ``docs``.  Equal fingerprints are
    one node, however many documents share them.  Null and empty texts have
    fingerprint 0.  A row without ``doc_id`` takes part like any other; a group
    of such rows only has a null ``component_id``.
    """
    marked = settle(with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "simhash"))
    prints = settle(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    roots = components(links(prints, distance, parts))
    grouped = prints.join(roots, prints["simhash"] == roots["node"], "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    grouped = settle(grouped)
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = settle(grouped.join(least, "root").select("simhash", "component_id"))
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")
