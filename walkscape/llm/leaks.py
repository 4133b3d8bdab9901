"""Benchmark decontamination: spaced seeds find test passages, word by word checks confirm them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkscape.llm.common import settle

#: Positions that a seed compares; the gaps may hold any word.  With a fifth of the words replaced, wherever they
#: are, items of 10 to 20 words still have a seed.
MASKS = ((0, 1, 3, 4, 7, 8), (0, 2, 3, 5, 8, 9), (0, 2, 3, 4, 5), (0, 1, 2, 5, 7))
#: Items of fewer words are compared with runs of their own length.
SHORT = 10
#: Seeds of test items that may be sent to every task: some 40 MB.
BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _short_masks(length: int) -> list[tuple[int, ...]]:
    """Positions for runs of ``length`` words: all of them, or two thirds in three ways if one word may differ."""
    if length < 5:
        return [tuple(range(length))]
    return [tuple(i for i in range(length) if i % 3 != left_out) for left_out in range(3)]


def _seeds(hashes: Column, short: list[int], whole: bool) -> Column:
    """The hashes of the words that each mask selects, from every position on; a list per mask.

    ``short`` has the lengths of short items.  Their masks are laid on every run of
    such a length or, with ``whole``, only on texts that have exactly that length.
    """
    def of(k: int, mask: tuple[int, ...], length: int, fits: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - F.lit(length))
        return F.when(fits, F.transform(starts, lambda i: F.xxhash64(F.lit(k), *[F.get(hashes, i + p) for p in mask])))

    size = F.size(hashes)
    return F.array(*[of(k, m, m[-1] + 1, size > m[-1]) for k, m in enumerate(MASKS)],
                   *[of(100 * n + k, m, n, size == n if whole else size >= n)
                     for n in short for k, m in enumerate(_short_masks(n))])


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, window: int = 20) -> DataFrame:
    """Find documents that contain passages of test items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Seeds of both sides are joined; each hit fixes how the two texts lie against
    each other.  An item has leaked if, lying so, at least ``similarity`` of the
    words in some stretch of ``window`` words are equal (of the whole item, if it
    is shorter).  Replaced words are tolerated anywhere, inserted or lost ones
    outside such a stretch.

    Returns ``doc_id``, ``item_id``, ``start`` (the item's first word in the
    document, negative if it begins before it), ``n_words`` of the item and
    ``n_equal``, a row for each place.  Null and empty texts match
    nothing.  Rows without an id are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    tests = settle(items.where("item_id is not null").select("item_id", words(F.col("text")).alias("item_words"))
                   .distinct())
    hashed = lambda tokens: F.transform(tokens, lambda w: F.xxhash64(w))

    lengths = tests.select(F.size("item_words").alias("n")).where(F.col("n").between(1, SHORT - 1)).distinct()
    short = sorted(r["n"] for r in lengths.collect())

    def spread(df: DataFrame, tokens: Column, key: str, at: str) -> DataFrame:
        seeds = df.select(key, hashed(tokens).alias("h")).select(
            key, F.explode(_seeds(F.col("h"), short, key == "item_id")).alias("seeds"))
        return seeds.select(key, F.posexplode("seeds").alias(at, "seed"))

    sought = settle(spread(tests, F.col("item_words"), "item_id", "item_at").distinct())
    if sought.count() <= BROADCAST_SEEDS:
        sought = F.broadcast(sought)
    hits = spread(docs, words(F.col("text")), "doc_id", "doc_at").join(sought, "seed")
    places = settle(hits.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("start")).distinct())

    # Split each document that has a hit once, and check all places of an item in it together.
    texts = settle(docs.join(places.select("doc_id").distinct(), "doc_id", "left_semi")
                   .select("doc_id", words(F.col("text")).alias("doc_words")))
    starts = places.groupBy("doc_id", "item_id").agg(F.collect_list("start").alias("starts"))
    span = F.least(F.size("item_words"), F.lit(window))

    def check(start: Column) -> Column:
        equal = lambda i: F.when((i >= 0) & (start + i >= 0) & F.get("item_words", F.greatest(i, F.lit(0))).eqNullSafe(
            F.get("doc_words", F.greatest(start + i, F.lit(0)))), 1).otherwise(0)
        # Equal words so far, in the last ``span`` words, and in the best stretch of that length.
        row = lambda n, last, best: F.struct(n.alias("n_equal"), last.alias("last"), best.alias("best"))

        def step(so_far: Column, i: Column) -> Column:
            last = so_far["last"] + equal(i) - equal(i - span)
            return row(so_far["n_equal"] + equal(i), last, F.greatest(so_far["best"], last))

        counts = F.aggregate(F.sequence(F.lit(0), F.size("item_words") - 1), row(F.lit(0), F.lit(0), F.lit(0)), step)
        return F.struct(start.alias("start"), counts.alias("counts"))

    checked = starts.join(texts, "doc_id").join(tests, "item_id").select(
        "doc_id", "item_id", F.size("item_words").alias("n_words"), span.alias("span"),
        F.transform("starts", check).alias("places"))
    return (checked.select("doc_id", "item_id", "n_words", "span", F.explode("places").alias("p"))
            .where(F.col("p.counts.best") >= similarity * F.col("span"))
            .select("doc_id", "item_id", "p.start", "n_words", "p.counts.n_equal").distinct())
