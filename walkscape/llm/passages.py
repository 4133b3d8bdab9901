"""Fuzzy passages that repeat across documents: shared seeds, collinear chains, alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.llm.common import settle, text_function

WORD = re.compile(r"\w+")
SEED_WORDS = 5
#: Of so many neighbouring seeds the least is kept; with one, all are.
WINDOW = 1
#: Two seeds so many words apart make a pair, which far fewer documents share than each of its seeds.
APART = 15
#: Matches on one diagonal with at most so many words between them belong together.
NEAR = 60
#: Keys that one task handles at a time, on average.
BUCKET_KEYS = 500_000
#: Chains are compared in so many turns; only the words of one turn's chains lie on disk at a time.
TURNS = 4
#: Words whose keys one task makes at a time, on average.
PART_WORDS = 400_000
#: Bits of a seed, within its bucket, by which repeated seeds are looked up; chance hits only cost a key.
SHORT_BITS = 24
#: Keys keep 48 bits; two that are equal by chance only cost a comparison.
KEY_SHIFT = np.uint64(16)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Cost of each word between two chained matches; a match is worth its words.
GAP_COST = 0.05
#: Words looked at on both sides of a chain.
MARGIN = 64


class _Hashes(dict):
    """Hashes of words in lower case; only single words are lowered, as that can change a text's word count."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word.lower().encode("utf-8", "surrogatepass"))
        if len(self) < 200_000:  # the common words are among the first
            self[word] = value
        return value


def pick_seeds(hashes: np.ndarray, length: int = SEED_WORDS, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of a text's seeds of ``length`` words, the least of every ``window`` neighbours."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    values = np.zeros(n, np.uint64)
    for k in range(length):
        values = values * MIX + hashes[k : k + n]
    values ^= values >> np.uint64(29)
    if window == 1:
        return np.arange(n), values.view(np.int64)
    # The least upper half wins, the first one among equals: positions fill the lower half.
    least = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width, span = min(window, n), 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = at[np.diff(at, prepend=-1) != 0]
    return at, values[at].view(np.int64)


def short_seeds(seeds: np.ndarray, buckets: int) -> np.ndarray:
    """Seeds as a bucket's number followed by ``SHORT_BITS`` bits; equal keys give equal ones."""
    keys = seeds.view(np.uint64) >> KEY_SHIFT
    bucket = (keys * MIX >> np.uint64(33)) % np.uint64(buckets)
    return bucket << np.uint64(SHORT_BITS) | seeds.view(np.uint64) >> np.uint64(64 - SHORT_BITS)


def text_keys(words: np.ndarray, seeds: np.ndarray, repeated: np.ndarray, least: int,
              similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the keys by which a text is matched with others.

    These are its seeds, pairs of seeds, and long runs.  The first document with a
    seed may hold little else of a passage; the first one with a run holds enough
    equal words for a passage.  Every ``least`` equal words have a run in common.
    Only keys made of ``repeated`` seeds alone can occur in another text.
    """
    at = np.flatnonzero(repeated)
    pair_at = np.flatnonzero(repeated[:-APART] & repeated[APART:])
    values = seeds.view(np.uint64)
    pairs = (values[pair_at] * MIX + values[pair_at + APART]) * MIX
    length = ceil(similarity * least - 1e-6)
    run_at, runs = pick_seeds(words, length, least - length + 1)
    inside = max(length - SEED_WORDS, 0)  # a key hardly depends on its last word, so the last seed may differ
    before = np.concatenate([[0], np.cumsum(repeated)])
    whole = before.take(run_at + inside, mode="clip") - before.take(run_at, mode="clip") == inside
    keys = np.concatenate([values[at], pairs, runs[whole].view(np.uint64)])
    return np.concatenate([at, pair_at, run_at[whole]]).astype("<i4"), keys >> KEY_SHIFT


def read_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its words as 16-bit hashes in ``words``."""

    known = _Hashes()

    @text_function("binary")
    def read(text):
        tokens = WORD.findall(text or "")
        hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
        return (hashes & np.uint64(0xFFFF)).astype("<u2").tobytes()

    return settle(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), read("text").alias("words")))


def _deal(by: np.ndarray, buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """Split arrays into buckets by a mixed value."""
    return _split(((by * MIX >> np.uint64(33)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets)), **columns)


def _split(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """A row per bucket, with its part of each array as bytes.

    First come the lowest bytes of all numbers, then the next ones: the upper
    bytes are much alike and take little room in a shuffle.
    """
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    cuts = list(pairwise([*starts.tolist(), len(order)])) if len(order) else []
    parts = {name: values[order].view(np.uint8).reshape(len(order), values.itemsize) for name, values in columns.items()}
    return pd.DataFrame({"bucket": numbers.astype(np.int32),
                         **{name: [v[i:j].T.tobytes() for i, j in cuts] for name, v in parts.items()}})


def _gather(rows: pd.DataFrame, **types: str) -> list[np.ndarray]:
    """The arrays of one bucket, put together again."""
    def whole(data: bytes, kind: np.dtype) -> np.ndarray:
        return np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel()

    return [np.concatenate([whole(data, np.dtype(kind)) for data in rows[name]]) for name, kind in types.items()]


def match_keys(keys: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Match each document with the first and with the nearest earlier one that has the same key.

    Returns the documents, their sources and the positions in both.  The n-th
    place of a key in a document meets the n-th one in the source, or its last.
    """
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]  # most keys occur once
    order = order[np.lexsort((at[order], docs[order], keys[order]))]
    keys, docs, at = keys[order], docs[order], at[order]
    new_key = np.diff(keys, prepend=~keys[:1]) != 0
    starts = np.flatnonzero(new_key | (np.diff(docs, prepend=~docs[:1]) != 0))
    ends = np.append(starts[1:], len(keys)) - 1
    group = np.repeat(np.arange(len(starts)), ends - starts + 1)
    first = np.maximum.accumulate(np.where(new_key[starts], np.arange(len(starts)), 0))[group]
    found = []
    for source, wanted in ((first, group > first), (group - 1, group - 1 > first)):
        here, source = np.flatnonzero(wanted), source[wanted]
        there = np.minimum(starts[source] + here - starts[group[here]], ends[source])
        found.append((docs[here], docs[there], at[here], at[there]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def linked_chains(read: DataFrame, least: int, similarity: float) -> DataFrame:
    """Chains of matches of each document with earlier ones.

    A key links a document to two others at most, so the matches grow with the
    words, however many documents share a passage.  Most seeds occur once in the
    corpus.  A few bits of each are counted first, and only keys whose seeds all
    occur again are sent on.  Keys, then matches, travel as arrays in buckets, whose
    number grows with the corpus.
    """
    spark = read.sparkSession
    n_words = read.agg(F.sum(F.octet_length("words")) / 2).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets, parts = max(tasks, int(n_words / BUCKET_KEYS)), max(tasks, int(n_words / PART_WORDS))
    texts = read.select("doc_id", "words", F.pmod(F.xxhash64("doc_id", "words"), F.lit(parts)).cast("int").alias("part"))

    def shorten(rows: pd.DataFrame) -> pd.DataFrame:
        seeds = np.concatenate([pick_seeds(np.frombuffer(w, "<u2").astype(np.uint64))[1] for w in rows["words"]])
        short, times = np.unique(short_seeds(seeds, buckets), return_counts=True)
        short = np.repeat(short, np.minimum(times, 2))
        sent = _split(short >> np.uint64(SHORT_BITS), seed=(short & np.uint64((1 << SHORT_BITS) - 1)).astype("<u4"))
        return sent.assign(part=rows["part"].iloc[0])

    def recur(rows: pd.DataFrame) -> pd.DataFrame:
        """Tell each part, with a bit for each of its seeds in order, which occur again there or in other parts."""
        sent = [_gather(rows.iloc[i : i + 1], seed="<u4")[0] for i in range(len(rows))]
        every = np.sort(np.concatenate(sent))
        often = np.zeros(1 << SHORT_BITS, bool)
        often[every[1:][every[1:] == every[:-1]]] = True
        return rows.assign(seed=[np.packbits(often[np.unique(seeds)]).tobytes() for seeds in sent])

    def spread(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")  # neighbouring numbers take less room
        words = [np.frombuffer(w, "<u2").astype(np.uint64) for w in rows["words"]]
        seeds = [pick_seeds(w)[1] for w in words]
        short, place = np.unique(short_seeds(np.concatenate(seeds), buckets), return_inverse=True)
        known = known.sort_values("bucket")
        sizes = np.unique(short >> np.uint64(SHORT_BITS), return_counts=True)[1].tolist()
        again = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for bits, n in zip(known["seed"], sizes, strict=True)]
        repeated = np.concatenate([np.zeros(0, np.uint8), *again]).astype(bool)[place]
        repeated = np.split(repeated, np.cumsum([len(s) for s in seeds])[:-1])
        found = [text_keys(*text, least, similarity) for text in zip(words, seeds, repeated, strict=True)]
        at, keys = (np.concatenate(x) for x in zip(*found, strict=True))
        docs = np.repeat(rows["doc_id"].to_numpy("<i8"), [len(x) for x, _ in found])
        return _deal(keys, buckets, key=keys, doc=docs, at=at)

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        doc, source, at, source_at = match_keys(*_gather(rows, key="<u8", doc="<i8", at="<i4"))
        shift = at - source_at
        order = np.lexsort((at, shift, source, doc))  # neighbours are much alike and take little room
        doc, source, at, shift = doc[order], source[order], at[order], shift[order]
        return _deal(doc.view(np.uint64), buckets, doc=doc, source=source, at=at, shift=shift)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        doc, source, at, shift = _gather(rows, doc="<i8", source="<i8", at="<i4", shift="<i4")
        order = np.lexsort((at, shift, source, doc))
        doc, source, hits = doc[order], source[order], np.column_stack([at, at - shift])[order].astype(np.int64)
        new_pair = np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(source) != 0)])[: len(doc)]
        starts = np.flatnonzero(new_pair | block_starts(hits))
        ends = np.append(starts[1:], len(doc)) - 1
        pairs = np.append(np.flatnonzero(new_pair[starts]), len(starts))
        alone = pairs[:-1][np.diff(pairs) == 1]  # most pairs of documents share one block
        out = list(zip(doc[starts[alone]].tolist(), source[starts[alone]].tolist(),
                       np.column_stack([hits[starts[alone]], hits[ends[alone]]]).tolist(), strict=True))
        for i, j in pairwise(pairs.tolist()):
            if j - i > 1:
                first = starts[i]
                out += [(doc[first], source[first], blocks.ravel().tolist()) for blocks in chain(hits[first : ends[j - 1] + 1])]
        return pd.DataFrame(out, columns=["doc_id", "source_id", "blocks"])

    recurring = (texts.groupBy("part").applyInPandas(shorten, "bucket int, seed binary, part int")
                 .groupBy("bucket").applyInPandas(recur, "bucket int, seed binary, part int"))
    matches = settle(texts.groupBy("part").cogroup(recurring.groupBy("part"))  # the keys are not needed any more
                     .applyInPandas(spread, "bucket int, key binary, doc binary, at binary")
                     .groupBy("bucket").applyInPandas(match, "bucket int, doc binary, source binary, at binary, shift binary"))
    return matches.groupBy("bucket").applyInPandas(link, "doc_id long, source_id long, blocks array<int>")


def block_starts(hits: np.ndarray) -> np.ndarray:
    """Which matches, sorted by diagonal and place, begin a block: a new diagonal, or more than NEAR words on."""
    diagonal = hits[:, 0] - hits[:, 1]
    return np.concatenate([[True], (np.diff(diagonal) != 0) | (np.diff(hits[:, 0]) > NEAR)])[: len(hits)]


def chain(hits: np.ndarray) -> list[np.ndarray]:
    """Collinear chains of matches ``(at, source_at)``, best first.

    Matches on one diagonal with small gaps are first joined into blocks.  A
    chain's score is the words it matches less GAP_COST for each word between its
    blocks; a Fenwick tree over the ends in the source gives every block its best
    predecessor in logarithmic time.  Returns the first and last match of each block.
    """
    order = np.lexsort((hits[:, 0], hits[:, 0] - hits[:, 1]))
    hits = hits[order]
    first = np.flatnonzero(block_starts(hits))
    last = np.append(first[1:], len(hits)) - 1
    blocks = np.column_stack([hits[first], hits[last]])
    worth = np.minimum(hits[last, 0] - hits[first, 0], SEED_WORDS * (last - first)) + SEED_WORDS
    if len(blocks) == 1:
        return [blocks]

    ends = np.unique(blocks[:, 3])
    tree = [(-np.inf, -1)] * (len(ends) + 1)
    by_start, by_end = np.argsort(blocks[:, 0], kind="stable"), np.argsort(blocks[:, 2], kind="stable").tolist()
    place, before = np.searchsorted(ends, blocks[:, 3]) + 1, np.searchsorted(ends, blocks[:, 1])
    score, previous, done = np.zeros(len(blocks)), np.full(len(blocks), -1), 0
    for j in by_start.tolist():
        while blocks[by_end[done], 2] < blocks[j, 0]:
            i = by_end[done]
            entry, k = (score[i] + GAP_COST * (blocks[i, 2] + blocks[i, 3]), i), int(place[i])
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
            done += 1
        best, k = (-np.inf, -1), int(before[j])
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gained = best[0] - GAP_COST * (blocks[j, 0] + blocks[j, 1])
        score[j] = worth[j] + max(0.0, gained)
        previous[j] = best[1] if gained > 0 else -1

    chains, used = [], np.zeros(len(blocks), bool)
    for j in np.argsort(-score, kind="stable").tolist():
        path = []
        while j >= 0 and not used[j]:
            used[j] = True
            path.append(j)
            j = int(previous[j])
        if path:
            chains.append(blocks[path[::-1]])
    return chains


def align(a: np.ndarray, b: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay two word sequences against each other along the blocks of a chain.

    Each block fixes a diagonal.  Between two diagonals the change comes where it
    leaves most words equal.  Returns, per column, the positions in ``a`` and
    ``b`` and whether the words there are equal.
    """
    at_a, at_b = [], []
    i, j = blocks[0, 0] - min(blocks[0, 0], blocks[0, 1]), blocks[0, 1] - min(blocks[0, 0], blocks[0, 1])
    for k in range(len(blocks)):
        until = blocks[k, 2] + 1  # to the last match of this block
        if until > i:
            at_a.append(np.arange(i, until))
            at_b.append(np.arange(j, j + until - i))
            i, j = until, j + until - i
        if k + 1 < len(blocks):
            na, nb = blocks[k + 1, 0] - i, blocks[k + 1, 1] - j
            if na < 0 or nb < 0:
                break
            n = min(na, nb)
            ahead = np.concatenate([[0], np.cumsum(a[i : i + n] == b[j : j + n])])
            back = np.concatenate([np.cumsum((a[i + na - n : i + na] == b[j + nb - n : j + nb])[::-1])[::-1], [0]])
            turn = int((ahead + back).argmax())
            extra = max(na, nb) - n
            side_a = np.concatenate([np.arange(i, i + turn), np.full(extra, i + turn) if nb > na
                                     else np.arange(i + turn, i + turn + extra), np.arange(i + na - n + turn, i + na)])
            side_b = np.concatenate([np.arange(j, j + turn), np.full(extra, j + turn) if na > nb
                                     else np.arange(j + turn, j + turn + extra), np.arange(j + nb - n + turn, j + nb)])
            at_a.append(side_a)
            at_b.append(side_b)
            i, j = i + na, j + nb
    n = min(len(a) - i, len(b) - j)
    at_a, at_b = (np.concatenate([*x, np.arange(y, y + n)]) for x, y in ((at_a, i), (at_b, j)))
    equal = a[np.minimum(at_a, len(a) - 1)] == b[np.minimum(at_b, len(b) - 1)]
    stays = (np.diff(at_a, prepend=-1) == 0) | (np.diff(at_b, prepend=-1) == 0)  # a word without a partner
    return at_a, at_b, equal & ~stays


def alike_stretches(equal: np.ndarray, least: int, similarity: float) -> list[tuple[int, int]]:
    """Disjoint stretches of at least ``least`` columns of which ``similarity`` or more are equal.

    Equal columns count for and others against a stretch, so that the sum is zero
    at the wanted similarity; the best stretch that is long enough is taken, then
    those beside it.
    """
    found, parts = [], [(0, len(equal))]
    gains = np.where(equal, max(1 - similarity, 1e-7), -similarity)
    while parts:
        start, end = parts.pop()
        if end - start < least:
            continue
        sums = np.concatenate([[0], np.cumsum(gains[start:end])])
        over = sums[least:] - np.minimum.accumulate(sums)[: len(sums) - least]
        stop = int(over.argmax()) + least
        if over[stop - least] < -1e-6:
            continue
        begin = int(sums[: stop - least + 1].argmin())
        found.append((start + begin, start + stop))
        parts += [(start, start + begin), (start + stop, end)]
    return sorted(found)


def equal_words(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many words are equal, place by place, in pairs of equally long stretches."""
    equal = np.frombuffer(b"".join(a), "<u2") == np.frombuffer(b"".join(b), "<u2")
    ends = np.cumsum(a.map(len).to_numpy(np.int64) // 2)
    return pd.Series(np.diff(np.concatenate([[0], np.cumsum(equal)])[ends], prepend=0))


def repeated_passages(docs: DataFrame, least: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``least`` words or more that a document shares with an earlier one.

    Returns ``doc_id``, ``start`` and ``stop`` (its words, counted from 0),
    ``source_id``, ``source_start``, ``source_stop`` and ``similarity``, the share
    of equal words in the alignment.  Words are compared in lower case without
    punctuation.  Of many documents with one passage, all but the first are
    listed, each with the first and often with a later one too.  Whole copies are
    passages too.  A word added or lost less than SEED_WORDS words from the end of
    a passage can end it there.  Null, empty and short texts have none; rows
    without ``doc_id`` are ignored.
    """
    read = read_words(docs)

    chains = settle(linked_chains(read, least, similarity))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(TURNS))
    found = [settle(compared_chains(chains.where(turn == i), read.where(turn == i), read, least, similarity))
             for i in range(TURNS)]
    return reduce(DataFrame.unionByName, found)


def compared_chains(chains: DataFrame, own_words: DataFrame, words: DataFrame, least: int, similarity: float) -> DataFrame:
    """The passages in some documents' chains, told by the words around both ends of each chain."""
    def window(first: int, last: int):
        begin = F.greatest(F.element_at("blocks", first) - MARGIN, F.lit(0))
        return begin, F.substring("words", 2 * begin + 1, 2 * (F.element_at("blocks", last) + SEED_WORDS + MARGIN - begin))

    own, other = window(1, -2), window(2, -1)
    sides = (chains.join(own_words, "doc_id").withColumns({"from_a": own[0], "a": own[1]}).drop("words")
             .join(words.withColumnRenamed("doc_id", "source_id"), "source_id")
             .withColumns({"from_b": other[0], "b": other[1]}).drop("words"))

    # On one diagonal, too few equal words rule a passage out.
    i, j = F.element_at("blocks", 1) - F.col("from_a"), F.element_at("blocks", 2) - F.col("from_b")
    i, j = i - F.least(i, j), j - F.least(i, j)
    n = F.least(F.octet_length("a") - 2 * i, F.octet_length("b") - 2 * j)
    equal = F.pandas_udf(equal_words, "int")(F.substring("a", 2 * i + 1, n), F.substring("b", 2 * j + 1, n))
    sides = sides.where((F.size("blocks") > 4) | (n >= 2 * least) & (equal >= similarity * least - 1e-6))

    @text_function("array<struct<start: long, stop: long, source_start: long, source_stop: long, similarity: double>>")
    def compare(from_a, a, from_b, b, blocks):
        a, b = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
        blocks = np.array(blocks).reshape(-1, 4) - [from_a, from_b, from_a, from_b]
        if blocks[-1, 2] >= len(a) or blocks[-1, 3] >= len(b):
            return []  # the match belongs to another text with the same doc_id
        at_a, at_b, equal = align(a, b, blocks)
        return [(int(at_a[i]) + from_a, int(at_a[j - 1]) + 1 + from_a, int(at_b[i]) + from_b,
                 int(at_b[j - 1]) + 1 + from_b, float(equal[i:j].mean()))
                for i, j in alike_stretches(equal, least, similarity)]

    found = sides.select("doc_id", "source_id", F.inline(compare("from_a", "a", "from_b", "b", "blocks")))
    return found.select("doc_id", "start", "stop", "source_id", "source_start", "source_stop", "similarity").distinct()


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut the listed passages out of ``text``; the first document with a passage keeps it.

    Documents of which no word is left are dropped; all others keep their rows
    and columns, with ``n_chars`` counted anew if there is such a column.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("cut_spans"))

    @text_function("string")
    def cut(text, found):
        if text is None:  # it stays whole
            return None
        edges = np.fromiter((edge for m in WORD.finditer(text) for edge in m.span()), np.int64).reshape(-1, 2)
        kept, at = [], 0
        for start, stop in sorted((s["start"], s["stop"]) for s in found):
            if stop > len(edges):
                continue  # found in another text with the same doc_id
            begin, end = edges[start, 0], edges[stop - 1, 1]
            if begin > at:
                kept.append(text[at:begin])
            at = max(at, end)
        rest = "".join([*kept, text[at:]])
        return rest if WORD.search(rest) else None

    cut = cut.asNondeterministic()  # else Spark cuts every text twice, for the filter below and for the result
    joined = docs.join(spans, "doc_id", "left")
    joined = joined.withColumn("cut_spans", F.when(F.col("text").isNotNull(), F.col("cut_spans")))
    whole = F.col("cut_spans").isNull()
    # Texts that stay whole are not sent to Python.
    out = joined.withColumn("text", F.when(whole, F.col("text")).otherwise(cut(F.when(~whole, F.col("text")), "cut_spans")))
    out = out.where("cut_spans is null or text is not null")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("cut_spans").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
