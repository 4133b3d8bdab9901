"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, all tokens since the last such place form a group; within it,
tokens whose bytes overlap are linked.  Such groups carry labels, loss masks or
a teacher's probabilities from one vocabulary to the other.

Texts are aligned many at a time.  One vector holds, for every text of a block,
how far its two token lists have been read.  Each step links the two current
tokens of every text and moves on the one that ends first, or both.  Texts that
are done leave the vector.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkscape.llm.common import settle

#: Characters of text that are aligned at a time; a longer text is a block by itself.
BLOCK_CHARACTERS = 3_000_000
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Unicode white space, as the pattern above takes it.
SPACES = " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it.  No token of either vocabulary reaches from a word into what follows.
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Distinct chunks that a worker process remembers with their tokens between blocks.
MEMORY = 400_000


class ByteTokens:
    """Byte-level tokens of a rank file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.spelled[rank] = token

    def encode(self, text: str) -> list[int]:
        """Tokens of a space and ``text``."""
        return self.encoding.encode_ordinary(" " + text)


class PieceTokens:
    """Pieces of a SentencePiece model, which itself puts a space before what it reads."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(self.model.get_piece_size())
        self.spelled = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                        else self.model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def encode(self, text: str) -> list[int]:
        """Tokens of a space and ``text``."""
        return self.model.encode(text)


@dataclass
class Side:
    """The tokens of a block of texts under one vocabulary, text after text."""

    ids: np.ndarray
    #: Where each text's tokens begin, and where the last text's end.
    starts: np.ndarray
    #: Bytes from the block's start to each token's end.
    ends: np.ndarray


class Numbers(dict):
    """Numbers for chunks, in the order in which they are first met."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


class Tokens:
    """Tokenizes texts under both vocabularies, each distinct chunk once."""

    def __init__(self, folder: str):
        self.kinds = ByteTokens(os.path.join(folder, BYTE_BPE)), PieceTokens(os.path.join(folder, PIECE_BPE))
        self.sizes = [np.fromiter(map(len, kind.spelled), np.int64) for kind in self.kinds]
        self.forget()

    def forget(self) -> None:
        self.numbers, self.spelled = Numbers(), np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int32)] * 2
        self.starts, self.counts = [[np.zeros(0, np.int64)] * 2 for _ in range(2)]

    def _learn(self, first: int) -> None:
        """Tokenize all chunks from the given number on."""
        chunks = list(islice(self.numbers, first, None))
        # White space at the end of a text must not meet the next chunk.
        alone = [i for i, chunk in enumerate(chunks) if chunk.isspace()]
        rest = [i for i, chunk in enumerate(chunks) if not chunk.isspace()]
        groups = [[i] for i in alone] + [rest[i : i + 4096] for i in range(0, len(rest), 4096)]
        spelled, found = np.zeros(len(chunks), bool), ([], [])
        starts, counts = (np.zeros((2, len(chunks)), np.int64) for _ in range(2))
        ends = [len(ids) for ids in self.ids]
        while groups:
            group = groups.pop()
            parts = [b" a", *(chunks[i].encode("utf-8") for i in group)]
            whole, bounds = b"".join(parts), np.cumsum(list(map(len, parts)))
            both = [kind.encode(whole[1:].decode("utf-8")) for kind in self.kinds]
            cuts = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, both, strict=True)]
            if not all(b"".join(map(kind.spelled.__getitem__, ids)) == whole and np.isin(bounds, cut).all()
                       for kind, ids, cut in zip(self.kinds, both, cuts, strict=True)):
                if len(group) > 1:  # look for the chunks that can't be spelled
                    groups += [group[: len(group) // 2], group[len(group) // 2 :]]
                continue
            spelled[group] = True
            for side, (ids, cut) in enumerate(zip(both, cuts, strict=True)):
                at = np.searchsorted(cut, bounds) + 1
                starts[side, group], counts[side, group] = ends[side] + at[:-1], np.diff(at)
                found[side].append(np.array(ids, np.int32))
                ends[side] += len(ids)
        self.spelled = np.concatenate([self.spelled, spelled])
        for side in range(2):
            self.ids[side] = np.concatenate([self.ids[side], *found[side]])
            self.starts[side] = np.concatenate([self.starts[side], starts[side]])
            self.counts[side] = np.concatenate([self.counts[side], counts[side]])

    def of(self, texts: list[str | None]) -> tuple[Side, Side]:
        """Tokens of a space and each text; none for texts that are empty or that a vocabulary can't spell."""
        if len(self.numbers) > MEMORY:
            self.forget()
        known = len(self.numbers)
        chunked = [np.array([*map(self.numbers.__getitem__, CHUNK.findall(" " + text))] if text else [], np.int32) for text in texts]
        self._learn(known)
        chunked = [chunks if self.spelled[chunks].all() else chunks[:0] for chunks in chunked]
        text_ends, chunks = np.cumsum([0, *map(len, chunked)]), np.concatenate([np.zeros(0, np.int32), *chunked])
        sides = []
        for ids, starts, counts, sizes in zip(self.ids, self.starts, self.counts, self.sizes, strict=True):
            many = counts[chunks]
            ends = np.concatenate([[0], np.cumsum(many)])
            found = ids[np.arange(ends[-1]) + np.repeat(starts[chunks] - ends[:-1], many)]
            sides.append(Side(found, ends[text_ends], np.cumsum(sizes[found])))
        return sides[0], sides[1]


@lru_cache(2)
def tokens(folder: str) -> Tokens:
    """The two vocabularies in ``folder``, loaded once in each worker process."""
    return Tokens(folder)


def merge(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of all texts, in text order, and which of them end a group.

    Returns the places of the linked tokens in ``a.ids`` and ``b.ids``.
    """
    at_a, at_b, stop = a.starts[:-1], b.starts[:-1], a.starts[1:]
    row = at_a + at_b  # a text has fewer links than tokens
    link_a = np.full(len(a.ids) + len(b.ids), -1, np.int64)
    link_b, cut = np.zeros_like(link_a), np.zeros(len(link_a), bool)
    going = at_a < stop
    while going.any():
        if not going.all():
            at_a, at_b, stop, row = at_a[going], at_b[going], stop[going], row[going]
        link_a[row], link_b[row] = at_a, at_b
        end_a, end_b = a.ends[at_a], b.ends[at_b]
        next_a, next_b = end_a <= end_b, end_b <= end_a
        cut[row] = next_a & next_b
        at_a, at_b, row = at_a + next_a, at_b + next_b, row + 1
        going = at_a < stop
    used = link_a >= 0
    return link_a[used], link_b[used], cut[used]


@lru_cache(1)
def _digits(count: int) -> np.ndarray:
    """Each number below ``count`` in decimal digits, as the first bytes of a machine word."""
    return np.array([str(i).encode() for i in range(count)], "S8").view(np.uint64)


def group_texts(a: Side, b: Side, last_a: np.ndarray, last_b: np.ndarray) -> list[bytes]:
    """Each text's groups written out, like ``a1,a2|b1;a3|b2,b3``; empty without tokens.

    ``last_a`` and ``last_b`` are the places of each group's last tokens.
    """
    digits = _digits(1 + max(a.ids.max(initial=0), b.ids.max(initial=0), 99_999))
    signs = {sign: np.frombuffer(b"\0" * 7 + sign, np.uint64)[0] for sign in (b",", b"|", b";")}
    out = np.empty(len(a.ids) + len(b.ids), np.uint64)
    # A token stands after all tokens of the other side that belong to groups before it, or to its own for side b.
    before_a = np.repeat(np.concatenate([[0], last_b[:-1] + 1]), np.diff(last_a, prepend=-1)) if len(last_a) else last_a
    before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    for ids, before, last, sign in ((a.ids, before_a, last_a, b"|"), (b.ids, before_b, last_b, b";")):
        words = digits[ids] | signs[b","]
        words[last] = digits[ids[last]] | signs[sign]
        out[np.arange(len(ids)) + before] = words
    starts = a.starts + b.starts
    return [out[i:j].tobytes().translate(None, b"\0")[:-1] for i, j in zip(starts[:-1], starts[1:], strict=True)]


def _texts(docs: DataFrame) -> DataFrame:
    """Ids as text, since pandas turns integers beside nulls into floats."""
    return docs.select(F.col("doc_id").cast("string"), "text")


def _parts(batches):
    """Cut batches of rows into blocks of bounded text."""
    for batch in batches:
        sizes = batch["text"].str.len().fillna(0).cumsum()
        for _, part in batch.groupby(sizes // BLOCK_CHARACTERS):
            yield part


def align(docs: DataFrame, folder: str) -> DataFrame:
    """Both token lists of every text and where their groups end.

    ``docs`` has ``doc_id`` and ``text``; ``folder`` holds the two vocabularies.
    Returns ``doc_id``, the token ids ``a`` and ``b``, and for each group the
    number of tokens up to its end, ``groups_a`` and ``groups_b``.  A null or
    empty text, or one that a vocabulary can't spell, has empty lists.
    """

    def run(batches):
        for part in _parts(batches):
            a, b = tokens(folder).of(part["text"].tolist())
            link_a, link_b, cut = merge(a, b)
            ends = [link_a[cut] + 1, link_b[cut] + 1]
            rows = []
            for k in range(len(part)):
                row = [side.ids[side.starts[k] : side.starts[k + 1]] for side in (a, b)]
                i, j = np.searchsorted(ends[0], [a.starts[k], a.starts[k + 1]], side="right")
                rows.append([*row, ends[0][i:j] - a.starts[k], ends[1][i:j] - b.starts[k]])
            yield pd.DataFrame(rows, columns=["a", "b", "groups_a", "groups_b"]).assign(doc_id=part["doc_id"].array)

    return _texts(docs).mapInPandas(
        run, "doc_id string, a array<int>, b array<int>, groups_a array<int>, groups_b array<int>",
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


_TEXT = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def link_statistics(docs: DataFrame, folder: str) -> DataFrame:
    """How each text's tokens align, and how usual its links are in the whole corpus.

    The count of a pair of ids is the number of texts in which they are linked.
    Returns per row of ``docs``: ``doc_id``; the numbers of tokens ``n_a`` and
    ``n_b``, groups and links; ``groups_sha256``, the digest of the groups as
    ``group_texts`` writes them; ``n_best``, the links whose count is the highest
    that their first id has with any other; and ``count_sum``, the counts of
    all links together.  Null or empty texts, and those that a vocabulary can't
    spell, have zeros and an empty digest.  Repeated rows count each.

    Pairs are counted within blocks of texts first.  Each block then asks once for
    the counts of its own distinct pairs, so no task needs all pairs.
    """
    width = 1 << 32  # a pair is one number: first id times this, plus second id

    def count(batches):
        for part in _parts(batches):
            a, b = tokens(folder).of(part["text"].tolist())
            link_a, link_b, cut = merge(a, b)
            text = np.searchsorted(a.starts, link_a, side="right") - 1
            ids_b = int(b.ids.max(initial=0)) + 1
            every = (int(a.ids.max(initial=0)) + 1) * ids_b
            linked, times = np.unique(text * every + a.ids[link_a].astype(np.int64) * ids_b + b.ids[link_b], return_counts=True)
            text_of, linked = np.divmod(linked, every)
            pairs = np.unique(linked)
            place = np.searchsorted(pairs, linked)
            pairs = pairs // ids_b * width + pairs % ids_b
            last_a, last_b = link_a[cut], link_b[cut]
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in group_texts(a, b, last_a, last_b)]

            def per_text(found):
                return np.bincount(found, minlength=len(part))

            texts = pd.DataFrame({
                "doc_id": part["doc_id"].array, "n_a": np.diff(a.starts), "n_b": np.diff(b.starts),
                "n_groups": per_text(text[cut]), "n_links": per_text(text), "groups_sha256": digests})
            yield pd.DataFrame([{
                "block": uuid.uuid4().int >> 65, "pairs": pairs, "n_texts": np.bincount(place, minlength=len(pairs)),
                "texts": texts.to_dict("records"),
                "distinct": per_text(text_of).astype(np.int32).tobytes(), "places": place.astype(np.int32).tobytes(),
                "times": times.astype(np.int32).tobytes()}])

    blocks = settle(_texts(docs).mapInPandas(
        count, "block long, pairs array<long>, n_texts array<int>, distinct binary, places binary, times binary, "
               f"texts array<struct<{_TEXT.replace(' ', ':').replace(',:', ',')}>>"))
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "n_texts")).alias("place", "p"))
    asked = asked.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.n_texts").alias("n"))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("n"))
    # One id meets at most all ids of the other vocabulary, so these windows are small.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "n", (F.col("n") == highest).alias("best"))
    told = asked.select("block", "place", "pair").join(counts, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("told"))
    told = told.select("block", F.col("told.n").alias("n"), F.col("told.best").alias("best"))

    def total(block: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        texts = pd.DataFrame(list(row["texts"]))
        place, times = np.frombuffer(row["places"], np.int32), np.frombuffer(row["times"], np.int32)
        text = np.repeat(np.arange(len(texts)), np.frombuffer(row["distinct"], np.int32))
        n, best = (np.asarray(row[c] if row[c] is not None else [], np.int64) for c in ("n", "best"))
        for name, value in (("n_best", best[place] * times), ("count_sum", n[place] * times)):
            sums = np.zeros(len(texts), np.int64)
            np.add.at(sums, text, value)
            texts[name] = sums
        return texts

    return blocks.select("block", "texts", "distinct", "places", "times").join(told, "block", "left").groupBy("block").applyInPandas(
        total, f"{_TEXT}, n_best long, count_sum long").withColumn("doc_id", F.col("doc_id").cast("long"))
