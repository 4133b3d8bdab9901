"""Token alignment against a plain walk over every byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from tokenizers import Tokenizer

from walkscape.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: odd white space, foreign scripts, control characters and the strings of special tokens.
TEXTS = ["The quick brown fox", "", None, " leading  and   trailing ", "naïve café — 東京 \U0001f600 \x00\x01", "▁ marks a space",
         "<|endoftext|> <s> </s> <unk> <0x41>", "a\r\n\tb\n\n\n  c", "The quick brown fox", "x" * 3000, "don't we'll 12345 3.14",
         "  wide　", "the fox " * 500, "é e", " "]


def by_bytes(texts):
    a_vocabulary, b_vocabulary = token_alignment.tokens(FOLDER).kinds
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    found, seen = [], Counter()
    for text in texts:
        a = plain.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_vocabulary.model.encode(text or "")
        owners = [[i for i, token in enumerate(ids) for _ in kind.spelled[token]] for ids, kind in ((a, a_vocabulary), (b, b_vocabulary))]
        spelled = [b"".join(kind.spelled[i] for i in ids) for ids, kind in ((a, a_vocabulary), (b, b_vocabulary))]
        if not text or spelled[0] != spelled[1] or spelled[0] != (" " + text).encode():
            found.append((0, 0, 0, [], ""))
            continue
        places = list(zip(*owners))
        groups, group = [], ([], [])
        for k, (i, j) in enumerate(places):
            for tokens, place in zip(group, (i, j)):
                if place not in tokens:
                    tokens.append(place)
            if k + 1 == len(places) or (places[k + 1][0] != i and places[k + 1][1] != j):
                groups.append("|".join(",".join(str(ids[p]) for p in tokens) for ids, tokens in zip((a, b), group)))
                group = ([], [])
        links = [(a[i], b[j]) for i, j in sorted(set(places))]
        seen.update(set(links))
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    highest = Counter()
    for (a, _), n in seen.items():
        highest[a] = max(highest[a], n)
    return [(n_a, n_b, n_groups, len(links), sum(seen[p] == highest[p[0]] for p in links), sum(seen[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for n_a, n_b, n_groups, links, groups in found]


def test_equals_a_walk_over_bytes(spark):
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (3, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string").repartition(3)
    got = token_alignment.link_statistics(docs, FOLDER).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    want = [(i, *r) for (i, _), r in zip(rows, by_bytes([t for _, t in rows]))]
    assert sum(r[1] == 0 for r in want) == 3
    assert Counter(map(tuple, got)) == Counter(want)


def test_small_blocks_change_nothing():
    a, b = token_alignment.tokens(FOLDER).of(TEXTS)
    links = token_alignment.merge(a, b)
    alone = [token_alignment.merge(*token_alignment.tokens(FOLDER).of([t])) for t in TEXTS]
    assert len(links[0]) == sum(len(x[0]) for x in alone)
    assert links[2].tolist() == [c for x in alone for c in x[2].tolist()]


def test_groups_spell_the_same_bytes(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    kinds = token_alignment.tokens(FOLDER).kinds
    for row in token_alignment.align(docs, FOLDER).collect():
        at = [0, 0]
        assert len(row.groups_a) == len(row.groups_b)
        for ends in zip(row.groups_a, row.groups_b):
            spelled = [b"".join(kind.spelled[i] for i in ids[start:end]) for kind, ids, start, end in zip(kinds, (row.a, row.b), at, ends)]
            assert spelled[0] == spelled[1] != b""
            at = ends
        assert list(at) == [len(row.a), len(row.b)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.link_statistics(docs, FOLDER).count() == 0
    assert token_alignment.align(docs, FOLDER).count() == 0
