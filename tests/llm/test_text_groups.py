"""Copies, passages and leaks against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from walkscape.llm import leaks, passages, simhash
from walkscape.llm.common import components

DOCS = "doc_id long, text string, seed string, words string"  # two columns that clash with inner names


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts: dict):
    return spark.createDataFrame([(k, v, "x", "y") for k, v in texts.items()], DOCS)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40, 60)] + [(1, k) for k in range(2, 30)] + [(100, 100), (5, 1)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 30)}, **{k: 40 for k in range(40, 61)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_equal_all_pairs(spark):
    base = prose(1, 300)
    texts = {k: " ".join(prose(k + 10, 60)) for k in range(20)}
    for k in range(20, 50):
        copy = list(base)
        copy[k] = "changed"
        texts[k] = " ".join(copy)
    texts |= {60: None, 61: "", 62: " \n", 63: "One", 64: "one", 65: "long " * 70_000, 66: texts[3]}
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {k: simhash.fingerprint(t, 4) for k, t in texts.items()}
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: r.component_id for k, r in got.items()} == root
    assert all(r.simhash % 2**64 == prints[k] for k, r in got.items())
    assert simhash.near_duplicates(table(spark, {})).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    shared, own = prose(2, 140), {k: prose(k + 100, 120) for k in range(6)}
    edited = list(shared)
    edited[20], edited[50] = "other", "words"
    del edited[70]  # with seeds on both sides
    texts = {k: " ".join(own[k]) for k in own}
    texts[1] = " ".join(own[1][:60] + shared + own[1][60:])
    texts[4] = " ".join(own[4][:30] + edited + own[4][30:])
    texts |= {7: texts[2], 8: None, 9: "", 10: "short text"}
    docs = table(spark, texts)
    found = passages.repeated_passages(docs)
    rows = {(r.doc_id, r.source_id): r for r in found.collect()}
    assert set(rows) == {(4, 1), (7, 2)}
    near = rows[4, 1]
    assert abs(near.start - 30) <= 2 and abs(near.stop - 169) <= 2 and near.similarity > 0.9
    kept = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert set(kept) == set(texts) - {7} and kept[1] == texts[1] and kept[8] is None
    assert set(kept[4].split()) >= set(own[4][2:28] + own[4][33:])
    assert len(kept[4].split()) <= 124


def test_passages_with_letters_that_lower_to_two_and_with_repeated_ids(spark):
    shared = prose(5, 100)
    first = ["İzmir"] * 9 + shared + prose(6, 30)
    second = ["İĞİ"] * 40 + shared
    rows = [(1, " ".join(first)), (2, " ".join(second)), (3, " ".join(prose(7, 80) + shared)), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in passages.without_passages(docs, passages.repeated_passages(docs)).collect()]
    assert (1, rows[0][1]) in kept and (3, "another text") in kept and len(kept) == 4
    assert next(text for doc_id, text in kept if doc_id == 2).split() == ["İĞİ"] * 40


def test_leaks_tolerate_replaced_words(spark):
    item, other = prose(3, 40), prose(4, 25)
    edited = list(item)
    edited[10], edited[25] = "aa", "bb"
    texts = {1: " ".join(prose(5, 50) + edited + prose(6, 50)), 2: " ".join(prose(7, 200)), 3: " ".join(other).upper(),
             4: None, 5: "", 6: " ".join(item[:8]), None: " ".join(item)}
    items = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, ""), (None, "x")],
                                  "item_id long, text string")
    rows = {(r.doc_id, r.item_id): (r.start, r.n_equal) for r in leaks.find_leaks(table(spark, texts), items).collect()}
    assert rows == {(1, 10): (50, 38), (3, 11): (0, 25)}


def test_short_items_leak_too(spark):
    rng, items, texts = random.Random(8), {}, {}
    for n in range(1, 20):
        for k in range(6):
            key = 100 * n + k
            items[key] = prose(key, n) if n > 3 else [f"only{key}x{i}" for i in range(n)]
            leaked = list(items[key])
            for at in rng.sample(range(n), n // 5):
                leaked[at] = "other"
            texts[key] = " ".join(prose(9000 + key, 30) + leaked + prose(19000 + key, 30))
    rows = leaks.find_leaks(table(spark, texts), spark.createDataFrame(
        [(k, " ".join(v)) for k, v in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in rows} == {(k, k, 30) for k in items}


def test_leaks_in_repetitive_texts_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "so " * 25)], "item_id long, text string")
    rows = leaks.find_leaks(table(spark, {1: "so " * 5000, 2: "so it " * 3000}), items)
    # Before the text begins, 9 words may be missing: the last 20 then have 16 equal ones.
    assert {tuple(r) for r in rows.groupBy("doc_id").agg({"start": "min", "n_equal": "max"}).collect()} == {(1, -9, 25)}
    assert leaks.find_leaks(table(spark, {1: "so"}).limit(0), items).count() == 0
    assert leaks.find_leaks(table(spark, {1: "so"}), items.limit(0)).count() == 0


def test_leak_search_runs_no_python(spark):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    plan = leaks.find_leaks(table(spark, {1: "a"}), items)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("similarity", [0.8, 1.0])
def test_stretches_keep_their_promise(similarity):
    import numpy as np

    equal = np.random.default_rng(0).random(500) < 0.5
    equal[100:180] = True
    equal[140] = similarity == 1.0
    found = passages.alike_stretches(equal, 50, similarity)
    assert any(a <= 105 and b >= 175 for a, b in found)
    assert all(equal[a:b].mean() >= similarity - 1e-9 and b - a >= 50 for a, b in found)


def replaced(rng: random.Random, words: list[str], share: float) -> list[str]:
    """A copy in which so many words, evenly random ones, are others."""
    out = list(words)
    for k in rng.sample(range(len(words)), round(share * len(words))):
        out[k] = f"new{rng.randrange(10**9)}"
    return out


def covered(rows, doc_id: int, start: int, stop: int) -> float:
    inside = {w for r in rows if r.doc_id == doc_id for w in range(max(r.start, start), min(r.stop, stop))}
    return len(inside) / (stop - start)


def test_short_and_much_edited_passages_are_found(spark):
    rng, texts, planted = random.Random(11), {}, []
    for k in range(240):
        n, share = (50, 60, 80)[k % 3], (0.1, 0.15, 0.2)[k // 3 % 3]
        passage = prose(5000 + k, n)
        texts[k] = " ".join(prose(1000 + k, 70) + passage + prose(2000 + k, 70))
        texts[1000 + k] = " ".join(prose(3000 + k, 70) + replaced(rng, passage, share) + prose(4000 + k, 70))
        planted.append((1000 + k, 70, 70 + n))
    rows = passages.repeated_passages(table(spark, texts)).collect()
    assert sum(covered(rows, *p) >= 0.5 for p in planted) >= 0.98 * len(planted)


def test_passages_whose_parts_came_first_elsewhere(spark):
    whole = prose(21, 60)
    rest = lambda k: prose(300 + k, 80)
    texts = {1: rest(1) + whole[:30], 2: whole[30:] + rest(2), 3: rest(3) + whole + rest(4), 4: rest(5) + whole[:30],
             5: whole[30:] + rest(6), 6: rest(7) + whole + rest(8)}
    rows = passages.repeated_passages(table(spark, {k: " ".join(v) for k, v in texts.items()})).collect()
    assert {(r.doc_id, r.source_id) for r in rows} == {(6, 3)} and covered(rows, 6, 80, 140) == 1
