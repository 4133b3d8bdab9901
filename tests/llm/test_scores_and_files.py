"""Scores, packing, archives, URL rules, page texts and search on small rows made up for the tests."""

from __future__ import annotations

import fnmatch
import hashlib
import json
import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from walkscape.llm import class_model, packing, queries, retrieval, toxicity, url_rules, warc, wrappers


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(1)
    texts = [" ".join(rng.choices(["Été", "don't", "x1", "a b", "\t", "naïve"], k=rng.randint(0, 90))) for _ in range(60)]
    texts += [None, "", texts[0], "word " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("clash"))
    rows = packing.pack(docs, path, limit=64, bucket_rows=10).collect()
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 64))
        for r in own:
            part = ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(ends.values()) / 64 + 1
    assert packing.pack(docs.limit(0), path).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "", None), (None, "u", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    index = warc.write_archives(table, str(tmp_path))
    rows = sorted(map(tuple, warc.read_archives(index, str(tmp_path)).collect()), key=str)
    want = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
             "revisit" if i == 1 else "response", 2 if i == 1 else None) for i, _, h in pages]
    assert rows == sorted(want, key=str)
    assert warc.read_archives(warc.write_archives(table.limit(0), str(tmp_path)), str(tmp_path)).count() == 0


def test_archives_keep_every_payload_of_an_id(spark, tmp_path):
    pages = [(1, "u", "a" * 2000), (1, "u", "b" * 2000), (2, "u", "a" * 2000), (3, "u", "c" * 2000), (1, "u", "c" * 2000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = warc.read_archives(index, str(tmp_path)).collect()
    named = {hashlib.sha1(h.encode()).hexdigest(): h[0] for _, _, h in pages}
    assert sorted((r.page_id, named[r.payload_digest], r.record_type, r.refers_to or 0) for r in rows) == [
        (1, "a", "revisit", 2), (1, "b", "response", 0), (1, "c", "revisit", 3), (2, "a", "response", 0), (3, "c", "response", 0)]


def test_automaton_agrees_with_one_glob_at_a_time():
    rng = random.Random(0)
    globs = ["".join(rng.choices("ab*?", k=rng.randint(0, 9))) for _ in range(80)]
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in range(300)]
    found = url_rules.GlobAutomaton(map(url_rules.glob_parts, globs)).matches([t.encode() for t in texts])
    assert found.tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]


def test_longest_site_rule_decides(spark):
    urls = {"http://A.Example.NET/en/1?x": "allow example.net/en/", "http://example.net/fr": "block net/", "ftp://b.org/fr/": "allow org/fr/",
            "http://x.example.com/de/": "block example.com/de/", "http://example.net": "allow None", "http://o.com/a.net/": "allow None",
            "http://cheap-pills.com/": "block None", "no url": "allow None", None: "allow None", "http://notexample.com/de/": "allow None"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = url_rules.judge_urls(pages, queries.SITE_RULES).collect()
    assert {r.url: f"{r.verdict} {r.rule}" for r in rows} == urls


def test_page_text_leaves_furniture_out(spark):
    def page(n: int) -> str:
        return (f"<html><head><title>t</title><style>p{{}}</style></head><body class='has-sidebar'><nav><a>menu</a></nav>"
                f"<div class='cookie-notice'>we use cookies</div><main><article><h1>Title {n}</h1><p>One &amp; two<br>{n}<p>three "
                f"<b>bo</b>ld<script>var a='<p>x</p>'</script></article><section id='comments'><p>first!</p></section></main>"
                f"<aside>more</aside><footer>&copy;</footer>")

    pages = [(n, "http://h/", page(n)) for n in range(8)] + [(8, None, None), (9, "http://h/", ""), (10, "x", "plain < text")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(30)
    rows = {r.page_id: r.text for r in wrappers.extract_text(table).collect()}
    want = {n: f"Title {n}\n\nOne & two {n}\n\nthree bold" for n in range(8)}
    assert rows == {**want, 8: "", 9: "", 10: "plain < text"}


@pytest.mark.parametrize("n_pages", [4, 8])
def test_page_text_keeps_the_whole_article(spark, n_pages):
    page = lambda n: (f"<html><body><nav>menu</nav><article><h1>Cake {n}</h1><p>lead {n}</p><div class='entry-content'>"
                      f"<h2>Ingredients</h2><p>{f'flour{n} ' * 60}</p><h2>Method</h2><p>{f'stir{n} ' * 60}</p></div>"
                      f"<div class='share'>share this</div></article><footer>end</footer></body></html>")
    pages = spark.createDataFrame([(n, "http://h/", page(n)) for n in range(n_pages)], "page_id long, url string, html string")
    for r in wrappers.extract_text(pages).collect():
        n = r.page_id
        assert r.text.split("\n\n") == [f"Cake {n}", f"lead {n}", "Ingredients", " ".join([f"flour{n}"] * 60), "Method",
                                        " ".join([f"stir{n}"] * 60)]


ARTICLE = "".join(f"<p>sentence {k} of the story</p>" for k in range(40))


@pytest.mark.parametrize(("html", "kept"), [
    ('<h1 class="entry-header">Cake</h1>', "Cake"), ('<h2 class="section-header">Flour</h2>', "Flour"),
    ('<p class="social-history">The guilds</p>', "The guilds"), ('<div id="banner-image">A flag</div>', "A flag"),
    ('<p>Read the <span class="notice">small print</span> first</p>', "Read the small print first"),
    ("<header><h3>Bread</h3><p>Old and new</p></header>", "Bread\n\nOld and new"),
    ("<div>" * 70 + "Deep" + "</div>" * 70, "Deep"), ("<div>" * 5000 + "Deeper" + "</div>" * 5000, "Deeper"),
    ("<div>" * 70 + "<nav>Menu</nav>" + "</div>" * 70, ""), ('<div class="ad-slot">Buy</div>', ""),
    ('<div class="share-buttons">Share</div>', ""), ('<section class="comments"><p>Nice!</p></section>', ""),
])
def test_what_belongs_to_an_article(html, kept):
    """Pages made up for the test; the part in question stands before forty other sentences."""
    page = f"<body><div class='site-header'>Site</div><article>{html}{ARTICLE}</article><footer>end</footer></body>"
    wrapper = json.dumps(wrappers.summarise(wrappers.parse(page)))
    found = wrappers.main_text(page, wrapper)
    rest = "\n\n".join(f"sentence {k} of the story" for k in range(40))
    assert found == (f"{kept}\n\n{rest}" if kept else rest)


def test_language_model_scores(spark):
    rng = random.Random(2)
    tongues = [[f"{t}{k}" for k in range(40)] for t in "xyz"]
    texts = [" ".join(rng.choices(tongues[k % 3], k=50)) for k in range(240)] + [None, "", "unseen words", "X0   x0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("units", F.lit(0))
    sizes = class_model.Sizes(listed=115, frequent=110, endings=4, classes=4)
    rows = class_model.score_texts(docs, F.col("doc_id") % 7 == 2, sizes).collect()
    counts = Counter(w for k, t in enumerate(texts) if k % 7 != 2 for w in [*class_model.words(t), b""])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        tokens = [*class_model.words(texts[r.doc_id]), b""]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert r.base_score == pytest.approx(base) and (r.n_tokens, r.train_tokens) == (len(tokens), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    plain, bad = [f"word{k}" for k in range(200)], ["grumf", "blarg", "snotz"]  # insults of an invented language
    texts = [" ".join(rng.choices(plain, k=40) + (rng.choices(bad, k=2) if k % 5 == 0 else [])) for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(None, 1), (5000, None)],
                                   "doc_id long, toxic int")
    rows = dict(docs.select("doc_id", toxicity.score(docs, toxicity.fit(docs, labels))).collect())
    assert all((rows[k] >= 0.3) == (k % 5 == 0) for k in range(300, 400)) and rows[900] == rows[901] < 0.3
    rows = dict(docs.select("doc_id", toxicity.score(docs, toxicity.fit(docs, labels.limit(0)))).collect())
    assert max(rows.values()) < 0.3


def test_search_equals_full_scoring(spark, monkeypatch):
    rng = random.Random(4)
    terms = [f"t{int(rng.paretovariate(0.7))}" for _ in range(20_000)]
    texts = {k: " ".join(rng.choices(terms, k=rng.randint(1, 60))) for k in range(400)} | {400: None, 401: ""}
    texts[7] = texts[3]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    asked = docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    words = {k: Counter((t or "").split()) for k, t in texts.items()}
    df, mean = Counter(w for c in words.values() for w in c), sum(c.total() for c in words.values()) / len(words)

    def bm25(q: int, d: int) -> float:
        return sum(n * math.log1p((len(words) - df[w] + 0.5) / (df[w] + 0.5)) * words[d][w] * 2.2
                   / (words[d][w] + 1.2 * (0.25 + 0.75 * words[d].total() / mean)) for w, n in words[q].items() if w in words[d])

    got = retrieval.search(docs, asked, k=5, block=8).collect()
    for q in range(0, 400, 20):
        best = sorted(((-round(bm25(q, d), 6), d) for d in texts if bm25(q, d) > 0))[:5]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [(-round(r.score, 6), r.doc_id) for r in own] == best
    assert not [r for r in got if r.query_id == 400]


def test_search_without_rows_and_with_repeated_ones(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (2, "red " * 3000), (3, None)], "doc_id long, text string")
    asked = docs.where("doc_id = 1").selectExpr("doc_id AS query_id", "text").limit(1)
    got = retrieval.search(docs.withColumns({"term": F.lit(1), "score": F.lit("x")}), asked, k=2).collect()
    assert [(r["rank"], r.doc_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 1)]
    assert retrieval.search(docs.limit(0), asked).count() == 0
    assert retrieval.search(docs, asked.limit(0)).count() == 0
