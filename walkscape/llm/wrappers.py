"""Main-text extraction with wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over a page's elements: each
slot is an element that every page has, an optional one, or a repeated one, with
text that is either the same on all pages or varies.  It starts as the first page;
every further page is aligned with it, and each mismatch makes a slot optional or
folds neighbours into a repeated group.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.llm.common import ascii_lower, settle

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|noscript|template|xmp)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMING = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
ASIDE_TAGS = frozenset(
    "nav header footer aside form head menu dialog button select object canvas svg audio video datalist".split())
#: Names that mark page furniture; a wrapper around the article may carry them too.
FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal newsletter subscribe signup login sidebar widget menu nav navbar navigation "
    "breadcrumb breadcrumbs header masthead topbar footer toolbar pagination pager search complementary contentinfo "
    "share sharing social".split())
#: Within an article, a name marks page furniture only if all of its other words are among these: "ad-slot" does,
#: "social-history" doesn't.
SHELLS = frozenset(
    "area bar block bottom box button buttons container icons inline inner item label left link links list mid middle "
    "right section slot top unit wrap wrapper zone".split())
OF_ARTICLES = frozenset("header masthead".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose inline markup belongs to their sentences.
SENTENCES = HEADINGS | frozenset("p li td th dd dt blockquote figcaption caption pre".split())
#: Names of readers' comments and links to other articles, which are often articles themselves.
RESPONSES = frozenset("comment comments commentlist disqus respond reply replies related recommended".split())
CONTENT = frozenset("articlebody articlecontent articletext postcontent postbody entrycontent maincontent storybody "
                    "content main article".split())
#: An element that opens closes these, if no element of the second set lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
          "th": ({"td", "th"}, {"table", "tr"})}
#: Wrappers describe so many levels of a page, and keep the order of so many slots in one place.
DEEPEST, WIDEST = 60, 40


@dataclass
class Element:
    tag: str
    kind: str = ""  # "!" page furniture, "+" named as content
    firm: bool = True  # whether an article inside leaves the kind as it is
    inside: bool = False  # whether it is an article or lies in one
    parts: list = field(default_factory=list)  # texts and elements in page order

    @property
    def label(self) -> str:
        return self.tag + self.kind


def _kind(tag: str, attributes: str, parent: Element) -> tuple[str, bool]:
    if tag in ASIDE_TAGS and not (tag == "header" and parent.inside):
        return "!", tag != "form"
    if tag in ("html", "body") or not attributes:
        return "", True
    names = {}
    for name, *values in NAMING.findall(attributes):
        names[name.lower()] = "".join(values)
    found = [[p.lower() for p in PART.findall(v)] for value in names.values() for v in value.split()]
    flat = {p for parts in found for p in parts}
    if flat & RESPONSES:
        return "!", True
    if any("".join(parts) in CONTENT for parts in found):
        return "+", True
    if not parent.inside:
        return ("!", False) if flat & FURNITURE else ("", True)
    if tag in HEADINGS or tag in INLINE and parent.tag in SENTENCES:
        return "", True
    marks = FURNITURE - OF_ARTICLES
    return ("!", False) if any(marks & set(p) and set(p) <= marks | SHELLS for p in found) else ("", True)


def parse(html: str) -> Element:
    """The block elements of a page as a tree; inline markup leaves only its text."""
    root = Element("page")
    stack, at = [root], 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].parts.append(html[at : token.start()])
        at = token.end()
        closing, name, attributes = token.group(2, 3, 4)
        if name is None:
            continue
        tag = name.lower()
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        kind, firm = _kind(tag, attributes, stack[-1])
        if tag in INLINE and kind != "!" or tag in VOID:
            if tag in VOID:
                stack[-1].parts.append(" ")
            continue
        ends, scope = CLOSES.get(tag, (frozenset(), frozenset()))
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in ends or stack[k].tag == "p" and tag not in INLINE:
                del stack[k:]
                if not ends:
                    break
            elif stack[k].tag in scope or not ends:
                break
        if tag in ("article", "main") and kind != "!":
            for outer in stack:
                if not outer.firm:
                    outer.kind = ""
        element = Element(tag, kind, firm, stack[-1].inside or tag in ("article", "main") and kind != "!")
        stack[-1].parts.append(element)
        stack.append(element)
    if at < len(html):
        stack[-1].parts.append(html[at:])
    return root


def text_of(element: Element, skip=lambda e: False) -> list[str]:
    """Texts of the blocks below an element, in page order, without page furniture."""
    blocks, line = [], []

    def flush() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    open_parts = [iter(element.parts)]  # not recursive, since pages may nest thousands of elements
    while open_parts:
        part = next(open_parts[-1], None)
        if part is None:
            flush()
            open_parts.pop()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag not in INLINE:
            flush()
            if part.kind != "!" and not skip(part):
                open_parts.append(iter(part.parts))
    return blocks


# A slot is a list: label, pages that have it, characters, checksum of its text if it never varied, inner slots.
LABEL, PAGES, CHARS, FIXED, INNER = range(5)


def summarise(element: Element, level: int = 1) -> list:
    """A page's wrapper, made of this page alone; what lies below ``DEEPEST`` levels counts as text of the last one."""
    if level == DEEPEST:
        text = "\n".join(text_of(element))
        return [element.label, 1, len(text), crc32(text.encode("utf-8", "replace")), []]
    inner, texts, chars = [], 0, 0
    for part in element.parts:
        if isinstance(part, str):
            if stripped := part.strip():
                texts, chars = crc32(stripped.encode("utf-8", "replace"), texts), chars + len(stripped)
        else:
            slot = [part.label, 1, 0, None, []] if part.kind == "!" else summarise(part, level + 1)
            inner.append(slot)
            texts, chars = crc32(str(slot[FIXED]).encode(), texts), chars + slot[CHARS]
    return [element.label, 1, chars, texts, fold(inner)]


def fold(slots: list) -> list:
    """Turn repetitions of one to three neighbouring slots into one repeated group."""
    out: list = []
    for slot in slots:
        out.append(slot)
        while True:
            for n in (1, 2, 3):
                if len(out) >= 2 * n and all(out[-n + k][LABEL] == out[-2 * n + k][LABEL] for k in range(n)):
                    group = [_merged(a, b, repeated=True) for a, b in zip(out[-2 * n : -n], out[-n:], strict=True)]
                    out[-2 * n :] = group
                    break
            else:
                break
    if len(out) > WIDEST:  # without any order that lasts, a slot per label is all there is to say
        by_label: dict = {}
        for slot in out:
            old = by_label.get(slot[LABEL])
            by_label[slot[LABEL]] = _merged(old, slot, repeated=True) if old else slot
        out = list(by_label.values())
    return out


def _merged(a: list, b: list, repeated: bool = False) -> list:
    pages = max(a[PAGES], b[PAGES]) if repeated else a[PAGES] + b[PAGES]
    fixed = a[FIXED] if a[FIXED] == b[FIXED] and not repeated else None
    return [a[LABEL], pages, a[CHARS] + b[CHARS], fixed, align(a[INNER], b[INNER])]


def align(a: list, b: list) -> list:
    """Merge two sequences of slots along their longest common subsequence of labels."""
    if [s[LABEL] for s in a] == [s[LABEL] for s in b]:
        return [_merged(x, y) for x, y in zip(a, b, strict=True)]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = (best[i + 1][j + 1] + 1 if a[i][LABEL] == b[j][LABEL]
                          else max(best[i + 1][j], best[i][j + 1]))
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i][LABEL] == b[j][LABEL]:
            out.append(_merged(a[i], b[j]))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            out.append(a[i])
            i += 1
        else:
            out.append(b[j])
            j += 1
    return fold(out + a[i:] + b[j:])


@lru_cache(256)
def decide(wrapper: str) -> tuple[list, int, frozenset[int]]:
    """The slots of a host, the slot of its articles, and slots whose text is the template's.

    The articles' slot is the outermost article element, or else the outermost one
    named as content, that holds most of the named text, or else the whole page.
    Only without such a slot does text that never varies count as the template's:
    articles have subheadings in common.
    """
    root = json.loads(wrapper)
    named, path = [], [root]
    while path:
        slot = path.pop()
        path += slot[INNER]
        if slot[LABEL] in ("article", "main", "article+", "main+") or slot[LABEL].endswith("+"):
            named.append(slot)
    most = max((s[CHARS] for s in named), default=0)
    region = root
    if most >= 0.3 * root[CHARS]:
        region = max((s for s in named if s[CHARS] >= 0.8 * most),
                     key=lambda s: (s[LABEL] in ("article", "article+"), s[CHARS]))
    fixed, path = set(), list(root[INNER]) if region is root and root[FIXED] is None else []
    while path:
        slot = path.pop()
        if slot[FIXED] is not None and slot[PAGES] >= 5 and slot[CHARS] < 0.2 * root[CHARS]:
            fixed.add(id(slot))
        path += slot[INNER]
    return root, id(region), frozenset(fixed)


def main_text(html: str | None, wrapper: str | None) -> str:
    """Match a page with its host's wrapper and join the blocks of its article."""
    if not html:
        return ""
    page = parse(html)
    if wrapper is None:
        return "\n\n".join(text_of(page))
    root, region, fixed = decide(wrapper)
    articles, dropped = ([page] if region == id(root) else []), set()

    def match(element: Element, slot: list) -> None:
        at, slots = 0, slot[INNER]
        for part in element.parts:
            if isinstance(part, str) or part.kind == "!":
                continue
            order = [*range(at, len(slots)), *range(at - 1, -1, -1)]
            found = next((k for k in order if slots[k][LABEL] == part.label), None)
            if found is None:
                continue
            at = found
            if id(slots[at]) == region:
                articles.append(part)
            if id(slots[at]) in fixed:
                dropped.add(id(part))
            match(part, slots[at])

    match(page, root)
    blocks = [b for a in articles for b in text_of(a, lambda e: id(e) in dropped)]
    return "\n\n".join(blocks or text_of(page))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host`` from the ``html`` of all its pages.

    Every task aligns its own pages; what it found is merged in two steps, so a
    host with very many pages sends small wrappers only and never meets in one task.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list] = {}
        salt = TaskContext.get().partitionId() % 64
        frame = lambda: pd.DataFrame({"host": list(found), "salt": salt, "wrapper": [json.dumps(w) for w in found.values()]})
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                page = summarise(parse(html))
                found[host] = _merged(found[host], page) if host in found else page
            if len(found) > 20_000:
                yield frame()
                found.clear()
        if found:
            yield frame()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        first, *rest = sorted(group["wrapper"])
        wrapper = json.loads(first)
        for other in rest:
            wrapper = _merged(wrapper, json.loads(other))
        return pd.DataFrame({"host": [group["host"].iat[0]], "salt": [0], "wrapper": [json.dumps(wrapper)]})

    schema = "host string, salt int, wrapper string"
    parts = pages.where("html <> ''").select("host", "html").mapInPandas(learn, schema)
    return parts.groupBy("host", "salt").applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema).drop("salt")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and readers' comments, and, on hosts whose pages name no
    article, text that is the same on each of them.  Character references are decoded, white space within a block
    becomes one space, and blocks are joined by an empty line.  A null or empty
    page gives an empty text; pages without a URL share one wrapper.
    """
    host = ascii_lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = settle(infer_wrappers(pages))

    @F.pandas_udf("string")
    def extract(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, w) for h, w in zip(html, wrapper, strict=True)], dtype=object)

    return pages.join(wrappers, "host", "left").select(
        "page_id", "url", extract("html", "wrapper").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
