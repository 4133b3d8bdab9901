"""URL filtering with a bit-parallel automaton over glob rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.llm.common import ascii_lower

#: Wildcards of a rule: any run of bytes, and any single byte.
RUN, ONE = object(), object()
#: Stands between host and path; no UTF-8 text holds this byte.
EDGE = b"\xff"

#: Names of unwanted sites.  A leading dot marks the start of a host's label.
UNWANTED = (
    "*casino*", "*porn*", "*xxx*", "*adult*", "*escort*", "*viagra*", "*-pills*", "*pills-*",
    "*-bets*", "*bets-*", "*betting*", "*spam*", "*.ads.*", "*.ads-*", "*-ads.*", "*warez*",
)


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def parts(self) -> list:
        return [RUN, b"." + self.host.encode() + EDGE + self.path.encode(), RUN]


def glob_parts(glob: str) -> list:
    """Split a glob into literal bytes, ``RUN`` for ``*`` and ``ONE`` for ``?``."""
    parts: list = []
    for char in glob:
        if char in "*?":
            parts.append(RUN if char == "*" else ONE)
        elif parts and isinstance(parts[-1], bytes):
            parts[-1] += char.encode()
        else:
            parts.append(char.encode())
    return parts


class GlobAutomaton:
    """All globs as one Shift-And automaton whose states fill as many 64-bit words as needed.

    Every literal byte of every glob is a state.  One step for all globs is a
    shift with carry, an AND with the mask of the byte read, and an OR with the
    states that a ``*`` keeps alive.  Many texts advance together.
    """

    def __init__(self, globs: Iterable[Sequence]):
        self.ends: list[int] = []          # last state of each glob; -1: no literal byte
        self.open: list[bool] = []         # whether the glob ends in a wildcard run
        allowed: list[bytes | None] = []   # the byte that leads to a state; None: any
        first, floating, looping = [], [], []
        for parts in globs:
            start, loose = len(allowed), False
            for part in parts:
                if part is RUN:
                    if len(allowed) > start:
                        looping.append(len(allowed) - 1)
                    loose = True
                    continue
                for byte in [None] if part is ONE else part:
                    if len(allowed) == start:
                        first.append(start)
                        if loose:
                            floating.append(start)
                    allowed.append(byte)
                    loose = False
            self.ends.append(len(allowed) - 1 if len(allowed) > start else -1)
            self.open.append(loose)
        self.words = max(1, -(-len(allowed) // 64))
        self.steps = np.zeros((256, self.words), np.uint64)
        for state, byte in enumerate(allowed):
            self.steps[slice(None) if byte is None else byte, state // 64] |= np.uint64(1 << state % 64)
        self.first, self.floating, self.looping = map(self._mask, (first, floating, looping))

    def _mask(self, states: Iterable[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for state in states:
            mask[state // 64] |= np.uint64(1 << state % 64)
        return mask

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text and a column per glob: whether the glob fits the whole text."""
        out = np.zeros((len(texts), len(self.ends)), bool)
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        at = 0
        while at < len(order):  # blocks of about a million bytes, whatever the longest text
            rows = order[at : at + max(1, 1_000_000 // (len(texts[order[at]]) + 1))]
            out[rows] = self._block([texts[i] for i in rows])
            at += len(rows)
        return out

    def _block(self, texts: Sequence[bytes]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts])
        width = int(lengths[0])
        chars = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)
        state = np.zeros((len(texts), self.words), np.uint64)
        alive = np.searchsorted(-lengths, -np.arange(width), side="left")  # texts longer than each position
        one, top = np.uint64(1), np.uint64(63)
        for at in range(width):
            n = alive[at]
            old = state[:n]
            moved = old << one
            moved[:, 1:] |= old[:, :-1] >> top
            moved = (moved & ~self.first) | (self.first if at == 0 else self.floating)
            state[:n] = (moved & self.steps[chars[:n, at]]) | (old & self.looping)
        found = np.empty((len(texts), len(self.ends)), bool)
        for k, (end, loose) in enumerate(zip(self.ends, self.open, strict=True)):
            if end < 0:
                found[:, k] = loose | (lengths == 0)
            else:
                found[:, k] = (state[:, end // 64] >> np.uint64(end % 64)) & one
        return found


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Allow or block every URL; adds ``host``, ``path``, ``rule`` and ``verdict``.

    The longest site rule that fits decides.  Without one, a URL is blocked if
    any unwanted-site glob fits ``.host`` followed by the path, else allowed.
    A null URL or one without ``://`` has an empty host and path, fits no site
    rule and is allowed.  Columns of ``pages`` with the added names are replaced.
    """
    chosen = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([r.parts for r in chosen] + [glob_parts(g) for g in unwanted])

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = automaton.matches([b"." + h.encode() + EDGE + p.encode() for h, p in zip(host, path, strict=True)])
        ruled, listed = found[:, : len(chosen)], found[:, len(chosen) :].any(axis=1)
        best = [int(r.argmax()) if r.any() else -1 for r in ruled]
        return pd.DataFrame({
            "rule": [chosen[k].name if k >= 0 else None for k in best],
            "verdict": [chosen[k].verdict if k >= 0 else "block" if bad else "allow"
                        for k, bad in zip(best, listed, strict=True)],
        })

    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return (pages.withColumns({"host": ascii_lower(F.regexp_extract(url, pattern, 1)),
                               "path": F.regexp_extract(url, pattern, 2)})
            .withColumn("judged", judge("host", "path"))
            .withColumns({"rule": F.col("judged.rule"), "verdict": F.col("judged.verdict")}).drop("judged"))
