"""Suffix arrays and repeated strings against sorting and counting all suffixes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from walkscape.llm import suffixes

CASES = [b"", b"a", b"aaaa", b"abab" * 9, b"banana", b"mississippi" * 3, bytes(range(1, 250)), bytes(range(249, 0, -1)), b"ab" + b"a" * 50 + b"b" + b"a" * 50]


def cases():
    rng = np.random.default_rng(2)
    yield from CASES
    for size, letters in [(50, 2), (300, 2), (300, 3), (1000, 4), (2000, 200)]:
        yield bytes(rng.integers(1, letters + 1, size).tolist())
        part = bytes(rng.integers(1, letters + 1, size // 3).tolist())
        yield part + b"\x09" + part + part[: size // 5]


@pytest.mark.parametrize("text", [*cases()])
def test_equals_sorting_all_suffixes(text):
    symbols = np.frombuffer(text + b"\0", np.uint8)
    whole = symbols.tobytes()
    assert suffixes.suffix_array(symbols).tolist() == sorted(range(len(whole)), key=lambda i: whole[i:])
    for length in (8, 11, 20):
        seen = Counter(whole[i : i + length] for i in range(len(whole) - length + 1))
        want = [i + length <= len(whole) and seen[whole[i : i + length]] > 1 for i in range(len(whole))]
        assert suffixes.repeated_starts(symbols, length).tolist() == want
