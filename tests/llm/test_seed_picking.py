"""Winnowed seeds against a plain search of every window."""

import numpy as np

from walkscape.llm.passages import SEED_WORDS, WINDOW, pick_seeds


def test_every_window_keeps_its_least_seed():
    rng = np.random.default_rng(5)
    for n in (0, 4, 5, 12, 29, 30, 400):
        for words in (3, 1_000_000):  # few words give many equal seeds
            hashes = rng.integers(0, 2**63, words, dtype=np.uint64)[rng.integers(0, words, n)]
            at, seeds = pick_seeds(hashes)
            every = [sum(int(h) * 0x9E3779B97F4A7C15 ** (SEED_WORDS - 1 - k) for k, h in enumerate(hashes[i : i + SEED_WORDS]))
                     % 2**64 for i in range(n - SEED_WORDS + 1)]
            every = [v ^ v >> 29 for v in every]
            width = min(WINDOW, len(every))
            kept = {min(range(i, i + width), key=lambda j: (every[j] >> 32, j)) for i in range(len(every) - width + 1)} if every else set()
            assert at.tolist() == sorted(kept)
            assert [s % 2**64 for s in seeds.tolist()] == [every[j] for j in sorted(kept)]
