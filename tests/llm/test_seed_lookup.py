"""Keys of seeds that occur once are left out, without losing a match."""

import numpy as np

from walkscape.llm.passages import match_keys, pick_seeds, short_seeds, text_keys


def matches(texts: list[np.ndarray], repeated: list[np.ndarray]) -> tuple[int, set]:
    seeds = [pick_seeds(words)[1] for words in texts]
    found = [text_keys(*text, 50, 0.8) for text in zip(texts, seeds, repeated, strict=True)]
    keys, at = np.concatenate([k for _, k in found]), np.concatenate([a for a, _ in found])
    docs = np.repeat(np.arange(len(texts)), [len(k) for k, _ in found])
    return len(keys), set(zip(*(x.tolist() for x in match_keys(keys, docs, at)), strict=True))


def test_only_keys_of_repeated_seeds_are_sent_and_all_matches_stay():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 1 << 16, 400, dtype=np.uint64) for _ in range(60)]
    for k in range(40, 60):
        texts[k][100:180] = texts[k - 40][50:130]
        texts[k][130] = k
    texts += [np.zeros(0, np.uint64), texts[0][:3], texts[0][:12]]
    seeds = [pick_seeds(words)[1] for words in texts]
    short = short_seeds(np.concatenate(seeds), 7)
    _, place, times = np.unique(short, return_inverse=True, return_counts=True)
    again = np.split(times[place] > 1, np.cumsum([len(s) for s in seeds])[:-1])
    n_all, wanted = matches(texts, [np.ones(len(s), bool) for s in seeds])
    n_sent, found = matches(texts, again)
    assert found == wanted and len(found) > 20 * 70
    assert n_sent < n_all / 5
