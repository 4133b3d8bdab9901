"""Suffix arrays of byte strings by induced sorting, with whole arrays at a time.

A suffix is *small* if it is less than the next one, else *large*.  A small
suffix after a large one starts a piece that ends where the next such suffix
starts.  Once these leftmost small suffixes are sorted, a scan over the buckets
of first symbols places all large suffixes, and a scan back places all small
ones.  The first round does so with unsorted starts, which sorts the pieces.
Equal pieces then get equal names, and the string of names is sorted in turn.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in order.  The last symbol must be 0 and occur once."""
    ends = np.flatnonzero(symbols[1:] != symbols[:-1])
    small = np.append(np.repeat(symbols[ends] < symbols[ends + 1], np.diff(ends, prepend=-1)), True)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    by_symbol = starts[np.argsort(symbols[starts], kind="stable")]
    rough = _induce(symbols, by_symbol)
    leads = np.zeros(len(symbols), bool)
    leads[starts] = True
    pieces = rough[leads[rough]]
    number = np.empty(len(symbols), np.int64)
    number[starts] = np.arange(len(starts))
    names = np.empty(len(starts), np.int64)
    names[number[pieces]] = np.cumsum(np.append(False, _differ(symbols, pieces, np.diff(starts, append=len(symbols))[number[pieces]])))
    return _induce(symbols, starts[_order(names)])


def _differ(symbols: np.ndarray, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each sorted piece differs from the one before; both end with the next piece's first symbol."""
    differ = lengths[1:] != lengths[:-1]
    left = np.flatnonzero(~differ)
    a, b, lengths = pieces[left], pieces[left + 1], lengths[left]
    at = 0
    while len(left):
        same = symbols[a + at] == symbols[b + at]
        differ[left[~same]] = True
        same &= lengths > at
        left, a, b, lengths = left[same], a[same], b[same], lengths[same]
        at += 1
    return differ


def _order(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names.

    There are about as many names as places, so buckets would hold one suffix
    each.  Instead, neighbours that are still tied get names as pairs, then as pairs of pairs.
    """
    counts = np.bincount(names)
    ranks, reach = (np.cumsum(counts) - counts)[names], 1
    tied = np.flatnonzero(counts[names] > 1)
    while len(tied):
        after = np.append(ranks, np.full(reach, -1))[tied + reach] + 1
        keys = ranks[tied] * (len(names) + 1) + after
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old = ranks[tied]
        place = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), place, 0))
        ranks[tied] = old + first - np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        lone = np.append(first[1:] == place[1:], True) & (first == place)
        tied, reach = tied[~lone], 2 * reach
    out = np.empty(len(names), np.int64)
    out[ranks] = np.arange(len(names))
    return out


def _induce(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Place all suffixes, given the leftmost small ones in order (at least by first symbol)."""
    sizes = np.bincount(symbols)
    last = np.cumsum(sizes)
    head, tail = last - sizes, last.copy()
    first = head.copy()
    bounds = np.searchsorted(symbols[starts], np.arange(len(sizes) + 1))
    out = np.zeros(len(symbols), np.int32)
    starts = starts.astype(np.int32)

    def grouped(places):
        found = symbols[places]
        order = np.argsort(found, kind="stable")
        found, counts = found[order], np.bincount(found, minlength=len(sizes))
        return places[order], found, counts, np.arange(len(places)) - (np.cumsum(counts) - counts)[found]

    for symbol in np.flatnonzero(sizes):
        done = first[symbol]
        while done < head[symbol]:
            before = out[done : head[symbol]] - 1
            done = head[symbol]
            before = before[symbols[before] == symbol]
            head[symbol] += len(before)
            out[done : head[symbol]] = before
        before = np.concatenate([out[first[symbol] : done], starts[bounds[symbol] : bounds[symbol + 1]]]) - 1
        before, found, counts, rank = grouped(before[symbols[before] > symbol])
        out[head[found] + rank] = before
        head += counts
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = last[symbol]
        while done > tail[symbol]:
            before = out[tail[symbol] : done][::-1] - 1
            done = tail[symbol]
            before = before[(symbols[before] == symbol) & (before >= 0)]
            tail[symbol] -= len(before)
            out[tail[symbol] : done] = before[::-1]
        before = np.concatenate([out[first[symbol] : head[symbol]], out[done : last[symbol]]])[::-1] - 1
        before, found, counts, rank = grouped(before[(symbols[before] < symbol) & (before >= 0)])
        out[tail[found] - 1 - rank] = before
        tail -= counts
    out[0] = len(symbols) - 1
    return out


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each place on also start at another place.

    ``symbols`` are as for ``suffix_array``.  A place's common prefix with the
    suffix sorted before it is one less than that of the place before, unless
    the symbols ahead of the two differ.  So only such places are compared.
    """
    order = suffix_array(symbols)
    earlier = np.empty(len(symbols), np.int32)
    earlier[order[1:]], earlier[order[0]] = order[:-1], -1
    a = np.flatnonzero(earlier >= 0)
    b = earlier[a]
    new = (a == 0) | (b == 0) | (symbols[a - 1] != symbols[b - 1])
    a, b = a[new], b[new]
    padded = np.concatenate([symbols, np.zeros(16, np.uint8)])
    words = np.ndarray(len(symbols) + 8, np.dtype("<u8"), padded, strides=(1,))
    change = np.zeros(len(symbols) + 1, np.int64)
    at = 0
    while len(a):
        apart = words[a + at] ^ words[b + at]
        ended = apart != 0
        if at + 8 > length:
            bits = apart[ended]
            common = at + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1)).astype(np.int64) // 8
            for start in (a[ended], b[ended]):
                start, over = start[common >= length], common[common >= length] - length
                np.add.at(change, start, 1)
                np.add.at(change, start + over + 1, -1)
        a, b, at = a[~ended], b[~ended], at + 8
    return np.cumsum(change[:-1]) > 0
