"""Suffix arrays by induced sorting, in whole-array steps, and their common prefixes.

Suffixes are classed as smaller or larger than the one after them.  The leftmost
smaller ones are sorted by their substrings, recursively where these repeat, and the
order of all others follows from theirs: one pass over the alphabet places the
larger suffixes, a second one the smaller.  A pass handles all suffixes with the
same first symbol at once, so its cost is linear with a small number of steps.
"""

from __future__ import annotations

import numpy as np

# Names beyond this many are written as two digits, which keeps passes over the alphabet short.
ALPHABET = 1 << 11


def _place(found: np.ndarray, symbols: np.ndarray, out: np.ndarray, free: np.ndarray, step: int) -> None:
    """Put ``found`` suffixes, in order, at the next free places of their buckets."""
    own = symbols[found]
    order = np.argsort(own, kind="stable")
    own = own[order]
    counts = np.bincount(own, minlength=len(free))
    turn = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
    out[free[own] + step * turn] = found[order]
    free += step * counts


def _induce(symbols: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, size: int) -> np.ndarray:
    """The order of all suffixes from that of the ``leftmost`` smaller ones."""
    counts, small = np.bincount(symbols, minlength=size), np.bincount(symbols[smaller], minlength=size)
    ends = np.cumsum(counts)
    heads, middles = ends - counts, ends - small
    out = np.zeros(len(symbols), np.int32)
    stops = np.cumsum(np.bincount(symbols[leftmost], minlength=size))
    free = heads.copy()
    for c in range(size):
        done = heads[c]
        while done < free[c]:  # suffixes that start with a run of c follow one another
            batch, done = out[done : free[c]], free[c]
            batch = batch[batch > 0] - 1
            _place(batch[~smaller[batch]], symbols, out, free, 1)
        batch = leftmost[stops[c - 1] if c else 0 : stops[c]]
        if len(batch):
            batch = batch[batch > 0] - 1
            _place(batch[~smaller[batch]], symbols, out, free, 1)
    free = ends - 1
    out[0] = len(symbols) - 1  # the end mark
    free[0] -= 1
    for c in range(size - 1, -1, -1):
        done = ends[c] - 1
        while done > free[c]:
            batch, done = out[free[c] + 1 : done + 1][::-1], free[c]
            batch = batch[batch > 0] - 1
            _place(batch[smaller[batch]], symbols, out, free, -1)
        batch = out[heads[c] : middles[c]][::-1]
        if len(batch):
            batch = batch[batch > 0] - 1
            _place(batch[smaller[batch]], symbols, out, free, -1)
    return out


def suffix_array(symbols: np.ndarray, size: int) -> np.ndarray:
    """Starts of the suffixes in order.  Symbols lie below ``size``; 0 is the last one and stands nowhere else."""
    n = len(symbols)
    symbols = symbols.astype(np.uint16)
    ends = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]), n - 1)
    rising = np.append(symbols[ends[1:]] > symbols[ends[:-1]], True)
    smaller = np.repeat(rising, np.diff(ends, prepend=-1))
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) < 2:
        return _induce(symbols, smaller, leftmost, size)

    # Any order within a first symbol sorts the leftmost smaller suffixes by their substrings.
    first = _induce(symbols, smaller, leftmost[np.argsort(symbols[leftmost], kind="stable")], size)
    at = np.full(n, -1, np.int32)
    at[leftmost] = np.arange(len(leftmost))
    ranked = at[first]
    ranked = ranked[ranked >= 0]
    lengths = np.diff(np.append(leftmost, n))
    a, b = ranked[:-1], ranked[1:]
    same = np.flatnonzero(lengths[a] == lengths[b])
    x, y, left = leftmost[a[same]], leftmost[b[same]], lengths[a[same]]
    differs = np.ones(len(a), bool)
    while len(same):  # compare up to and with the first symbol of the next substring
        equal = symbols[np.minimum(x, n - 1)] == symbols[np.minimum(y, n - 1)]
        full = equal & (left == 0)
        differs[same[full]] = False
        on = equal & ~full
        same, x, y, left = same[on], x[on] + 1, y[on] + 1, left[on] - 1
    names = np.empty(len(leftmost), np.int32)
    names[ranked] = np.concatenate([[0], np.cumsum(differs)])
    kinds = int(names.max()) + 1
    if kinds == len(names):
        order = ranked
    elif kinds <= ALPHABET:
        order = suffix_array(names, kinds)
    else:
        base = int(kinds**0.5) + 1
        digits = np.stack([names // base + 1, names % base + 1], axis=1).ravel()
        order = suffix_array(np.append(digits, 0), base + 2)
        order = order[(order % 2 == 0) & (order < len(digits))] // 2
    return _induce(symbols, smaller, leftmost[order], size)


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, by its start, the length it shares with the one before it in ``order``.

    A suffix whose left neighbour continues the same match shares one symbol less
    than that neighbour; only the others are compared symbol by symbol.
    """
    n = len(symbols)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    here = np.arange(n, dtype=np.int32)
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] <= 0) | (symbols[:-1] != symbols[before[1:] - 1])
    starts = np.flatnonzero(fresh)
    shared = np.zeros(n, np.int32)
    on = starts[before[starts] >= 0]
    x, y = on, before[on]
    while len(on):
        go = (np.maximum(x, y) < n) & (symbols[np.minimum(x, n - 1)] == symbols[np.minimum(y, n - 1)])
        on, x, y = on[go], x[go] + 1, y[go] + 1
        shared[on] += 1
    source = np.maximum.accumulate(np.where(fresh, here, 0))
    return np.maximum(shared[source] - (here - source), 0)
