"""Hashes of byte ranges from one running polynomial hash per text."""

from __future__ import annotations

import numpy as np

_BYTES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_PIECE = 1 << 16


def _powers(base: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(_PIECE, base, np.uint64))])


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


def _power(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``table`` holds the first powers; larger exponents, ascending, are put together from two."""
    if len(at) == 0 or at[-1] < _PIECE:
        return table[at]
    high = np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(int(at[-1]) // _PIECE, table[_PIECE], np.uint64))])
    return table[at % _PIECE] * high[at // _PIECE]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix hashes of ``data``, one more than it has bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power(_UP, np.arange(len(data))), out=out[1:])
    return out


def range_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges from ascending ``starts`` to ``ends``; equal bytes hash alike wherever they stand."""
    return mixed((running[ends] - running[starts]) * _power(_DOWN, starts) + (ends - starts).astype(np.uint64))
