"""64-bit hashes of many stretches of one text at once, from running sums."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_tables = {"powers": np.ones(1, np.uint64), "inverses": np.ones(1, np.uint64)}


def _powers(name: str, base: int, count: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64, kept for the next text."""
    if len(_tables[name]) < count:
        factors = np.full(2 * count, base, np.uint64)
        factors[0] = 1
        _tables[name] = np.cumprod(factors)
    return _tables[name][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every start and end; equal stretches hash alike wherever they stand."""
    n = len(codes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers("powers", BASE, n), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers("inverses", INVERSE, n + 1)[starts])
