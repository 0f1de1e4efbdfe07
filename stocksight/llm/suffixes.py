"""Suffix arrays by two-stage sorting.

A suffix is rising if it is smaller than the suffix that starts one byte later.
Only rising suffixes are sorted directly. The others follow from one scan: when
the scan meets a suffix, the falling one that starts a byte earlier takes the
next free place in the bucket of its first byte.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in order; suffixes that agree in ``depth`` bytes may come in any order."""
    codes = np.frombuffer(data, np.uint8)
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    # The next different byte decides; a run at the very end falls.
    change = np.flatnonzero(codes[1:] != codes[:-1])
    deciding = np.searchsorted(change, np.arange(n))
    last = deciding == len(change)
    at = np.append(change, n - 1)[deciding]
    rising = ~last & (codes[np.minimum(at + 1, n - 1)] > codes[at])

    order = [-1] * n
    sizes = np.bincount(codes, minlength=256)
    tails = np.cumsum(sizes)
    heads = (tails - sizes).tolist()
    direct = sorted(np.flatnonzero(rising).tolist(), key=lambda i: data[i : i + depth])
    firsts = codes[direct] if direct else codes[:0]
    rises = np.bincount(firsts, minlength=256)
    # Within a bucket, falling suffixes come before rising ones.
    places = np.repeat(tails - rises - (np.cumsum(rises) - rises), rises) + np.arange(len(direct))
    for place, i in zip(places.tolist(), direct):
        order[place] = i

    falling = (~rising).tolist()
    order[heads[data[-1]]] = n - 1
    heads[data[-1]] += 1
    for i in order:
        if i > 0 and falling[i - 1]:
            first = data[i - 1]
            order[heads[first]] = i - 1
            heads[first] += 1
    return np.array(order, np.int64)


def common_prefixes(data: bytes, starts: np.ndarray, most: int, rows: int = 4096) -> np.ndarray:
    """Length, up to ``most``, of what each suffix shares with the one before it in ``starts``.

    Every start has at least ``most`` bytes after it.
    """
    out = np.zeros(len(starts), np.int64)
    if len(starts) < 2:
        return out
    windows = sliding_window_view(np.frombuffer(data, np.uint8), most)
    for k in range(1, len(starts), rows):
        part = windows[starts[k - 1 : k + rows]]
        differ = part[1:] != part[:-1]
        out[k : k + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), most)
    return out
