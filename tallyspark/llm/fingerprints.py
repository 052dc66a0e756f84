"""64-bit fingerprints of windows and runs of bytes or words, computed with numpy.

Equal sequences always get equal fingerprints.  Two different ones share one with a
probability of about 2**-57 or less, whatever their structure: windows are hashed in
halves with a mixing step between, runs by a random factor for each place.  Long inputs
are worked through in slices that fit a processor's cache.
"""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
SLICE = 1 << 15
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2 ** 64, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Perfect difference sets: every distance modulo the period is the difference
# of two members, so two equal runs at any two offsets share a member position.
DIFFERENCE_SETS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def factors(n: int) -> np.ndarray:
    """A random factor for each of the first n places of a run."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * ODD)


FACTORS = factors(SLICE)


def window_fingerprints(values: np.ndarray, length: int, chosen: np.ndarray | None = None) -> np.ndarray:
    """One fingerprint per start of a window of ``length`` values, or only for
    those starts where ``chosen`` is true.  Values are bytes or random 64-bit words."""
    n = max(0, len(values) - length + 1)
    out, filled = np.empty(n if chosen is None else np.count_nonzero(chosen[:n]), np.uint64), 0
    for start in range(0, n, SLICE):
        prints = values[start:min(start + SLICE, n) + length - 1]
        if prints.dtype == np.uint8:
            prints = BYTE_VALUES[prints]
        span = 1
        while span < length:  # two windows side by side, or overlapping, make a longer one
            step = min(span, length - span)
            joined = prints[:-step] * ODD
            joined ^= joined >> np.uint64(32)
            joined += prints[step:]
            prints, span = joined, span + step
        if chosen is not None:
            prints = prints[chosen[start:start + len(prints)]]
        out[filled:filled + len(prints)] = mix(prints)
        filled += len(prints)
    return out


def run_fingerprints(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One fingerprint per run ``values[first:last]``; runs are in order and apart."""
    out, run = np.empty(len(first), np.uint64), 0
    while run < len(first):
        start = first[run]
        stop = max(run + 1, int(np.searchsorted(last, start + SLICE, side="right")))
        begin, end = first[run:stop] - start, last[run:stop] - start
        part = values[start:last[stop - 1]].astype(np.uint64)
        place = np.arange(len(part)) - np.repeat(begin, np.diff(begin, append=len(part)))
        part *= (FACTORS if len(part) <= SLICE else factors(len(part)))[place]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        out[run:stop] = mix(sums[end] - sums[begin] + (end - begin).astype(np.uint64))
        run = stop
    return out


def within(ends: np.ndarray, n: int, length: int) -> np.ndarray:
    """Which of n starts leave room for ``length`` units before their text ends."""
    room = np.ones(n, bool)
    start = 0
    for end in ends:
        room[max(start, end - length + 1):end] = False
        start = end
    return room


def words(data: np.ndarray, ends: np.ndarray):
    """Words between ASCII white space: their start and end bytes, a value per
    word, and the number of words up to each text's end."""
    gap = SPACE[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    inner = ends[(ends > 0) & (ends < len(data))]
    before[inner], after[inner - 1] = True, True
    first, last = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return first, last, run_fingerprints(data, first, last), np.searchsorted(first, ends)
