"""Suffix array search for all occurrences of many short patterns in one long symbol sequence.

Symbols are positive integers. 0 pads patterns to a common length and never matches when it appears in the sequence.
"""

from __future__ import annotations

import numpy as np

from leadledger.llm.arrays import concatenated_ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by at least the first `depth` symbols, using prefix doubling."""
    keys, width = symbols.astype(np.int64), 1
    while width < depth:
        if keys.max(initial=0) >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        shifted_keys = np.zeros_like(keys)
        shifted_keys[:-width] = keys[width:]
        keys = keys * (keys.max(initial=0) + 1) + shifted_keys
        width *= 2
    return np.argsort(keys)


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each range of `suffixes` for the first suffix whose symbol is >= the target."""
    low, high = low.copy(), high.copy()
    active = np.arange(len(low))
    while len(active := active[low[active] < high[active]]):
        mid = (low[active] + high[active]) // 2
        below_target = symbols[suffixes[mid]] < targets[active]
        low[active[below_target]] = mid[below_target] + 1
        high[active[~below_target]] = mid[~below_target]
    return low


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every match as a row index into `patterns` and a start position in `symbols`.

    Suffixes that start with a pattern form a contiguous range of the suffix array. Binary search narrows this range
    one symbol at a time, vectorized across all patterns.
    """
    depth = patterns.shape[1]
    suffixes = build_suffix_array(symbols, depth)
    padded = np.pad(symbols, (0, depth))
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), len(symbols))
    for offset in range(depth):
        active = np.flatnonzero((patterns[:, offset] > 0) & (low < high))
        targets = patterns[active, offset]
        low[active] = _lower_bound(
            padded[offset:], suffixes, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            padded[offset:], suffixes, targets + 1, low[active], high[active]
        )
    return (
        np.repeat(np.arange(len(patterns)), high - low),
        suffixes[concatenated_ranges(low, high - low)],
    )
