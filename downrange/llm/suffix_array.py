"""A suffix array over one shard of token ids, with vectorized multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from downrange.llm.arrays import find_run_starts

SENTINEL = 0


class SuffixArray:
    """The suffixes of `tokens` in sorted order.

    `tokens` must end with `SENTINEL`, a token that matches nothing, not even itself. Suffixes that
    start with it are excluded.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.suffixes = _sort_suffixes(tokens)

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Match `patterns[starts[i]:]` for up to `max_lengths[i]` tokens, one token per step.

        Yields the match length, the indices `i` that still match, and for each the range
        [`low`, `high`) of `suffixes` that holds all its occurrences.
        """
        active = np.arange(len(starts))
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.suffixes))
        length = 0
        while (can_extend := max_lengths[active] > length).any():
            active = active[can_extend]
            low = low[can_extend]
            high = high[can_extend]
            targets = patterns[starts[active] + length]
            low = self._bisect(low, high, length, targets)
            high = self._bisect(low, high, length, targets + 1)
            has_match = low < high
            active = active[has_match]
            low = low[has_match]
            high = high[has_match]
            length += 1
            yield length, active, low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose token at `depth` is >= its target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.tokens[self.suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane)."""
    suffixes = np.flatnonzero(tokens != SENTINEL)
    sentinels = np.flatnonzero(tokens == SENTINEL)
    rank = np.empty(len(tokens), np.int64)
    rank[sentinels] = np.arange(len(sentinels))
    tied = np.arange(len(suffixes))
    keys = tokens[suffixes]
    depth = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        run_starts = find_run_starts(keys[order])
        sizes = np.diff(run_starts, append=len(tied))
        rank[suffixes[tied]] = len(sentinels) + np.repeat(tied[run_starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[suffixes[tied]] * len(tokens) + rank[suffixes[tied] + depth]
        depth *= 2
    return suffixes
