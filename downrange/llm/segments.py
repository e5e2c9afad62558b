"""Partition-based signatures for an exact Jaccard similarity join (Deng et al., VLDB 2015).

Sets are grouped into bands by size, and each band hash-partitions the element universe into its own
number of segments. Two similar sets differ in at most `h` elements. Allocate `h + 1` units across
the segments of one set, at most two per segment: by the pigeonhole principle, some segment has
fewer differences than units. The other set therefore has an identical subset in a one-unit segment,
or a subset at most one deletion away in a two-unit segment. Any allocation finds all matches, and
the cheapest one avoids frequent subsets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from downrange.llm.arrays import (
    lengths_to_indices,
    list_sums,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    window_hashes,
)
from downrange.llm.words import Words

PARITY_WORDS = 16

_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class Sets:
    """Flattened sets: set `i` holds the sorted hashes from `offsets[i]` to `offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "Sets":
        """Build each text's set of `width`-word shingles. A shorter text is a single shingle."""
        words = Words.split(texts, lower=True)
        pad_positions = np.repeat(words.offsets[1:], width - 1)
        windows = window_hashes(np.insert(words.hashes(), pad_positions, 0), width)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        set_idx, position = lengths_to_indices(counts)
        hashes = windows[words.offsets[set_idx] + set_idx * (width - 1) + position]
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        distinct_idx = find_run_starts(set_idx, hashes)
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)

    def parities(self) -> pa.ListArray:
        """Return a bitmap of `PARITY_WORDS` 64-bit words per set; each element flips one bit.

        The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
        """
        set_idx, _ = lengths_to_indices(self.sizes)
        word, bit = np.divmod(
            (self.hashes % np.uint64(64 * PARITY_WORDS)).astype(np.int64), 64
        )
        bitmaps = np.zeros(len(self.sizes) * PARITY_WORDS, np.int64)
        np.bitwise_xor.at(bitmaps, set_idx * PARITY_WORDS + word, 1 << bit)
        return pa.ListArray.from_arrays(
            np.arange(0, len(bitmaps) + 1, PARITY_WORDS), bitmaps
        )


class BandAssignments:
    """Assigns each set to its own (home) size band, and to the band below if it may match there.

    Two similar sets therefore always share the smaller set's home band. Assignment `p` belongs to
    set `owner[p]` and covers the segments from `bounds[p]` to `bounds[p + 1]`. Empty sets get none.
    """

    def __init__(self, sizes: np.ndarray, percent: int):
        upper_bounds = compute_band_upper_bounds(percent)
        home_band = np.searchsorted(upper_bounds, sizes)
        min_band = np.searchsorted(upper_bounds, -(-sizes * percent // 100))
        self.percent = percent
        self.owner, band_offset = lengths_to_indices(
            (sizes > 0) * (1 + home_band - min_band)
        )
        self.is_home = band_offset == 0
        self.band = home_band[self.owner] - band_offset
        self.size, self.top = sizes[self.owner], upper_bounds[self.band]
        # With 25% more segments than required, most sets can avoid all of their shared subsets.
        self.segments = (self.top * (100 - percent) // percent + 1) * 5 // 4 + 2
        self.bounds = lengths_to_offsets(self.segments)

    def subsets(self, sets: Sets) -> np.ndarray:
        """Return a signature for the subset in each segment."""
        return mix64(self._sums(*self._deal(sets)))

    def neighbourhoods(self, sets: Sets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `subsets` signatures, 1-deletion signatures, and each deletion's segment."""
        elements, segment_idx = self._deal(sets)
        sums = self._sums(elements, segment_idx)
        return mix64(sums), mix64(sums[segment_idx] - elements), segment_idx

    def may_have_partner(self, is_shared: np.ndarray) -> np.ndarray:
        """Return a mask of the assignments with too few unshared subsets to rule out a match."""
        max_distance = (
            np.minimum(self.size, self.top) * (100 - self.percent) // self.percent
        )
        return list_sums(~is_shared, self.bounds) <= max_distance

    def allocate(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Greedily allocate units to segments so as to find all matches of equal or smaller size.

        The costs are the numbers of index entries that the first and the second unit would probe.
        """
        combined_size = self.size + np.minimum(self.size, self.top)
        max_distance = combined_size * (100 - self.percent) // (100 + self.percent)
        assignment, _ = lengths_to_indices(self.segments)
        costs = np.concatenate((first_cost, np.maximum(first_cost, second_cost)))
        cost_order = np.lexsort((costs, np.tile(assignment, 2)))
        unit_assignment, rank = lengths_to_indices(2 * self.segments)
        is_selected = np.empty(len(costs), bool)
        is_selected[cost_order] = rank <= max_distance[unit_assignment]
        return is_selected.reshape(2, len(assignment)).sum(axis=0)

    def _deal(self, sets: Sets) -> tuple[np.ndarray, np.ndarray]:
        """Return the elements of all assignments and their segment indices, in segment order."""
        assignment, position = lengths_to_indices(self.size)
        elements = sets.hashes[sets.offsets[self.owner][assignment] + position]
        scaled = (elements >> np.uint64(32)) * self.segments.astype(np.uint64)[
            assignment
        ]
        return elements, self.bounds[assignment] + (scaled >> np.uint64(32)).astype(
            np.int64
        )

    def _sums(self, elements: np.ndarray, segment_idx: np.ndarray) -> np.ndarray:
        """Compute an additive hash per subset, so that deleting an element is a subtraction."""
        assignment, position = lengths_to_indices(self.segments)
        offsets = lengths_to_offsets(
            np.bincount(segment_idx, minlength=len(assignment))
        )
        return mix64((self.band[assignment] << 40) + position) + list_sums(
            elements, offsets
        )


def compute_band_upper_bounds(percent: int) -> np.ndarray:
    """Return the maximum set size per band, such that similar sets are at most one band apart."""
    bounds = [1]
    while bounds[-1] < _MAX_SET_SIZE:
        bounds.append(max(-(-bounds[-1] * 100 // percent), -(-bounds[-1] * 3 // 2)))
    return np.array(bounds)
