"""Merge sorted runs of byte strings using loser trees that track the longest common prefix (LCP).

The tree follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). Each entry stores its LCP
length with the string it last lost to. Of two entries, the one with the longer LCP with the last output sorts first,
so most comparisons read no bytes at all; ties are broken by the bytes after the common prefix.

Comparing one pair at a time would be slow in Python. The runs are therefore range-partitioned by shared splitters into
lanes, each with its own tree, and every comparison is vectorised across all trees.
"""

import numpy as np

from txnrisk.llm.arrays import (
    sliding_byte_view,
    run_start_mask,
    counts_to_offsets,
    concat_ranges,
)

_STRINGS_PER_LANE = 160
_SAMPLES_PER_LANE = 16

# A tree entry is packed as (LCP length + 1) * 2**32 + string index, or 0 once its run is exhausted.
_STRING_INDEX_MASK = 2**32 - 1


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy sorts lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise LCP lengths of two byte matrices."""
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch == 0) & ~mismatches[:, 0], left.shape[1], first_mismatch
    )


def adjacent_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row with the previous row."""
    return np.append(0, common_prefix_lengths(rows[1:], rows[:-1]))[: len(rows)]


def merge_runs(
    rows: np.ndarray, run_lcps: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `rows`, and each row's LCP length with its predecessor in that order.

    `rows` must be a concatenation of sorted runs. `run_lcps` holds the LCP lengths within each run.
    """
    count, width = rows.shape
    comparator = _StringComparator(rows)
    lane_ids = comparator.lanes()
    is_leaf = run_start_mask(run_ids, lane_ids)
    successors = np.append(
        np.where(is_leaf, 0, (run_lcps + 1) << 32 | np.arange(count))[1:], 0
    )

    # Sort lanes by descending size so that the active trees are always at the front.
    sizes = np.bincount(lane_ids)
    lane_order = np.argsort(-sizes)
    output_offsets = counts_to_offsets(sizes)[lane_order]
    sizes = sizes[lane_order]
    entries, slots = _leaves(
        np.flatnonzero(is_leaf), np.argsort(lane_order)[lane_ids[is_leaf]], len(sizes)
    )
    slot_by_string = slots[np.cumsum(is_leaf) - 1]

    losers_by_level = []
    while len(entries) > len(sizes):
        entries, losers = comparator.play(entries[0::2], entries[1::2])
        losers_by_level.append(losers)

    merged = np.empty(count, np.int64)
    for step, num_active in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
        merged[output_offsets[:num_active] + step] = entries[:num_active]
        winners = entries[:num_active] & _STRING_INDEX_MASK
        entries = successors[winners]
        node = slot_by_string[winners]
        for losers in losers_by_level:
            node >>= 1
            entries, losers[node] = comparator.play(entries, losers[node])

    order = merged & _STRING_INDEX_MASK
    lcps = np.minimum((merged >> 32) - 1, width)
    lane_boundaries = output_offsets[(output_offsets > 0) & (sizes > 0)]
    lcps[lane_boundaries] = common_prefix_lengths(
        rows[order[lane_boundaries]], rows[order[lane_boundaries - 1]]
    )
    return order, lcps


def _leaves(
    string_indices: np.ndarray, tree_ids: np.ndarray, num_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated leaves of all trees, padded to a power of two per tree, and each string's leaf slot."""
    counts = np.bincount(tree_ids, minlength=num_trees)
    leaves_per_tree = 1 << int(counts.max() - 1).bit_length()
    slots = np.empty(len(string_indices), np.int64)
    slots[np.argsort(tree_ids)] = concat_ranges(
        np.arange(num_trees) * leaves_per_tree, counts
    )
    leaves = np.zeros(num_trees * leaves_per_tree, np.int64)
    leaves[slots] = 1 << 32 | string_indices
    return leaves, slots


class _StringComparator:
    """Compares byte strings, each suffixed with its index as a tiebreaker."""

    def __init__(self, rows: np.ndarray):
        count, width = rows.shape
        self._stride = width + 4
        indexed_rows = np.zeros((count + 1, self._stride), np.uint8)
        indexed_rows[:count, :width] = rows
        indexed_rows[:count, width:] = (
            np.arange(count, dtype=">u4").view(np.uint8).reshape(count, 4)
        )
        self._strings = as_strings(indexed_rows[:count])
        self._bytes = indexed_rows.ravel()
        self._rests = sliding_byte_view(self._bytes, f"V{self._stride}")

    def lanes(self) -> np.ndarray:
        count = len(self._strings)
        sample = np.random.default_rng(0).integers(
            count, size=count // _STRINGS_PER_LANE * _SAMPLES_PER_LANE
        )
        return np.searchsorted(
            np.sort(self._strings[sample])[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE],
            self._strings,
        )

    def play(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare entries pairwise and return (winners, losers). Each loser stores its LCP length with its winner."""
        winners = np.maximum(left, right)
        losers = np.minimum(left, right)
        tied = (((left ^ right) <= _STRING_INDEX_MASK) & (losers > 0)).nonzero()[0]
        if len(tied):
            first, second = winners[tied], losers[tied]
            known_lcp = (first >> 32) - 1
            first_pos = (first & _STRING_INDEX_MASK) * self._stride + known_lcp
            second_pos = (second & _STRING_INDEX_MASK) * self._stride + known_lcp
            mismatches = self._rests[first_pos].view(np.uint8) != self._rests[
                second_pos
            ].view(np.uint8)
            extra_lcp = mismatches.reshape(len(tied), -1).argmax(axis=1)
            tie_winners = np.where(
                self._bytes[first_pos + extra_lcp]
                < self._bytes[second_pos + extra_lcp],
                first,
                second,
            )
            winners[tied], losers[tied] = tie_winners, first + second - tie_winners + (
                extra_lcp << 32
            )
        return winners, losers
