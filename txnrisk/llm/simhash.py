"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Collection, Iterator

import numpy as np

from txnrisk.llm import arrays

_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(2**16, dtype=np.uint16)


def window_stride(size: int) -> int:
    """Return the stride for a window size: the largest power of two not exceeding `size / 4`, and at least 1."""
    return 1 << max(size.bit_length() - 3, 0)


def window_size(length: int) -> int:
    """Return the largest window size such that any `length` consecutive words contain a complete window."""
    aligned_sizes = (
        size for size in range(length, 0, -1) if size % window_stride(size) == 0
    )
    return next(
        size for size in aligned_sizes if size + window_stride(size) - 1 <= length
    )


def votes_to_fingerprints(votes: np.ndarray) -> np.ndarray:
    """Pack each row of 64 summed votes into a fingerprint, setting a bit for each positive sum."""
    return np.packbits((votes > 0).ravel(), bitorder="little").view(np.uint64)


def sliding_fingerprints(
    votes: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with its fingerprints, one per stride. `votes` has one row of 64 votes per word.

    Votes are pre-aggregated per stride, and each size extends the previous size's window sums by one stride.
    """
    stride = 1
    while stride <= window_stride(max(sizes)):
        sums = votes
        stride_counts = [
            size // stride for size in sizes if window_stride(size) == stride
        ]
        for n_strides in range(1, max(stride_counts, default=0) + 1):
            if n_strides > 1:
                sums = sums[:-1] + votes[n_strides - 1 :]
            if n_strides in stride_counts:
                yield n_strides * stride, votes_to_fingerprints(sums)
        votes, stride = votes[:-1:2] + votes[1::2], stride * 2


class HammingIndex:
    """Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within `radius` differ by at most `radius // 4` bits in one of their four 16-bit blocks. Each block has
    a lookup table that indexes a fingerprint under every value within that distance, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._indexed = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= radius // _NUM_BLOCKS
        ]
        for block in fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T:
            values = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(values, minlength=len(_BLOCK_VALUES))
            postings = (np.argsort(values, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    counts > 0,
                    arrays.counts_to_offsets(counts).astype(np.int32),
                    postings,
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, fingerprint index) for every pair within the radius. May yield duplicate pairs."""
        blocks = (
            queries.view(np.uint16)
            .reshape(-1, _NUM_BLOCKS)
            .T.astype(np.intp, order="C")
        )
        for block, (has_postings, offsets, postings) in zip(
            blocks, self._tables, strict=True
        ):
            hits = np.flatnonzero(has_postings.take(block))
            starts = offsets[block[hits]]
            counts = offsets[block[hits] + 1] - starts
            query_idx = np.repeat(hits, counts)
            candidate_idx = postings[arrays.concat_ranges(starts, counts)]
            matches = np.flatnonzero(
                np.bitwise_count(queries[query_idx] ^ self._indexed.take(candidate_idx))
                <= self._radius
            )
            yield from zip(
                query_idx[matches].tolist(),
                candidate_idx[matches].tolist(),
                strict=True,
            )
