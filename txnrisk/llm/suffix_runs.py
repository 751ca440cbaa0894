"""Sorted suffix runs: front coding, merging and duplicate substring detection."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard

from txnrisk.llm.arrays import (
    HASH_MULTIPLIERS,
    run_start_mask,
    mix64,
    counts_to_offsets,
    reduce_over_runs,
    offsets_to_row_indices,
    run_offsets,
)
from txnrisk.llm.exchange import Spans, compress, pack, unpack
from txnrisk.llm.loser_trees import as_strings, merge_runs, adjacent_prefix_lengths

# Number of leading bytes of a suffix used as its sampling and partitioning key.
PREFIX_BYTES = 16

_RANK, _VARIANT, _POSITION, _BEFORE, _AFTER, _IS_SPREAD = _FACTS = range(6)


def hash_prefixes(first_half: np.ndarray, second_half: np.ndarray) -> np.ndarray:
    """Compute a fast hash of each 16-byte prefix. Only the high bits are well mixed."""
    hashes = first_half * HASH_MULTIPLIERS[0]
    hashes ^= hashes >> np.uint64(29)
    hashes += second_half
    hashes *= HASH_MULTIPLIERS[1]
    return hashes


@dataclass(frozen=True)
class SuffixRun:
    """A run of suffixes, each storing only the bytes of the `length`-byte substrings it represents.

    Each row of `rows` holds the suffix in its first `length` bytes, followed by the preceding bytes in reverse order;
    unused bytes are 0. `facts` holds six metadata fields: rank, variant, position, the number of bytes used before and
    from the position, and whether the suffix is partitioned by its full row instead of its prefix. `prefixes` is the
    longest common prefix (LCP) array, which is only set after a merge.
    """

    length: int
    rows: np.ndarray
    facts: np.ndarray
    prefixes: np.ndarray | None = None

    @staticmethod
    def width(length: int) -> int:
        return 2 * length - PREFIX_BYTES

    @classmethod
    def cut_out(
        cls, length: int, contexts: np.ndarray, metadata: np.ndarray
    ) -> "SuffixRun":
        """Build a run from context windows that start `length - PREFIX_BYTES` bytes before each suffix."""
        lookback = length - PREFIX_BYTES
        rows = np.hstack([contexts[:, lookback:], contexts[:, lookback - 1 :: -1]])
        rows *= _used_bytes_mask(length, metadata).view(np.uint8)
        return cls(length, rows, metadata)

    @classmethod
    def sort(cls, runs: list["SuffixRun"]) -> "SuffixRun":
        """Combine `runs` into one sorted run. Clears the input list to free memory."""
        length = runs[0].length
        rows = np.vstack([r.rows for r in runs])
        metadata = np.hstack([r.facts for r in runs])
        runs.clear()
        return cls(length, rows, metadata).take(np.argsort(as_strings(rows)))

    @classmethod
    def merge(cls, length: int, payloads: Sequence[bytes]) -> "SuffixRun":
        """Decode and merge front-coded runs, reusing their LCP lengths in the loser trees."""
        header_ends = [4 + int.from_bytes(payload[:4]) for payload in payloads]
        headers = [
            unpack(payload[4:end], len(_FACTS) + 1)
            for payload, end in zip(payloads, header_ends, strict=True)
        ]
        run_ids = offsets_to_row_indices(
            counts_to_offsets([h.shape[1] for h in headers])
        )
        fields = np.hstack(headers)
        metadata, lcp = fields[:-1], fields[-1]
        rows = np.zeros((len(lcp), cls.width(length)), np.uint8)
        bodies = (
            zstandard.decompress(payload[end:])
            for payload, end in zip(payloads, header_ends, strict=True)
        )
        rows[_encoded_bytes_mask(length, metadata, lcp)] = np.frombuffer(
            b"".join(bodies), np.uint8
        )
        _restore_prefixes(rows, lcp)
        order, merged_lcp = merge_runs(rows, lcp, run_ids)
        return replace(cls(length, rows, metadata).take(order), prefixes=merged_lcp)

    def __len__(self) -> int:
        return len(self.rows)

    def take(self, indices: np.ndarray) -> "SuffixRun":
        return SuffixRun(
            self.length,
            self.rows.take(indices, axis=0),
            self.facts.take(indices, axis=1),
        )

    def heads(self) -> np.ndarray:
        return hash_prefixes(*self.rows[:, :PREFIX_BYTES].copy().view("<u8").T)

    def contents(self) -> np.ndarray:
        """Hash the full contents of each row."""
        return np.einsum(
            "ij,j->i",
            self.rows,
            mix64(np.arange(1, self.rows.shape[1] + 1, dtype=np.uint64)),
        )

    def keys(self) -> np.ndarray:
        keys = self.heads()
        spread_indices = np.flatnonzero(self.facts[_IS_SPREAD])
        keys[spread_indices] = self.take(spread_indices).contents()
        return mix64(keys)

    def payload(self) -> bytes:
        """Serialize with front coding: store each row's LCP length with the previous row and its remaining bytes."""
        lcp = adjacent_prefix_lengths(self.rows)
        header = pack(np.vstack([self.facts, lcp]))
        return (
            len(header).to_bytes(4)
            + header
            + compress(self.rows[_encoded_bytes_mask(self.length, self.facts, lcp)])
        )

    def thinned(self) -> tuple[Spans, "SuffixRun"]:
        """Deduplicate suffixes by context, returning the duplicate spans of later documents and the remaining run."""
        rank, variant, position, before, after, _ = self.facts
        group_offsets = run_offsets(
            run_start_mask(as_strings(self.rows), before, after)
        )
        is_duplicate = rank > reduce_over_runs(np.minimum, rank, group_offsets)
        spans = Spans(
            np.stack(
                [rank, variant, position - before, before + after - self.length + 1]
            )
        )
        return spans.take(np.flatnonzero(is_duplicate)), self.take(
            np.flatnonzero(~is_duplicate)
        )

    def repeats(self) -> Spans:
        """Return the start positions of substrings that also occur in an earlier document. Requires a merged run.

        The substrings starting `shift` bytes before two suffixes are equal if the suffixes share `length - shift`
        bytes, which puts them in the same LCP interval, and the preceding bytes also match.
        """
        groups = run_offsets(self.prefixes < PREFIX_BYTES)
        ranks = self.facts[_RANK]
        candidates = np.flatnonzero(
            reduce_over_runs(np.minimum, ranks, groups)
            < reduce_over_runs(np.maximum, ranks, groups)
        )
        rank, variant, position, before, after, _ = self.facts.take(candidates, axis=1)
        right_lcp = self.prefixes[candidates]
        left_context = self.rows[candidates, self.length :]
        left_order = np.argsort(as_strings(left_context))
        left_lcp = adjacent_prefix_lengths(left_context[left_order])
        left_rank = np.argsort(left_order)

        is_duplicate = np.zeros((len(rank), self.length - PREFIX_BYTES + 1), bool)
        for shift in range(is_duplicate.shape[1]):
            valid = np.flatnonzero((before >= shift) & (after >= self.length - shift))
            keys = (
                np.cumsum(right_lcp < self.length - shift)[valid] << 32
                | np.cumsum(left_lcp < shift)[left_rank[valid]]
            )
            order = np.argsort(keys, kind="stable")
            valid = valid[order]
            key_offsets = run_offsets(run_start_mask(keys[order]))
            is_duplicate[
                valid[
                    rank[valid] > reduce_over_runs(np.minimum, rank[valid], key_offsets)
                ],
                shift,
            ] = True
        suffix, edges = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
        suffix = suffix[::2]
        shift_start = edges[::2]
        shift_end = edges[1::2]
        return Spans(
            np.stack(
                [
                    rank[suffix],
                    variant[suffix],
                    position[suffix] - shift_end + 1,
                    shift_end - shift_start,
                ]
            )
        )


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the first `counts[i]` bytes of row `i`."""
    return np.tri(width + 1, width, -1, dtype=bool).take(counts, axis=0)


def _used_bytes_mask(length: int, metadata: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            _prefix_mask(metadata[_AFTER], length),
            _prefix_mask(metadata[_BEFORE], length - PREFIX_BYTES),
        ]
    )


def _encoded_bytes_mask(
    length: int, metadata: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    return _used_bytes_mask(length, metadata) & ~_prefix_mask(
        lcp, SuffixRun.width(length)
    )


def _restore_prefixes(rows: np.ndarray, lcp: np.ndarray) -> None:
    """Restore front-coded prefixes in place by forward-filling the omitted bytes in each column."""
    missing = np.arange(len(rows))
    for column in range(lcp.max()):
        missing = missing[lcp[missing] > column]
        sources = np.maximum.accumulate(
            np.where(lcp[missing - 1] <= column, missing - 1, 0)
        )
        rows[missing, column] = rows[sources, column]
