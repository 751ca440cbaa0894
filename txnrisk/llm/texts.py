"""Represent a block of texts as one byte array, and its words as offsets and 64-bit hashes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnrisk.llm.arrays import (
    HASH_MULTIPLIERS,
    sliding_byte_view,
    run_start_mask,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 400_000

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `block_bytes` bytes. Texts are never split, so a long text makes a larger block."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(run_start_mask(starts // block_bytes)).tolist()
        )
    )


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, "Texts"]]:
    """Split a task's record batches into blocks, yielding each with its `text` column as `Texts`."""
    for batch in batches:
        for rows in block_slices(batch["text"], block_bytes):
            yield batch[rows], Texts.of(batch["text"][rows])


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Each is newline-terminated so that no word spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build from an Arrow array, treating nulls as empty strings."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def within(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.data + self.within("A", "Z").view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def words(self) -> "Words":
        """Split on ASCII whitespace."""
        return self._stretches(~(self.within("\t", "\r") | (self.data == ord(" "))))

    def terms(self) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace and punctuation."""
        lowered = self.lowered()
        return lowered._stretches(
            lowered.within("a", "z") | self.within("0", "9") | (self.data >= 0x80)
        )

    def _stretches(self, word_mask: np.ndarray) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Words(
            np.append(self.data, np.zeros(8, np.uint8)),
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Words:
    """The words of a block as byte ranges in `data`, with `offsets` delimiting the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.read(self.starts, lengths)
            + lengths.view(np.uint64) * HASH_MULTIPLIERS[0]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.read(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read `lengths` bytes (at most eight) at each position as a little-endian uint64."""
        return (
            sliding_byte_view(self.data, "<u8")[positions]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `width`-word sliding window within a text, and per-text window offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_offsets(counts)

    def window_hashes(
        self, window_starts: np.ndarray, width: int, family: int = 0
    ) -> np.ndarray:
        """Hash the `width` words at each of `window_starts`. Hash families 0, 1 and 2 collide independently."""
        hashes = np.full(len(window_starts), width, np.uint64)
        for offset in range(width):
            hashes *= HASH_MULTIPLIERS[family]
            hashes += self.hashes[offset:][window_starts]
        return mix64(hashes)
