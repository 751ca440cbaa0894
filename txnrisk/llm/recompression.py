"""Deduplicate passages across documents using recompression (Jeż, "Recompression", 2016).

Words are the level 0 symbols. Each round first replaces every run of equal symbols with a new symbol. A Spark job
then counts adjacent symbol pairs across the corpus and partitions the alphabet into left and right symbols, and every
left-right pair is replaced with a new symbol. Each new symbol is a hash of what it replaces, so all tasks assign the
same symbols without shuffling a dictionary.

Two equal word windows compress identically except at their boundaries, where symbols may merge with the surrounding
context. A window's core is its context-independent high-level symbols. Equal windows have equal cores, so only
windows whose core occurs in two documents can be duplicates. These candidates are verified with 128-bit fingerprints.

Disk usage stays proportional to corpus size. Cores are shuffled as truncated hashes, the texts are shuffled once, and
verification is split into more passes as the number of candidates grows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import arrays
from txnrisk.llm.arrays import (
    HASH_MULTIPLIERS,
    run_start_mask,
    mix64,
    reduce_over_runs,
    run_offsets,
)
from txnrisk.llm.corpus import (
    ROW_KEY,
    with_compact_row_key,
    store_by_key,
    text_bytes,
    text_or_empty,
)
from txnrisk.llm.exchange import (
    ShufflePlan,
    Spans,
    find_spans,
    pack,
    plan_shuffle,
    spans_by_row,
    spans_in_block,
    unpack,
)
from txnrisk.llm.texts import Words, blocks

# Approximate number of occurrences a task holds in memory at a time.
OCCURRENCES_PER_BATCH = 500_000

# The alphabet is partitioned by the top bits of the symbol hashes, which keeps the pair count table at a fixed size.
_CLASS_BITS = 7
_NUM_CLASSES = 2**_CLASS_BITS

# The bits of a truncated core hash that hold its partition id.
_PARTITION_MASK = np.uint64(2**32 - 1)

# In a shuffle payload, a fingerprinted window takes about as much space as this many cores.
_CORES_PER_FINGERPRINT = 3

_RESULT_SCHEMA = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    rounds: int | None = None,
    route: ShufflePlan | None = None,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, the maximal `removed` spans as word offsets, and `text`, the
    remaining words joined by single spaces. A null text has no words, and nothing is removed from a text with fewer
    than `window` words. Null ids sort last. Rows with the same id are not deduplicated against each other. Other
    columns are ignored.

    `rounds` and `route` only affect performance. `rounds` defaults to the most that still leave a window with a core.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    splits, n_symbols = [], 0
    for _ in range(rounds or max(1, 2 * window.bit_length() - 6)):
        pair_counts = _count_pairs(docs.select(text_or_empty()), tuple(splits))
        splits.append(partition_alphabet(pair_counts))
        n_symbols = n_symbols or int(pair_counts.sum())
    route = route or plan_shuffle(docs.sparkSession, n_symbols / OCCURRENCES_PER_BATCH)

    keyed_df = with_compact_row_key(docs).select(
        *ROW_KEY, "text", F.col("doc_id").cast("long")
    )
    extract_cores = partial(_cores, splits=splits, window=window, stops=route.stops)
    candidates_df = find_spans(
        keyed_df.drop("doc_id"),
        lambda batches: _SharedCoreFinder.loads(extract_cores(batches)),
        _SharedCoreFinder.read,
        route,
    )

    stored_df = store_by_key(keyed_df, text_bytes(docs))
    candidate_texts_df = stored_df.drop("doc_id").join(candidates_df, ROW_KEY)
    fingerprint_windows = partial(_fingerprint_candidates, window=window)
    n_passes = _num_verification_passes(candidates_df, n_symbols)
    duplicates_df = find_spans(
        candidate_texts_df,
        lambda batches: _Windows.loads(fingerprint_windows(batches)),
        _Windows.read,
        route,
        n_passes,
    )
    joined_df = stored_df.join(duplicates_df, ROW_KEY, "left").select(
        "doc_id", "text", "starts", "ends"
    )
    return joined_df.mapInArrow(_remove_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class Level:
    """A block's symbols at one level of compression.

    Symbol i has the hash `names[i]` and covers the words from `bounds[i]` to `bounds[i + 1]`. `begins` marks the
    previous level's symbols that start a symbol at this level. After pair compression, `was_left` marks the previous
    level's left symbols.
    """

    names: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray | None = None
    was_left: np.ndarray | None = None

    def classes(self) -> np.ndarray:
        return (self.names >> np.uint64(64 - _CLASS_BITS)).view(np.int64)

    def with_runs_named(self, is_text_start: np.ndarray) -> "Level":
        is_start = run_start_mask(self.names) | is_text_start[self.bounds[:-1]]
        offsets = run_offsets(is_start)
        hashes = self.names[offsets[:-1]]
        lengths = np.diff(offsets)
        runs = np.flatnonzero(lengths > 1)
        hashes[runs] = mix64(
            hashes[runs] + lengths[runs].view(np.uint64) * HASH_MULTIPLIERS[1]
        )
        return Level(hashes, self.bounds[offsets], is_start)

    def with_pairs_named(
        self, is_text_start: np.ndarray, is_left_class: np.ndarray
    ) -> "Level":
        is_left = is_left_class[self.classes()]
        is_start = is_left | is_text_start[self.bounds[:-1]]
        is_start[1:] |= ~is_left[:-1]
        offsets = run_offsets(is_start)
        hashes = self.names[offsets[:-1]]
        pairs = np.flatnonzero(np.diff(offsets) > 1)
        hashes[pairs] = mix64(
            hashes[pairs] * HASH_MULTIPLIERS[0] + self.names[offsets[pairs] + 1]
        )
        return Level(hashes, self.bounds[offsets], is_start, is_left)

    def interior(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map ranges of the previous level to their first and last context-independent symbols at this level.

        The run at either end may extend outside the range. Likewise, a leading right symbol or a trailing left symbol
        may be paired with a neighbour outside the range.
        """
        parent = np.cumsum(self.begins) - 1
        if self.was_left is None:
            return parent[first] + 1, parent[last] - 1
        return parent[first] + ~self.was_left[first], parent[last] - self.was_left[last]


def iter_levels(words: Words, splits: Sequence[np.ndarray]) -> Iterator[Level]:
    """Yield the word level and its run compression, then a pair and a run compression for each alphabet split."""
    is_text_start = np.zeros(len(words) + 1, bool)
    is_text_start[words.offsets] = True
    yield (level := Level(words.hashes, np.arange(len(words) + 1)))
    yield (level := level.with_runs_named(is_text_start))
    for split in splits:
        yield (level := level.with_pairs_named(is_text_start, split))
        yield (level := level.with_runs_named(is_text_start))


def partition_alphabet(pair_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the left symbol classes.

    Uses a greedy cut that covers at least a quarter of the adjacent pairs whose classes differ.
    """
    weights = pair_counts + pair_counts.T
    side = np.zeros(len(pair_counts), np.int64)
    for symbol in np.argsort(-weights.sum(axis=1), kind="stable"):
        side[symbol] = -1 if weights[symbol] @ side > 0 else 1
    is_left = side > 0
    return (
        is_left
        if pair_counts[is_left][:, ~is_left].sum()
        >= pair_counts[~is_left][:, is_left].sum()
        else ~is_left
    )


def compute_core_hashes(
    words: Words, splits: Sequence[np.ndarray], window: int
) -> np.ndarray:
    """Hash each window's interior symbols at the highest level where they cover more than a third of the window."""
    first = words.windows(window)[0]
    last = first + window - 1
    active = np.arange(len(first))
    hashes = np.empty(len(first), np.uint64)
    for level in iter_levels(words, splits):
        if level.begins is not None:
            first, last = level.interior(first, last)
            remaining = np.flatnonzero(
                level.bounds[last + 1] - level.bounds[first] > window // 3
            )
            first = first[remaining]
            last = last[remaining]
            active = active[remaining]
        prefix_sums = np.cumulative_sum(level.names, include_initial=True)
        hashes[active] = prefix_sums[last + 1] - prefix_sums[first]
    return hashes


def _count_pairs(texts_df: DataFrame, splits: Sequence[np.ndarray]) -> np.ndarray:
    """Count adjacent pairs of symbol classes in one pass over the corpus."""

    def count_partition(batches):
        counts = np.zeros(_NUM_CLASSES**2, np.int64)
        for _, block in blocks(batches):
            *_, top_level = iter_levels(block.words(), splits)
            classes = top_level.classes()
            counts += np.bincount(
                classes[:-1] * _NUM_CLASSES + classes[1:], minlength=len(counts)
            )
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts_df.mapInArrow(count_partition, "pair long, count long")
        .groupBy("pair")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(_NUM_CLASSES**2, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(_NUM_CLASSES, _NUM_CLASSES)


def _cores(
    batches: Iterator[pa.RecordBatch],
    splits: Sequence[np.ndarray],
    window: int,
    stops: int,
) -> Iterator[np.ndarray]:
    """Yield each core's truncated hash with the span of consecutive windows that share it."""
    for batch, texts in blocks(batches):
        words = texts.words()
        hashes = compute_core_hashes(words, splits, window)
        offsets = words.windows(window)[1]
        row_idx = arrays.offsets_to_row_indices(offsets)
        bounds = run_offsets(run_start_mask(hashes, row_idx))
        run_starts = bounds[:-1]
        spans = Spans.at(
            batch,
            row_idx[run_starts],
            run_starts - offsets[row_idx[run_starts]],
            np.diff(bounds),
        )
        yield np.vstack(
            [_truncate_hashes(hashes[run_starts], stops).view(np.int64), spans.columns]
        )


def _truncate_hashes(names: np.ndarray, stops: int) -> np.ndarray:
    """Pack a 32-bit hash into the high bits and its partition id into the low bits.

    The partition id takes no space in that partition's payload, and a core only has to be distinguished from others
    in the same partition. About one in 10,000 collides regardless of corpus size, which adds a window to verify but
    does not change the result.
    """
    mixed = mix64(names)
    return (mixed & ~_PARTITION_MASK) | (mixed & _PARTITION_MASK) % np.uint64(stops)


def _num_verification_passes(candidates_df: DataFrame, n_words: int) -> int:
    """Return enough passes that each pass's fingerprints take no more space than one core per corpus word."""
    lengths = F.zip_with("starts", "ends", lambda start, end: end - start)
    n_windows = (
        candidates_df.select(F.explode(lengths).alias("length"))
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )
    return (
        ceil(_CORES_PER_FINGERPRINT * n_windows / max(n_words, n_windows))
        if n_windows
        else 1
    )


def _fingerprint_candidates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield each candidate window's fingerprint and word span."""
    for batch, texts in blocks(batches):
        words = texts.words()
        starts, ends = spans_in_block(batch, words.offsets)
        window_starts = arrays.concat_ranges(starts, ends - starts)
        row_idx = np.repeat(
            np.searchsorted(words.offsets, starts, "right") - 1, ends - starts
        )
        hash_halves = [
            words.window_hashes(window_starts, window, family).view(np.int64)
            for family in (0, 1)
        ]
        yield np.vstack(
            [
                *hash_halves,
                Spans.at(
                    batch, row_idx, window_starts - words.offsets[row_idx], window
                ).columns,
            ]
        )


@dataclass(frozen=True)
class _Windows:
    """A columnar batch of window occurrences: the hash columns, followed by the four `Spans` columns.

    An occurrence is reported as a duplicate if its hash appears in an earlier document.
    """

    columns: np.ndarray
    name_columns = 2

    @classmethod
    def loads(cls, chunks: Iterator[np.ndarray]) -> Iterator["_Windows"]:
        return (
            cls(np.hstack(batch))
            for batch in arrays.batch_by_size(
                chunks, OCCURRENCES_PER_BATCH, lambda chunk: chunk.shape[1]
            )
        )

    @classmethod
    def read(cls, payloads: Sequence[bytes]) -> "_Windows":
        return cls(
            np.hstack([unpack(payload, cls.name_columns + 4) for payload in payloads])
        )

    def keys(self) -> np.ndarray:
        return self.columns[0].view(np.uint64)

    def take(self, indices: np.ndarray) -> "_Windows":
        return type(self)(self.columns.take(indices, axis=1))

    def payload(self) -> bytes:
        return pack(self.columns)

    def thinned(self) -> tuple[Spans, "_Windows"]:
        hashes = self.columns[: self.name_columns]
        spans = Spans(self.columns[self.name_columns :])
        order = np.argsort(hashes[0])
        sorted_hashes = hashes.take(order, axis=1)
        if np.any(run_start_mask(*sorted_hashes) != run_start_mask(sorted_hashes[0])):
            sorted_hashes = hashes.take(order := np.lexsort(hashes), axis=1)
        group_offsets = run_offsets(run_start_mask(*sorted_hashes))
        ranks = spans.columns[0][order]
        min_ranks = reduce_over_runs(np.minimum, ranks, group_offsets)
        duplicate_idx = order[self._compared(ranks, group_offsets) > min_ranks]
        return spans.take(np.sort(duplicate_idx)), self.take(
            np.sort(order[ranks == min_ranks])
        )

    def repeats(self) -> Spans:
        return self.thinned()[0]

    def _compared(self, ranks: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
        return ranks


class _SharedCoreFinder(_Windows):
    """Reports every occurrence of a core hash shared by two documents, since verification needs both sides."""

    name_columns = 1

    def keys(self) -> np.ndarray:
        return super().keys() & _PARTITION_MASK

    def _compared(self, ranks: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
        return reduce_over_runs(np.maximum, ranks, group_offsets)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches):
        words = texts.words()
        starts, ends = spans_in_block(batch, words.offsets)
        text = _joined(
            words, np.flatnonzero(~arrays.spans_to_mask(starts, ends, len(words)))
        )
        removed = spans_by_row(starts, ends, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "removed": removed,
                "text": text,
            }
        )


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Join each text's kept words with spaces, reusing the byte after every word but the last as the separator."""
    offsets = np.searchsorted(kept, words.offsets)
    starts = words.starts[kept]
    ends = words.ends[kept] + 1
    data = words.data.copy()
    data[ends - 1] = ord(" ")
    ends[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
    sizes = arrays.row_sums(ends - starts, offsets)
    return arrays.to_binary_array(
        data[arrays.spans_to_mask(starts, ends, len(data))],
        arrays.counts_to_offsets(sizes),
    ).view(pa.string())
