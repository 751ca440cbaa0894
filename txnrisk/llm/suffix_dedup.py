"""Deduplicate byte substrings across documents using a distributed merge sort of suffixes.

1. Each substring of the target length selects a minimizer: of the suffixes starting in it, the one whose 16-byte
   prefix has the lowest hash. Equal substrings select the same minimizer, so sorting only those suffixes (one in 18
   for 50 bytes) misses no duplicates.
2. Each task sorts its suffixes into runs, which are front-coded and shuffled. Suffixes with equal prefixes go to the
   same partition, so each partition receives one section of the sparse suffix array.
3. Loser trees merge each partition's runs without recomparing known prefixes, and yield the longest common prefix
   (LCP) lengths.
4. LCP intervals, combined with the few bytes before each suffix, identify exactly which substrings are duplicates.

Bytes are compared, not hashes, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import arrays
from txnrisk.llm.corpus import ROW_KEY, with_compact_row_key, text_bytes
from txnrisk.llm.exchange import (
    ShufflePlan,
    Spans,
    find_spans,
    plan_shuffle,
    spans_by_row,
    spans_in_block,
)
from txnrisk.llm.suffix_runs import PREFIX_BYTES, SuffixRun, hash_prefixes
from txnrisk.llm.texts import Texts, blocks

# Approximate number of suffixes a task holds in memory at a time when sorting or merging.
SUFFIXES_PER_RUN = 200_000

# Maximum size of the hot prefix list that is sent to every task.
MAX_HOT_PREFIXES = 2**20

_SLICE_BYTES = 2**16
# A fast compression level can shrink repetitive text to this fraction of its size, but not ordinary prose.
_REPETITION_THRESHOLD = 0.3
_POSITION_MASK = np.uint64(2**24 - 1)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    route: ShufflePlan | None = None,
    crowded_above: int = SUFFIXES_PER_RUN // 2,
    sample_share: float = 0.01,
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans as UTF-8 byte offsets, and the
    `kept` bytes, which may not be valid UTF-8. A null text is treated as empty, and nothing is removed from a text
    shorter than `length`. Null ids sort last. Rows with the same id are not deduplicated against each other. Other
    columns are ignored.

    The last three arguments only affect partitioning. To limit skew, a prefix with more than `crowded_above` distinct
    contexts, as estimated from a `sample_share` fraction of the documents, is spread across all partitions.
    """
    if length <= PREFIX_BYTES:
        raise ValueError(f"length must be above {PREFIX_BYTES}")
    keyed_df = with_compact_row_key(docs)
    texts_df = keyed_df.select(*ROW_KEY, "text")
    hot_prefixes = _find_hot_prefixes(
        texts_df.sample(sample_share, seed=1), length, crowded_above * sample_share
    )
    minimizer_density = 2 / (length - PREFIX_BYTES + 2)
    route = route or plan_shuffle(
        docs.sparkSession, text_bytes(docs) * minimizer_density / SUFFIXES_PER_RUN
    )

    def build_sorted_runs(batches):
        return map(
            SuffixRun.sort,
            arrays.batch_by_size(
                _iter_suffix_runs(batches, length, hot_prefixes), SUFFIXES_PER_RUN
            ),
        )

    duplicates_df = find_spans(
        texts_df, build_sorted_runs, partial(SuffixRun.merge, length), route
    )
    joined_df = keyed_df.join(duplicates_df, ROW_KEY, "left").select(
        F.col("doc_id").cast("long"), "text", "starts", "ends"
    )
    return joined_df.mapInArrow(partial(_remove_spans, length), _RESULT_SCHEMA)


def _find_hot_prefixes(
    sample_df: DataFrame, length: int, threshold: float
) -> np.ndarray:
    def hash_contexts(batches):
        for run in _iter_suffix_runs(batches, length, np.empty(0, np.uint64)):
            yield pa.record_batch(
                {
                    "head": run.heads().view(np.int64),
                    "content": run.contents().view(np.int64),
                }
            )

    counts_df = (
        sample_df.mapInArrow(hash_contexts, "head long, content long")
        .distinct()
        .groupBy("head")
        .count()
    )
    hot_df = (
        counts_df.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"), "head")
        .limit(MAX_HOT_PREFIXES)
    )
    return np.sort(hot_df.toArrow()["head"].to_numpy().view(np.uint64))


def _iter_suffix_runs(
    batches: Iterator[pa.RecordBatch], length: int, hot_prefixes: np.ndarray
) -> Iterator[SuffixRun]:
    """Yield unsorted runs of minimizer suffixes, one bounded slice of a block at a time regardless of text length."""
    lookback = length - PREFIX_BYTES
    for batch, texts in blocks(batches):
        padded = np.pad(texts.data, (lookback, length))
        contexts = sliding_window_view(padded, lookback + length)
        is_start = _string_starts(texts, length)
        for offset in range(0, len(is_start), _SLICE_BYTES):
            slice_mask = is_start[offset : offset + _SLICE_BYTES]
            positions, *metadata = _select_minimizers(
                padded[lookback + offset :][: len(slice_mask) + length - 1],
                slice_mask,
                length,
                hot_prefixes,
            )
            positions += offset
            row_idx = np.searchsorted(texts.offsets, positions, "right") - 1
            locations = Spans.at(
                batch, row_idx, positions - texts.offsets[row_idx], length
            ).columns[:3]
            yield SuffixRun.cut_out(
                length, contexts[positions], np.vstack([locations, *metadata])
            )


def _string_starts(texts: Texts, length: int) -> np.ndarray:
    """Return a mask of the start positions of substrings to check for duplicates."""
    text_starts = texts.offsets[:-1]
    is_start = arrays.spans_to_mask(
        text_starts,
        text_starts + np.maximum(texts.sizes - length + 1, 0),
        len(texts.data),
    )
    for section, first_occurrence in _find_repetitive_sections(texts, length):
        is_start[section] = first_occurrence == np.arange(len(first_occurrence))
    return is_start


def _find_repetitive_sections(
    texts: Texts, length: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each repetitive section of a text with the index of each substring's first occurrence in that section.

    This avoids skew: a million dashes would send a million identical suffixes to one partition. Only the first
    occurrence of each substring is checked, and its result is later propagated to the others.
    """
    compressor = zstandard.ZstdCompressor(level=-50)
    for text_start, text_end in zip(
        texts.offsets[:-1].tolist(), (texts.offsets[1:] - length).tolist(), strict=True
    ):
        for start in range(text_start, text_end, _SLICE_BYTES):
            end = min(start + _SLICE_BYTES, text_end)
            data = texts.data[start : end + length - 1]
            if len(compressor.compress(data)) < _REPETITION_THRESHOLD * len(data):
                substrings = pa.py_buffer(sliding_window_view(data, length).copy())
                substrings = pa.Array.from_buffers(
                    pa.binary(length), end - start, [None, substrings]
                )
                substring_ids, first_idx = arrays.first_seen(
                    substrings.dictionary_encode().indices.to_numpy()
                )
                yield slice(start, end), first_idx[substring_ids]


def _select_minimizers(
    data: np.ndarray, is_start: np.ndarray, length: int, hot_prefixes: np.ndarray
) -> np.ndarray:
    """Return each minimizer's position, how many bytes its substrings cover before and from it, and a hot prefix flag.

    A substring whose minimizer has a hot prefix uses its own start instead, and is partitioned by its full contents.
    """
    uint64_windows = arrays.sliding_byte_view(data, "<u8").copy()
    prefix_hashes = hash_prefixes(uint64_windows[:-8], uint64_windows[8:])
    sort_keys = prefix_hashes & ~_POSITION_MASK | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(sort_keys, length - PREFIX_BYTES + 1)
    bounds = arrays.run_offsets(arrays.run_start_mask(minimizers, is_start))
    starts, counts = bounds[:-1], np.diff(bounds)
    starts, counts = starts[is_start[starts]], counts[is_start[starts]]
    positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)

    is_hot = arrays.lookup_sorted(hot_prefixes, prefix_hashes[positions]) >= 0
    entries = np.stack(
        [
            positions,
            positions - starts,
            starts + counts - 1 + length - positions,
            is_hot,
        ]
    )
    hot_entries = np.stack(
        np.broadcast_arrays(
            arrays.concat_ranges(starts[is_hot], counts[is_hot]), 0, length, 1
        )
    )
    return np.hstack([entries[:, ~is_hot], hot_entries])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _remove_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches):
        is_duplicate = arrays.spans_to_mask(
            *spans_in_block(batch, texts.offsets), len(texts.data)
        )
        for section, first_occurrence in _find_repetitive_sections(texts, length):
            is_duplicate[section] = is_duplicate[section][first_occurrence]
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        starts, ends = arrays.merge_spans(edges[::2], edges[1::2] + length - 1)
        keep_mask = ~arrays.spans_to_mask(starts, ends, len(texts.data))
        keep_mask[texts.offsets[1:] - 1] = False
        sizes = texts.sizes - arrays.row_sums(
            ends - starts, np.searchsorted(starts, texts.offsets)
        )
        kept_bytes = arrays.to_binary_array(
            texts.data[keep_mask], arrays.counts_to_offsets(sizes)
        )
        removed = spans_by_row(starts, ends, texts.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "removed": removed,
                "kept": kept_bytes,
            }
        )
