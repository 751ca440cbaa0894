"""Detect benchmark items in documents, including near matches that differ in case, punctuation or a few words.

Items are bucketed by length. For each bucket, a window close to the item length slides over every text, and its
SimHash is looked up in a multi-index of the items' windows. Items are indexed at every offset, so an exact match is
always found. Each candidate is then verified against the exact weighted shingles of the item-sized span around it.

The benchmark is broadcast in shards of bounded size, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import arrays, simhash
from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.texts import Texts, Words, block_slices

# Number of feature hashing buckets for words. Each has a weight and 64 random signs.
_FEATURES = 2**14
_SLICE_WORDS = 2**14
_MATCH_TYPE = pa.struct({"item_id": pa.int64(), "similarity": pa.float64()})


@dataclass(frozen=True)
class Matching:
    """Criteria for matching a text span to a benchmark item.

    The span's fingerprint must be within Hamming distance `radius` of the item's, and the span must contain at least
    `threshold` of the total weight of the item's distinct shingles. Shingles shared by more items in a shard get lower
    weights. An item shorter than `shingle_words` is a single shingle, and items shorter than `min_item_words` are
    skipped as too generic. Each shard holds about `shard_bytes` of items. Lookup time grows with the number of items
    and with every four bits of radius.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    min_item_words: int = 5
    shard_bytes: int = 500_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return one row per input row with `doc_id` and `matches`, the `item_id` and `similarity` of each matched item.

    `benchmark` must have `item_id` and `text`. Matching ignores ASCII punctuation and case. Matches are sorted by
    `item_id`; items with identical text all match, and duplicate item rows count once. Null texts in either table and
    an empty benchmark produce no matches. IDs are only passed through, so they may be null. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        F.sort_array(_build_matches_column(benchmark, config)).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, keeping all columns."""
    return docs.filter(F.size(_build_matches_column(benchmark, config)) == 0)


def _build_matches_column(benchmark: DataFrame, config: Matching) -> Column:
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty()).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_shards = ceil(total_bytes / config.shard_bytes)
    sc = benchmark.sparkSession.sparkContext
    shard_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    broadcast_shards = [
        sc.broadcast(items.filter(shard_col == shard_id).toArrow())
        for shard_id in range(n_shards)
    ]

    def find_matches(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for shard in broadcast_shards:
            index = ItemIndex(shard.value, config)
            for row_slice in block_slices(texts):
                for row, item_id, similarity in index.matches(
                    Texts.of(texts[row_slice]).terms()
                ):
                    matches[row_slice.start + row].append((item_id, similarity))
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    return F.arrow_udf(
        find_matches, "array<struct<item_id: long, similarity: double>>"
    )(text_or_empty())


class ItemIndex:
    """Index of one benchmark shard: window fingerprints grouped by window size, and each item's weighted shingles."""

    def __init__(self, items: pa.Table, config: Matching):
        words = Texts.of(items["text"].combine_chunks()).terms()
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._lengths = words.counts.tolist()
        eligible = [
            item
            for item, length in enumerate(self._lengths)
            if length >= max(config.min_item_words, 1)
        ]
        features = _hash_features(words)
        self._votes = _weighted_votes(features, words)

        by_size = {}
        for item in eligible:
            item_features = features[words.offsets[item] : words.offsets[item + 1]]
            size = simhash.window_size(len(item_features))
            sums = np.cumulative_sum(
                self._votes[item_features],
                axis=0,
                dtype=self._votes.dtype,
                include_initial=True,
            )
            fingerprints, sources = by_size.setdefault(size, ([], []))
            fingerprints.append(
                simhash.votes_to_fingerprints(sums[size:] - sums[:-size])
            )
            sources += ((item, offset) for offset in range(len(fingerprints[-1])))
        self._indexes = {
            size: simhash.HammingIndex(np.hstack(fp), config.radius)
            for size, (fp, _) in by_size.items()
        }
        self._sources = {size: sources for size, (_, sources) in by_size.items()}

        shingles = {
            item: np.unique(
                self._shingles(words, *words.offsets[item : item + 2], item)
            )
            for item in eligible
        }
        vocab, doc_freqs = np.unique(
            np.hstack([np.empty(0, np.uint64), *shingles.values()]), return_counts=True
        )
        idf = np.log1p(len(eligible) / doc_freqs)
        self._weighted = {
            item: (hashes, idf[np.searchsorted(vocab, hashes)])
            for item, hashes in shingles.items()
        }

    def matches(self, words: Words) -> Iterator[tuple[int, int | None, float]]:
        """Yield (row, item ID, best similarity) for each verified match in a block of texts."""
        best = {}
        for row, item, start in set(self._candidates(words)):
            if best.get((row, item), 0) < 1:
                best[row, item] = max(
                    best.get((row, item), 0), self._similarity(words, row, item, start)
                )
        for (row, item), similarity in best.items():
            if similarity >= self._matching.threshold:
                yield row, self._ids[item], similarity

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item index, starting word offset within the row) for each candidate match.

        Each text is aligned to a multiple of the largest stride and followed by padding, so its candidates do not
        depend on the other texts in the block.
        """
        if not self._indexes:
            return
        max_window = max(self._indexes)
        stride = simhash.window_stride(max_window)
        row_offsets = arrays.counts_to_offsets(
            -(-(words.counts + max_window // 2) // stride) * stride
        )
        padded_features = np.full(row_offsets[-1], _FEATURES)
        padded_features[arrays.concat_ranges(row_offsets[:-1], words.counts)] = (
            _hash_features(words)
        )
        chunk_size = max(_SLICE_WORDS, stride)
        for chunk_start in range(0, len(padded_features), chunk_size):
            votes = self._votes.take(
                padded_features[chunk_start : chunk_start + chunk_size + max_window],
                axis=0,
            )
            for size, fingerprints in simhash.sliding_fingerprints(
                votes, self._indexes
            ):
                for window, hit in set(self._indexes[size].search(fingerprints)):
                    pos = chunk_start + window * simhash.window_stride(size)
                    row, (item, offset) = (
                        int(row_offsets.searchsorted(pos, "right")) - 1,
                        self._sources[size][hit],
                    )
                    if pos + size <= row_offsets[row + 1]:
                        yield row, item, pos - int(row_offsets[row]) - offset

    def _similarity(self, words: Words, row: int, item: int, start: int) -> float:
        """Return the fraction of the item's shingle weight contained in the span at `start`.

        The span is widened by half the item's length to allow for inserted or deleted words.
        """
        length, (row_start, row_end) = self._lengths[item], words.offsets[row : row + 2]
        span = max(row_start, row_start + start - length // 4), min(
            row_end, row_start + start + length + length // 4
        )
        item_shingles, weights = self._weighted[item]
        is_matched = (
            arrays.lookup_sorted(
                np.sort(self._shingles(words, *span, item)), item_shingles
            )
            >= 0
        )
        return float(weights[is_matched].sum() / weights.sum())

    def _shingles(self, words: Words, start: int, end: int, item: int) -> np.ndarray:
        width = min(self._matching.shingle_words, self._lengths[item])
        return words.window_hashes(np.arange(start, end - width + 1), width)


def _hash_features(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(_FEATURES)).view(np.int64)


def _weighted_votes(features: np.ndarray, words: Words) -> np.ndarray:
    """Return 64 SimHash votes per feature, plus a final row of zeros for padding.

    Words that are frequent in the items get one third of the normal weight.
    """
    random_bytes = arrays.mix64(np.arange(1, _FEATURES + 2, dtype=np.uint64)).view(
        np.uint8
    )
    signs = 2 * np.unpackbits(random_bytes).reshape(-1, 64).astype(np.int8) - 1
    is_common = np.bincount(features, minlength=_FEATURES) > 2 + len(features) / 200
    vote_dtype = np.min_scalar_type(-3 * int(words.counts.max(initial=0)) - 1)
    return (signs * np.append(np.where(is_common, 1, 3), 0)[:, None]).astype(vote_dtype)
