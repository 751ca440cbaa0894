"""Shingle sets, MinHash signatures, and sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import exp, lgamma, log

import numpy as np

from txnrisk.llm import arrays
from txnrisk.llm.texts import Texts

# Only one byte of each MinHash value is stored, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and false negative bounds for near-duplicate detection.

    Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`. A pair
    exactly at the threshold shares no LSH band with probability at most `band_miss`. Signatures of `hashes` values are
    compared `batch` values at a time, and a pair is pruned once its posterior match probability is below `prune_miss`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    batch: int = 32
    band_miss: float = 1e-5
    prune_miss: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.hashes % self.batch
        ):
            raise ValueError(
                "Needs a threshold in (0, 1], shingles of a word or more, and whole batches of hashes"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest band width that satisfies `band_miss`, which gives the fewest candidate pairs."""
        widths = range(1, self.hashes + 1)
        return max(
            (
                w
                for w in widths
                if (1 - self.threshold**w) ** (self.hashes // w) <= self.band_miss
            ),
            default=1,
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_width

    def link_posteriors(self, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for 0 to `num_compared` matching hashes, under a uniform prior.

        The posterior of the hash match rate is a beta distribution, whose upper tail is a binomial sum.
        """
        rate = min(
            self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        trials = num_compared + 1
        log_coeffs = (
            lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
            for k in range(trials)
        )
        return np.cumsum(
            [
                exp(log_coeff + k * log(rate) + (trials - k) * log(1 - rate))
                for k, log_coeff in enumerate(log_coeffs)
            ]
        )

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to avoid being pruned."""
        hash_counts = range(self.batch, self.hashes + 1, self.batch)
        return [
            min(int(np.searchsorted(self.link_posteriors(n), self.prune_miss)), n)
            for n in hash_counts
        ]

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of signature pairs that pass the sequential test. Pruned pairs skip later batches."""
        candidates = np.arange(len(left))
        match_counts = np.zeros(len(left), np.int64)
        for batch_index, min_matches in enumerate(self.least_agreements):
            if not len(candidates):
                break
            batch = slice(batch_index * self.batch, (batch_index + 1) * self.batch)
            match_counts += (left[candidates, batch] == right[candidates, batch]).sum(
                axis=1
            )
            candidates = candidates[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
        return candidates

    def is_link(self, intersection_size, left_size, right_size):
        """Check the Jaccard threshold exactly, using integer arithmetic. Accepts arrays or Spark columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * ratio.denominator
            >= (left_size + right_size - intersection_size) * ratio.numerator
        )

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

        A text with too few words for a full shingle produces a single shingle of all its words.
        """
        words = texts.lowered().words()
        width = self.shingle_words
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        offsets = arrays.counts_to_offsets(counts)
        text_widths = np.minimum(words.counts, width)
        widths = np.repeat(text_widths, counts)
        shingles = np.empty(len(starts), np.uint64)
        for size in set(text_widths.tolist()):
            shingles[widths == size] = words.window_hashes(starts[widths == size], size)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_mask = arrays.run_start_mask(
            shingles, arrays.offsets_to_row_indices(offsets)
        )
        return shingles[distinct_mask], arrays.counts_to_offsets(
            arrays.row_sums(distinct_mask, offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature, with one byte for each of the `hashes` permutations."""
        multipliers = arrays.mix64(
            np.arange(1, self.hashes + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        values = shingles.astype(np.uint32) | np.uint32(1)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        minima = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures = np.zeros((len(non_empty), self.hashes), np.uint8)
        signatures[non_empty] = (
            arrays.mix64(np.array(minima, np.uint64)).astype(np.uint8).T
        )
        return signatures
