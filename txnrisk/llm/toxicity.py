"""Score texts for toxicity with a bag-of-subwords classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with the character n-grams
of Bojanowski et al. (2017). A word's embedding is the mean of its n-gram embeddings, so an unseen misspelling still
shares most of them. A text's word embeddings are mean-pooled and fed to a linear softmax layer, which is trained
jointly with the embeddings.

Mean pooling would dilute a few insults in a long text, so the softmax also receives a top-k pooled input: the mean of
the most toxic distinct words in the text's most toxic passage. Several insults in one passage therefore outweigh a
single false-positive word, however often it is repeated, and false positives do not accumulate over a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import arrays
from txnrisk.llm.corpus import broadcast_if_small, store, text_or_empty
from txnrisk.llm.texts import Texts, Words, block_slices

TOXICITY_THRESHOLD = 0.7

_BLOCK_BYTES = 1_000_000

# Subwords with less evidence than this would barely be updated in training, so they keep a zero embedding.
_NEGLIGIBLE_THRESHOLD = 0.001

# Sampling buckets (`draw`) are log-scaled, so the lowest hold single documents regardless of how many are labelled.
_DRAWS_PER_DOUBLING = 64


@dataclass(frozen=True)
class ToxicityConfig:
    """Model and training hyperparameters, and size limits for the labelled training sample."""

    gram_sizes: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    bucket_bits: int = 21
    dimensions: int = 8
    passage_words: int = 256
    worst_words: int = 8
    epochs: int = 80
    learning_rate: float = 0.2
    max_documents: int = 20_000
    max_bytes: int = 16_000_000


@dataclass(frozen=True)
class Bags:
    """Bag-of-subwords features: texts map to passages, passages to distinct word ids, and words to subword buckets.

    `shares` holds the frequency of each entry in `words` relative to the length of its text.
    """

    subwords: np.ndarray
    word_offsets: np.ndarray
    word_sizes: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    passage_offsets: np.ndarray
    text_offsets: np.ndarray
    worst_words: int

    @classmethod
    def of(cls, texts: Texts, config: ToxicityConfig) -> "Bags":
        """Featurize each text as equal-length passages. Texts shorter than `worst_words` are zero-padded."""
        words = texts.terms()
        word_ids, first_indices = arrays.first_seen(words.hashes)
        subwords, offsets = _hash_subwords(words, first_indices, config)
        num_passages = -(-words.counts // config.passage_words)
        text_idx = arrays.offsets_to_row_indices(arrays.counts_to_offsets(num_passages))
        passage_idx = arrays.concat_ranges(np.zeros_like(num_passages), num_passages)
        starts = (
            words.offsets[text_idx]
            + passage_idx * words.counts[text_idx] // num_passages[text_idx]
        )
        keys, counts = np.unique(
            arrays.offsets_to_row_indices(np.append(starts, len(words))) << 32
            | word_ids,
            return_counts=True,
        )
        frequencies = (
            counts / np.maximum(words.counts, config.worst_words)[text_idx][keys >> 32]
        )
        passage_fields = (
            keys & 0xFFFFFFFF,
            frequencies,
            np.searchsorted(keys >> 32, np.arange(len(starts) + 1)),
        )
        return cls(
            subwords,
            offsets,
            np.diff(offsets),
            *passage_fields,
            arrays.counts_to_offsets(num_passages),
            config.worst_words,
        )

    def averages(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's pooled score and the indices of its top-k words in `words`.

        The score is the mean of `values[0]` over the text plus the mean of `values[1]` over its top-k words. Both
        arrays hold one value per subword. Only words with a positive value qualify for the top k.
        """
        passage_idx = arrays.offsets_to_row_indices(self.passage_offsets)
        text_idx = arrays.offsets_to_row_indices(self.text_offsets)
        mean_scores, top_k_scores = map(self._of_words, values)
        top_k = _top_k_per_group(top_k_scores, passage_idx, self.worst_words)
        top_passages = _top_k_per_group(
            np.bincount(passage_idx[top_k], top_k_scores[top_k], len(text_idx)),
            text_idx,
            1,
        )
        top_k = top_k[np.isin(passage_idx[top_k], top_passages)]
        contributions = mean_scores * self.shares
        contributions[top_k] += top_k_scores[top_k] / self.worst_words
        return (
            arrays.row_sums(
                contributions, self.passage_offsets[self.text_offsets], np.float64
            ),
            top_k,
        )

    def gradients(
        self, errors: np.ndarray, top_k: np.ndarray, subword_count: int
    ) -> np.ndarray:
        """Compute the gradient of `errors @ averages` with respect to the two values of each subword."""
        errors = errors.repeat(np.diff(self.passage_offsets[self.text_offsets]))
        counts = np.diff(self.word_offsets)
        mean_terms = (self.words, errors * self.shares)
        top_k_terms = (self.words[top_k], errors[top_k] / self.worst_words)
        word_grads = (
            np.bincount(*terms, len(self.word_sizes)) / self.word_sizes
            for terms in (mean_terms, top_k_terms)
        )
        return np.array(
            [
                np.bincount(self.subwords, grad.repeat(counts), subword_count)
                for grad in word_grads
            ]
        )

    def of_each_text(self) -> Iterator[np.ndarray]:
        """Yield the subwords of each text's distinct words."""
        for start, end in pairwise(self.passage_offsets[self.text_offsets]):
            starts = self.word_offsets[words := self.words[start:end]]
            yield self.subwords[
                arrays.concat_ranges(starts, self.word_offsets[words + 1] - starts)
            ]

    def renumbered(self, bucket_index: np.ndarray) -> "Bags":
        """Remap subword ids through `bucket_index`. Subwords mapped to -1 have a zero embedding and are dropped."""
        subwords = bucket_index[self.subwords]
        subword_counts = arrays.row_sums(subwords >= 0, self.word_offsets)
        has_subwords = subword_counts[self.words] > 0
        return replace(
            self,
            subwords=subwords[subwords >= 0],
            word_offsets=arrays.counts_to_offsets(subword_counts),
            words=self.words[has_subwords],
            shares=self.shares[has_subwords],
            passage_offsets=arrays.counts_to_offsets(
                arrays.row_sums(has_subwords, self.passage_offsets)
            ),
        )

    def _of_words(self, values: np.ndarray) -> np.ndarray:
        sums = arrays.row_sums(
            values.take(self.subwords), self.word_offsets, np.float64
        )
        return (sums / self.word_sizes).take(self.words)

    @property
    def has_words(self) -> np.ndarray:
        return np.diff(self.text_offsets) > 0


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings of the selected subword `buckets`, with softmax `weights[class, pooling]` and `biases[class]`."""

    settings: ToxicityConfig
    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score in [0, 1] for each text. Null texts and texts without words score 0."""
        # The logits are linear in the pooled embedding, so they can be computed per subword before pooling.
        margins = (self.weights[1] - self.weights[0]) @ self.vectors.T
        scores = np.zeros(len(texts))
        bucket_index = _build_bucket_index(self.buckets, self.settings)
        for rows in block_slices(texts, _BLOCK_BYTES):
            bags = Bags.of(Texts.of(texts[rows]), self.settings).renumbered(
                bucket_index
            )
            scores[rows] = (
                _softmax(bags.averages(margins)[0], self.biases) * bags.has_words
            )
        return scores

    def score(self, text: Column) -> Column:
        return F.arrow_udf(lambda texts: pa.array(self.scores(texts)), "double")(text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train the classifier on the documents that have a row in `labels` (`doc_id`, `toxic` as 0 or 1).

    Whole texts are sampled deterministically by hash, up to `max_documents` and `max_bytes`. Null ids and null labels
    are ignored. Identical texts are deduplicated, and treated as toxic if their labels conflict. If the sample is
    missing a class or has no discriminative features, every text with words scores 0.5.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    texts = docs.select("doc_id", text_or_empty())
    sizes = texts.select("doc_id", F.octet_length("text").alias("bytes")).join(
        doc_labels, "doc_id"
    )
    sample_bucket = F.floor(
        F.log2(F.shiftrightunsigned(F.xxhash64("doc_id"), 2) + 1) * _DRAWS_PER_DOUBLING
    )
    candidates = store(sizes.withColumn("draw", sample_bucket))
    sampled_labels = (
        candidates.filter(_build_sample_filter(candidates, config))
        .select("doc_id", "toxic")
        .distinct()
    )
    sample = (
        texts.join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic") > 0)
    )
    sample_texts, is_toxic = sample.orderBy(F.xxhash64("text")).toArrow().columns
    return fit(sample_texts.combine_chunks(), is_toxic.to_numpy(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per input row, with `doc_id` passed through and the toxicity `score` of the full text.

    Null texts and texts without words score 0. No other columns are read.
    """
    return docs.select("doc_id", model.score(text_or_empty()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def fit(
    texts: pa.Array, is_toxic: np.ndarray, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Jointly train the subword embeddings and softmax layer with full-batch Adam on the cross-entropy loss.

    A text has thousands of subwords but only one label, so an unconstrained model would overfit. Each embedding's
    initial value and learning rate are therefore scaled by the evidence that its subword is more common in toxic texts.
    """

    # Holding all subwords would take ten times the sample's size, so make two passes and keep only the selected ones.
    def iter_batches() -> Iterator[tuple[Bags, np.ndarray]]:
        for rows in block_slices(texts, _BLOCK_BYTES):
            yield Bags.of(Texts.of(texts[rows]), config), is_toxic[rows]

    evidence = _weighted_log_ratios(iter_batches(), 2**config.bucket_bits)
    buckets = np.flatnonzero(evidence > _NEGLIGIBLE_THRESHOLD)
    bucket_index = _build_bucket_index(buckets, config)
    scales = evidence[buckets, None]
    lr = config.learning_rate
    batches = [
        (bags.renumbered(bucket_index), labels) for bags, labels in iter_batches()
    ]

    embeddings = scales * np.random.default_rng(0).uniform(
        0.5, 1.5, (len(buckets), config.dimensions)
    )
    init_weight = config.worst_words / config.dimensions
    weights = np.multiply.outer(
        [-init_weight, init_weight], np.ones((2, config.dimensions))
    )
    biases = np.array([2.0, -2.0]) if len(buckets) else np.zeros(2)
    # The full-text mean is much smaller than the top-k mean, so its weights use a higher learning rate.
    weight_optimizer = _AdamOptimizer(weights, lr * np.array([[25], [1]]))
    embedding_optimizer = _AdamOptimizer(embeddings, lr * scales)
    bias_optimizer = _AdamOptimizer(biases, lr)
    for _ in range(config.epochs if len(buckets) else 0):
        weight_diff = weights[1] - weights[0]
        margins = weight_diff @ embeddings.T
        subword_grads = np.zeros((2, len(buckets)))
        total_error = 0.0
        for bags, labels in batches:
            pooled, top_k = bags.averages(margins)
            errors = (_softmax(pooled, biases) - labels) * bags.has_words
            subword_grads += bags.gradients(errors, top_k, len(buckets))
            total_error += errors.sum()
        weight_optimizer.descend(np.multiply.outer([-1, 1], subword_grads @ embeddings))
        embedding_optimizer.descend(subword_grads.T @ weight_diff)
        bias_optimizer.descend(np.array([-total_error, total_error]))
    return ToxicityModel(config, buckets, embeddings, weights, biases)


def _top_k_per_group(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` largest positive values in each group, breaking ties by lowest index."""
    order = np.flatnonzero(values > 0)
    order = order[np.lexsort((-values[order], groups[order]))]
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < count
    ]


def _build_bucket_index(buckets: np.ndarray, config: ToxicityConfig) -> np.ndarray:
    """Map every hash bucket to its position in `buckets`, or -1 if absent."""
    bucket_index = np.full(2**config.bucket_bits, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _weighted_log_ratios(
    batches: Iterator[tuple[Bags, np.ndarray]], buckets: int
) -> np.ndarray:
    """Compute each subword's toxic-to-clean log rate ratio, weighted by the probability it is not due to chance."""
    counts = np.zeros((2, buckets), np.int32)
    for bags, labels in batches:
        for subwords, is_toxic in zip(bags.of_each_text(), labels, strict=True):
            counts[int(is_toxic)][subwords] += 1
    evidence = np.zeros(buckets, np.float32)
    totals = counts.sum(axis=1, keepdims=True)
    if totals.all():
        seen = np.flatnonzero(counts[1])
        observed = counts[:, seen]
        priors = totals / totals.sum()
        clean_log_rate, toxic_log_rate = np.log(observed / priors + 1)
        log_likelihood_ratio = (
            observed * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * priors))
        ).sum(axis=0)
        evidence[seen] = (toxic_log_rate - clean_log_rate) / (
            1 + len(seen) * np.exp(-log_likelihood_ratio)
        )
    return evidence


class _AdamOptimizer:
    """In-place Adam optimizer. An epsilon of 1 prevents near-zero gradients from producing full-size steps."""

    def __init__(self, params: np.ndarray, learning_rates: np.ndarray | float):
        self._values = params
        self._rates = learning_rates
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.1 * (gradient * gradient - self._square)
        first_moment = self._mean / (1 - 0.8**self._steps)
        second_moment = self._square / (1 - 0.9**self._steps)
        self._values -= self._rates * first_moment / (np.sqrt(second_moment) + 1)


def _softmax(margins: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """Return the toxic class probability, where `margins` is the toxic logit minus the clean logit before biases."""
    return 0.5 + 0.5 * np.tanh(0.5 * (margins + biases[1] - biases[0]))


def _hash_subwords(
    words: Words, indices: np.ndarray, config: ToxicityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hash buckets and offsets for the selected words, lowercased and padded with spaces."""
    sizes = words.ends[indices] - words.starts[indices] + 1
    word_bytes = words.data[arrays.concat_ranges(words.starts[indices], sizes)]
    word_bytes[np.cumsum(sizes) - 1] = ord(" ")
    joined = " " + word_bytes.tobytes().decode(errors="replace").lower()
    code_points = np.frombuffer(
        (joined + "\0" * max(config.gram_sizes)).encode("utf-32-le"), np.uint32
    )
    spaces = np.flatnonzero(code_points == ord(" "))
    count = len(joined) - 1
    max_sizes = np.repeat(spaces[1:], np.diff(spaces)) - np.arange(count) + 1

    hashes, ngrams = np.zeros(count, np.uint64), []
    for size in range(1, max(config.gram_sizes) + 1):
        hashes += code_points[size - 1 :][:count]
        hashes *= arrays.HASH_MULTIPLIERS[0]
        if size in config.gram_sizes:
            ngrams.append(
                (hashes >> np.uint64(64 - config.bucket_bits)).astype(np.int32)
            )
    is_valid = np.column_stack(
        [max_sizes >= size for size in sorted(config.gram_sizes)]
    )
    counts = sum(
        np.maximum(np.diff(spaces) + 2 - size, 0) for size in config.gram_sizes
    )
    return np.column_stack(ngrams)[is_valid], arrays.counts_to_offsets(counts)


def _build_sample_filter(candidates: DataFrame, config: ToxicityConfig) -> Column:
    """Build a filter for the lowest sampling buckets that fit the limits, skipping any that exceed them alone."""
    totals = (
        candidates.groupBy("draw")
        .agg(F.count("*"), F.sum("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    bucket_ids, doc_counts, sizes = (column.to_numpy() for column in totals.columns)
    eligible = (doc_counts <= config.max_documents) & (sizes <= config.max_bytes)
    over_limit = (np.cumsum(doc_counts * eligible) > config.max_documents) | (
        np.cumsum(sizes * eligible) > config.max_bytes
    )
    cutoff = int(bucket_ids[over_limit].min(initial=64 * _DRAWS_PER_DOUBLING))
    return (F.col("draw") < cutoff) & ~F.col("draw").isin(
        bucket_ids[~eligible & (bucket_ids < cutoff)].tolist()
    )
