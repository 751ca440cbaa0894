"""Score documents by their probability under a log-bilinear language model trained on the corpus.

A token is an ASCII-lowercased word or the end-of-text marker. The network predicts a symbol: the token itself if it
is frequent, otherwise the group of tokens its prefix hashes to. Within a group, probability is split by corpus counts
with add-one smoothing, plus one count for all unseen tokens. The product is a distribution over the whole vocabulary,
regardless of its size.

Counting and training use every training token. Tasks train model replicas on their partitions, and Spark averages
the replicas after each round. Only the counts of the most frequent tokens are sent to the tasks; the rest are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import arrays
from txnrisk.llm.corpus import store, text_or_empty
from txnrisk.llm.log_bilinear import LogBilinear, Trainer
from txnrisk.llm.texts import Texts, blocks

_END_TOKEN = 0
_AVERAGED_SLICES = 64
_SHUFFLED_BYTES = 2_000_000
_SCORED_SCHEMA = "doc_id long, n_tokens long, n_listed long, log_counts double, log_shares double, rare array<long>"


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters."""

    context: int = 3
    dimensions: int = 16
    # Number of tokens with their own input embedding, and of groups for the rest, hashed by their last three bytes.
    input_tokens: int = 7168
    input_groups: int = 1024
    # Number of tokens predicted directly, and of groups for the rest, hashed by their first two bytes.
    output_tokens: int = 192
    output_groups: int = 192
    # Maximum number of token counts sent to each task.
    sent_counts: int = 500_000
    noise_draws: int = 16
    batch_tokens: int = 4096
    learning_rate: float = 0.1
    # Each round uses a disjoint subset of the documents and trains at most `copies` replicas in parallel.
    rounds: int = 3
    copies: int = 4096


@dataclass(frozen=True)
class Tokens:
    """A tokenized block: hashes of each token, its prefix and its suffix, plus the token offsets of each text."""

    hashes: np.ndarray
    beginnings: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        words = texts.lowered().words()
        lengths = words.ends - words.starts
        text_ends = words.offsets[1:]
        prefix_lengths = np.minimum(lengths, 2)
        suffix_lengths = np.minimum(lengths, 3)
        affixes = (
            words.read(words.starts, prefix_lengths),
            words.read(words.ends - suffix_lengths, suffix_lengths),
        )
        columns = [
            words.hashes,
            *(affix * arrays.HASH_MULTIPLIERS[0] >> np.uint64(32) for affix in affixes),
        ]
        offsets = words.offsets + np.arange(len(texts) + 1)
        return cls(
            *(
                np.insert(column.view(np.int64), text_ends, _END_TOKEN)
                for column in columns
            ),
            offsets,
        )


def _hash_to_group(affix_hashes: np.ndarray, n_groups: int) -> np.ndarray:
    return affix_hashes * n_groups >> 32


@dataclass(frozen=True)
class Vocabulary:
    """The top tokens in descending frequency order, with their counts and the smoothed count of each symbol."""

    shape: ModelConfig
    hashes: np.ndarray
    counts: np.ndarray
    symbol_mass: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def encode(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if out of vocabulary), context input IDs and output symbol."""
        shape = self.shape
        ranks = self._index.get_indexer(tokens.hashes)

        def assign_ids(
            limit: int, affix_hashes: np.ndarray, n_groups: int
        ) -> np.ndarray:
            return np.where(
                (ranks >= 0) & (ranks < limit),
                n_groups + ranks,
                _hash_to_group(affix_hashes, n_groups),
            )

        # Input ID 0 is the padding before the start of a text.
        padded_positions = (
            np.arange(len(ranks))
            + (arrays.offsets_to_row_indices(tokens.offsets) + 1) * shape.context
        )
        input_ids = np.zeros(len(ranks) + len(tokens.offsets) * shape.context, np.int64)
        input_ids[padded_positions] = 1 + assign_ids(
            shape.input_tokens, tokens.endings, shape.input_groups
        )
        contexts = np.stack(
            [input_ids[padded_positions - lag] for lag in range(1, shape.context + 1)]
        )
        return (
            ranks,
            contexts,
            assign_ids(shape.output_tokens, tokens.beginnings, shape.output_groups),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary, per-token `counts` table, and total and distinct training token counts."""

    network: LogBilinear
    vocabulary: Vocabulary
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, shape: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train a model on the full `text` of every row. Null texts are treated as empty, and duplicates count each time.

    No other column is read. If the input is empty, all token groups are equally likely.
    """
    texts = docs.select(text_or_empty())
    partial_counts = texts.mapInArrow(
        partial(_count_tokens, shape), "token long, group long, count long"
    )
    counts = store(
        partial_counts.groupBy("token").agg(
            F.min("group").alias("group"), F.sum("count").alias("count")
        )
    )
    groups, group_totals, group_sizes = _collect_numpy_columns(
        counts.groupBy("group").agg(F.sum("count"), F.count("*"))
    )
    top_hashes, top_groups, top_counts = _collect_numpy_columns(
        _get_top_tokens(counts, shape.sent_counts)
    )

    token_mass = top_counts[: shape.output_tokens] + 1
    group_mass = np.ones(shape.output_groups, np.int64)
    group_mass[groups] += group_totals + group_sizes
    np.subtract.at(group_mass, top_groups[: shape.output_tokens], token_mass)
    symbol_mass = np.append(group_mass, token_mass)
    vocabulary = Vocabulary(shape, top_hashes, top_counts, symbol_mass)

    n_inputs = 1 + shape.input_groups + shape.input_tokens
    network = LogBilinear.untrained(
        n_inputs, symbol_mass / symbol_mass.sum(), shape.context, shape.dimensions
    )
    embedded_slice = slice(max(shape.input_tokens, shape.output_tokens))
    train_vocabulary = Vocabulary(
        shape, top_hashes[embedded_slice], top_counts[embedded_slice], symbol_mass
    )
    for round_index in range(shape.rounds):
        round_texts = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(shape.rounds)) == round_index
        )
        network = _train_round(
            round_texts.coalesce(shape.copies), network, train_vocabulary, round_index
        )
    return LanguageModel(
        network,
        vocabulary,
        counts.drop("group"),
        int(group_totals.sum()),
        int(group_sizes.sum()),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row with `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score`.

    `score` is the log10 probability of the whole text under the model, and `base_score` is the same under an add-one
    smoothed unigram baseline. A null or empty text is a single end token. IDs are only passed through, so they may be
    null or duplicated. Other columns are ignored.
    """
    scorer = partial(_score_blocks, model.network, model.vocabulary)
    scored = docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        scorer, _SCORED_SCHEMA
    )
    scored = store(scored.withColumn("number", F.monotonically_increasing_id()))
    rare_tokens = scored.select("number", F.explode("rare").alias("token")).join(
        model.counts, "token"
    )
    rare_stats = rare_tokens.groupBy("number").agg(
        F.count("*").alias("n_found"), F.sum(F.log10(F.col("count") + 1)).alias("more")
    )
    log_counts = F.col("log_counts") + F.coalesce("more", F.lit(0.0))
    return scored.join(rare_stats, "number", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        (
            log_counts
            - F.col("n_tokens") * log10(model.train_tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )


def _collect_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def _get_top_tokens(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` tokens, most frequent first. Tokens tied at the cutoff are all excluded.

    The cutoff comes from a histogram of the counts, which is small: N tokens have fewer than sqrt(2N) distinct counts.
    """
    count_values, frequencies = _collect_numpy_columns(
        counts.groupBy("count").agg(F.count("*"))
    )
    order = np.argsort(-count_values)
    cutoff = count_values[order][np.cumsum(frequencies[order]) > limit].max(initial=0)
    return counts.where(F.col("count") > int(cutoff)).orderBy(F.desc("count"), "token")


def _count_tokens(
    shape: ModelConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_block(tokens: Tokens) -> pa.RecordBatch:
        codes, first_indices = arrays.first_seen(tokens.hashes)
        groups = _hash_to_group(tokens.beginnings[first_indices], shape.output_groups)
        return pa.record_batch(
            {
                "token": tokens.hashes[first_indices],
                "group": groups,
                "count": np.bincount(codes),
            }
        )

    return arrays.preaggregate_counts(
        count_block(Tokens.of(texts)) for _, texts in blocks(batches)
    )


def _train_round(
    texts: DataFrame, network: LogBilinear, vocabulary: Vocabulary, round_index: int
) -> LogBilinear:
    """Train one replica per partition and average the replicas, weighted by token count.

    The weights are split into slices, and each slice is averaged in its own group.
    """
    shape = vocabulary.shape

    def train_partition(batches):
        seed = TaskContext.get().partitionId() * shape.rounds + round_index
        n_tokens = 0
        trainer = Trainer(
            network,
            shape.learning_rate / (round_index + 1),
            shape.noise_draws,
            shape.batch_tokens,
            seed,
        )
        for _, block in blocks(batches, _SHUFFLED_BYTES):
            _, contexts, symbols = vocabulary.encode(Tokens.of(block))
            trainer.learn(contexts, symbols)
            n_tokens += len(symbols)
        if n_tokens:
            slices = [
                part.tobytes()
                for part in np.array_split(trainer.model.flattened(), _AVERAGED_SLICES)
            ]
            yield pa.record_batch(
                {
                    "slice": range(len(slices)),
                    "tokens": [n_tokens] * len(slices),
                    "weights": slices,
                }
            )

    def average_weights(replicas):
        weights = np.stack(
            [
                np.frombuffer(payload, np.float32)
                for payload in replicas["weights"].to_pylist()
            ]
        )
        shares = replicas["tokens"].to_numpy() / replicas["tokens"].to_numpy().sum()
        return pa.table(
            {
                "slice": replicas["slice"][:1],
                "weights": [np.einsum("c,cw->w", shares, weights).tobytes()],
            }
        )

    replicas = texts.mapInArrow(
        train_partition, "slice long, tokens long, weights binary"
    )
    slices = sorted(
        replicas.groupBy("slice")
        .applyInArrow(average_weights, "slice long, weights binary")
        .collect()
    )
    return (
        network.with_weights(np.frombuffer(b"".join(row.weights for row in slices)))
        if slices
        else network
    )


def _score_blocks(
    network: LogBilinear, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's partial scores and the rare tokens whose counts still need to be joined.

    A token's probability is (count + 1) * (symbol probability / symbol mass); each factor is emitted as a log10 sum.
    """
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    log_mass = np.log(vocabulary.symbol_mass)
    for batch, texts in blocks(batches):
        tokens = Tokens.of(texts)
        ranks, contexts, symbols = vocabulary.encode(tokens)
        log_shares = (
            network.log_probabilities(contexts, symbols) - log_mass[symbols]
        ) / log(10)
        n_tokens = np.diff(tokens.offsets)
        n_rare = arrays.row_sums(ranks < 0, tokens.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_listed": n_tokens - n_rare,
                "log_counts": arrays.row_sums(
                    log_counts[ranks], tokens.offsets, np.float64
                ),
                "log_shares": arrays.row_sums(log_shares, tokens.offsets, np.float64),
                "rare": arrays.to_list_array(
                    tokens.hashes[ranks < 0], arrays.counts_to_offsets(n_rare)
                ),
            }
        )
