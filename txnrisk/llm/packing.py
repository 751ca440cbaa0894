"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

The method follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than a
sequence are split, into full-length chunks and a remainder. Chunks are then assigned longest first, each to the open
sequence with the smallest remaining capacity that fits it, found with a segment tree over the remaining capacities.
"""

import os
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import arrays
from txnrisk.llm.corpus import store, text_or_empty
from txnrisk.llm.tokens import get_encoder_factory

SEQUENCE_TOKENS = 2048

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split the ids into chunks of `capacity` plus a remainder.

    Returns one row per chunk: `doc_id`, `start`, `length`, `doc_tokens`, and `ids` as little-endian uint32 values.
    A null or empty text yields only the EOS token. Each row is a separate document, even with a null or duplicate id.
    Other columns are ignored. The `tokenizers` file is read on the driver and sent to the executors.
    """
    encoder_factory = get_encoder_factory(Path(tokenizer_path).read_text("utf-8"))
    # Each Python worker retains its copy of a broadcast value, so later tasks reuse the encoder's cached words.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def tokenize_partition(batches):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            if not encoder_cache.value:
                encoder_cache.value.append(encoder_factory())
            doc_ids = batch["doc_id"]
            for token_ids, token_counts in encoder_cache.value[0].encode(batch["text"]):
                yield _build_chunk_batch(
                    doc_ids,
                    np.insert(token_ids, np.cumsum(token_counts), eos_id),
                    token_counts + 1,
                    capacity,
                )
                doc_ids = doc_ids[len(token_counts) :]
        # The worker outlives the task, and Arrow would otherwise retain the memory used to split the texts.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        tokenize_partition, _CHUNK_SCHEMA
    )


def pack_chunks(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`; the chunks of a sequence are contiguous from offset 0.

    Only `length` is read, and it must be between 1 and `capacity`. Other columns pass through, except that existing
    `sequence_id` and `offset` columns are overwritten. Chunks are hash-partitioned into shards of about `shard_pieces`
    rows regardless of their ids, and each shard is packed by one task. Sequence ids are unique but not consecutive.
    Empty input returns no rows.
    """
    indexed_chunks = store(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("piece")
        )
    )
    num_shards = max(1, ceil(indexed_chunks.count() / shard_pieces))

    def pack_shard(key, shard):
        shard = shard.sort_by([("length", "descending"), ("piece", "ascending")])
        local_ids, offsets = best_fit(shard["length"].to_pylist(), capacity)
        sequence_ids = local_ids * num_shards + key[0].as_py()
        return pa.table(
            {"piece": shard["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = indexed_chunks.select(
        "piece",
        "row.length",
        F.pmod(F.xxhash64("piece"), F.lit(num_shards)).alias("shard"),
    )
    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, "piece long, sequence_id long, offset long"
    )
    packed_chunks = indexed_chunks.join(assignments, "piece").withColumn(
        "row", F.col("row").dropFields("sequence_id", "offset")
    )
    return packed_chunks.select("row.*", "sequence_id", "offset")


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, chunk start `offsets` and token `ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    token_ids = F.concat(
        F.arrow_udf(_unpack_token_ids, "array<int>")("pieces.ids"),
        F.array_repeat(F.lit(pad_id), pad_length),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in the given order, returning each chunk's zero-based sequence id and its offset."""
    tree = _CapacitySegmentTree(capacity)
    num_sequences = 0
    assignments = []
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}"
            )
        sequence_id, remaining = tree.take_tightest(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence_id + 1)
        assignments.append((sequence_id, capacity - remaining))
        if remaining > length:
            tree.add(sequence_id, remaining - length)
    return tuple(np.array(assignments, np.int64).reshape(-1, 2).T)


class _CapacitySegmentTree:
    """A max segment tree in which leaf r holds r if an open sequence has remaining capacity r, and 0 otherwise."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences = [[] for _ in range(capacity)]

    def add(self, sequence_id: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the sequence with the smallest remaining capacity that fits `length`; return its id and that capacity."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return sequence_id, remaining

    def _set(self, leaf: int, value: int) -> None:
        node = leaf + self._leaves
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node = node // 2


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // capacity)
    doc_indices = arrays.offsets_to_row_indices(arrays.counts_to_offsets(chunk_counts))
    starts = arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        token_counts[doc_indices],
        arrays.to_binary_array(token_ids, arrays.counts_to_offsets(lengths)),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )


def _unpack_token_ids(pieces: pa.Array) -> pa.Array:
    return pa.array(
        [np.frombuffer(b"".join(chunks), "<i4") for chunks in pieces.to_pylist()],
        pa.list_(pa.int32()),
    )
