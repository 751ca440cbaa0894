"""Shuffle identical text fragments to the same partition, then regroup the duplicate spans by document.

Duplicate detection emits a record for every few words of the corpus. As Spark rows these would be several times the
size of the text, so they are shuffled in compressed blocks of a few hundred records or more. Blocks only reach that
size when each task writes to few partitions. A large corpus is therefore shuffled in several hops, each of which sets
one digit of the target partition ID. Before every hop, identical records are reduced to those from their first
document, so even a passage shared by a third of the corpus does not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count, pairwise
from math import ceil
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    run_start_mask,
    to_list_array,
    mix64,
    counts_to_offsets,
    run_offsets,
    merge_spans,
)
from txnrisk.llm.corpus import ROW_KEY, store
from txnrisk.session import shuffle_partitions

MAX_FAN_OUT = 1024

_SHUFFLE_BLOCK_SCHEMA = "stop long, is_found boolean, payload binary"
_SHUFFLE_BLOCK_ARROW_SCHEMA = pa.schema(
    {"stop": pa.int64(), "is_found": pa.bool_(), "payload": pa.binary()}
)
_SPAN_SCHEMA = "rank long, variant long, starts array<long>, ends array<long>"


def compress(data: bytes | np.ndarray) -> bytes:
    return zstandard.compress(data, 1)


def pack(columns: np.ndarray) -> bytes:
    """Compress columns of 64-bit integers after XOR delta encoding and byte shuffling."""
    deltas = columns.copy(order="C")
    deltas[:, 1:] ^= columns[:, :-1]
    return compress(
        deltas.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).copy()
    )


def unpack(payload: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        n_columns, 8, -1
    )
    return np.bitwise_xor.accumulate(
        byte_planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0], axis=1
    )


@dataclass(frozen=True)
class Spans:
    """Document spans, stored as four columns: rank, variant, start and length."""

    columns: np.ndarray

    @classmethod
    def at(
        cls,
        batch: pa.RecordBatch,
        row_indices: np.ndarray,
        start: np.ndarray,
        length: np.ndarray | int,
    ) -> "Spans":
        keys = [batch[name].to_numpy()[row_indices] for name in ROW_KEY]
        return cls(np.stack([*keys, start, np.broadcast_to(length, start.shape)]))

    @classmethod
    def read(cls, payloads: Iterable[bytes], *extra: "Spans") -> "Spans":
        return cls(
            np.hstack(
                [
                    *(unpack(payload, 4) for payload in payloads),
                    *(spans.columns for spans in extra),
                ]
            )
        )

    def __len__(self) -> int:
        return self.columns.shape[1]

    def keys(self) -> np.ndarray:
        return mix64((self.columns[0] + self.columns[1]).view(np.uint64))

    def take(self, indices: np.ndarray) -> "Spans":
        return Spans(self.columns.take(indices, axis=1))

    def payload(self) -> bytes:
        return pack(self.columns)

    def joined(self) -> "Spans":
        """Merge overlapping or adjacent spans and return them sorted by document and start."""
        rank, variant, start, length = self.take(
            np.lexsort(self.columns[1::-1])
        ).columns
        is_doc_start = run_start_mask(rank, variant)
        doc_offset = (np.cumsum(is_doc_start) - 1) << 32
        starts, ends = merge_spans(doc_offset + start, doc_offset + start + length)
        doc_indices = np.flatnonzero(is_doc_start)[starts >> 32]
        return Spans(
            np.stack(
                [
                    rank[doc_indices],
                    variant[doc_indices],
                    starts & 0xFFFFFFFF,
                    ends - starts,
                ]
            )
        )


class Records(Protocol):
    """A batch of text fragments, each with its position in a document."""

    def keys(self) -> np.ndarray:
        """Return the shuffle keys: unsigned 64-bit hashes that are equal for records that must be co-located."""

    def take(self, indices: np.ndarray) -> Self:
        """Return the records at the given ascending indices."""

    def payload(self) -> bytes:
        """Serialize the records as a shuffle block payload."""

    def thinned(self) -> tuple[Spans, Self]:
        """Deduplicate locally, returning the duplicate spans found and the records that still need to be shuffled."""

    def repeats(self) -> Spans:
        """Return the duplicate spans, assuming this batch holds all records for its keys."""


@dataclass(frozen=True)
class ShufflePlan:
    """A shuffle over `fan_out ** hops` logical partitions, each a group keyed by the `stop` column.

    Results do not depend on the plan.
    """

    fan_out: int
    hops: int = 1

    @property
    def stops(self) -> int:
        return self.fan_out**self.hops

    def send(self, records: Records | Spans, hop: int, partition_id: int) -> pa.Table:
        """Split records by key into shuffle blocks whose targets differ from `partition_id` only in digit `hop`."""
        stride = self.fan_out**hop
        digits = (records.keys() // np.uint64(stride) % np.uint64(self.fan_out)).astype(
            np.uint16
        )
        order = np.argsort(digits, kind="stable")
        base = partition_id - partition_id // stride % self.fan_out * stride
        bounds = enumerate(pairwise(counts_to_offsets(np.bincount(digits))))
        return _to_shuffle_blocks(
            {
                base + digit * stride: records.take(order[a:b])
                for digit, (a, b) in bounds
                if b > a
            },
            False,
        )


def plan_shuffle(spark: SparkSession, stops_needed: float) -> ShufflePlan:
    """Plan the fewest hops that give at least `stops_needed` partitions, and enough to keep the cluster busy."""
    n_partitions = max(ceil(stops_needed), min(shuffle_partitions(spark), MAX_FAN_OUT))
    hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_partitions)
    return ShufflePlan(ceil(n_partitions ** (1 / hops)), hops)


def find_spans(
    docs: DataFrame,
    make_records: Callable[[Iterator[pa.RecordBatch]], Iterator[Records]],
    read_records: Callable[[Sequence[bytes]], Records],
    route: ShufflePlan,
    passes_per_hop: int = 1,
) -> DataFrame:
    """Return the `ROW_KEY` of each document with duplicate text, and the `starts` and `ends` of spans covering it.

    `make_records` converts a task's rows into batches of bounded size, and `read_records` deserializes and combines
    payloads. Keys are split across passes, which limits the shuffle files on disk to the size of one hop divided by
    `passes_per_hop`.
    """
    n_passes = route.hops * passes_per_hop
    span_dfs = [
        store(_run_shuffle_pass(docs, make_records, read_records, route, i, n_passes))
        for i in range(n_passes)
    ]
    if len(span_dfs) == 1:
        return span_dfs[0]
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "ends")
    )
    # Materialize the spans; otherwise they keep this groupBy's partitioning and a join shuffles the texts to match it.
    return store(reduce(DataFrame.union, span_dfs).groupBy(*ROW_KEY).agg(*agg_exprs))


def spans_in_block(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the batch's spans from `find_spans` and return their positions in a block with texts at `offsets`."""
    # Add a gap after each text so that spans from adjacent texts are never merged.
    padded_offsets = offsets[:-1] + np.arange(len(batch))
    base_offsets = np.repeat(
        padded_offsets, batch["starts"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_spans(
        *(
            base_offsets + batch[name].flatten().to_numpy()
            for name in ("starts", "ends")
        )
    )
    padding = np.searchsorted(padded_offsets, starts, "right") - 1
    return starts - padding, ends - padding


def spans_by_row(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert block-relative spans to one list of text-relative (start, end) pairs per text."""
    list_offsets = np.searchsorted(starts, offsets)
    bases = np.repeat(offsets[:-1], np.diff(list_offsets))
    return to_list_array(
        pa.StructArray.from_arrays([starts - bases, ends - bases], ["start", "end"]),
        list_offsets,
    )


def _run_shuffle_pass(
    docs: DataFrame,
    make_records: Callable,
    read_records: Callable,
    route: ShufflePlan,
    pass_index: int,
    n_passes: int,
) -> DataFrame:
    def partition_records(records):
        keys = records.keys()
        part_id = int(keys.sum()) % route.stops
        if n_passes > 1:
            records = records.take(
                np.flatnonzero(mix64(keys) % np.uint64(n_passes) == pass_index)
            )
        spans, remaining = records.thinned()
        return pa.concat_tables(
            [route.send(remaining, 0, part_id), _carry_forward_spans(spans, part_id)]
        ).to_batches()

    def map_partition(batches):
        return chain.from_iterable(map(partition_records, make_records(batches)))

    def make_dedup_stage(hop):
        def deduplicate_partition(key, parcels):
            part_id = key[0].as_py()
            is_found = parcels["is_found"].to_numpy()
            span_payloads, payloads = (
                parcels["payload"].filter(mask).to_pylist()
                for mask in (is_found, ~is_found)
            )
            if hop == route.hops:
                spans = [read_records(payloads).repeats()] if payloads else []
                return route.send(
                    Spans.read(span_payloads, *spans).joined(), 0, part_id
                )
            if not payloads:
                return parcels
            spans, remaining = read_records(payloads).thinned()
            return pa.concat_tables(
                [
                    route.send(remaining, hop, part_id),
                    _carry_forward_spans(Spans.read(span_payloads, spans), part_id),
                ]
            )

        return deduplicate_partition

    def make_regroup_stage(hop):
        return lambda key, parcels: route.send(
            Spans.read(parcels["payload"].to_pylist()).joined(), hop, key[0].as_py()
        )

    # Local deduplication depends on which rows share a batch. Sort so that a retried task emits the same blocks.
    parcels = docs.sortWithinPartitions(*ROW_KEY).mapInArrow(
        map_partition, _SHUFFLE_BLOCK_SCHEMA
    )
    for stage in [
        *map(make_dedup_stage, range(1, route.hops + 1)),
        *map(make_regroup_stage, range(1, route.hops)),
    ]:
        parcels = parcels.groupBy("stop").applyInArrow(stage, _SHUFFLE_BLOCK_SCHEMA)
    return parcels.groupBy("stop").applyInArrow(_group_spans_by_document, _SPAN_SCHEMA)


def _to_shuffle_blocks(
    partitions: dict[int, Records | Spans], is_found: bool
) -> pa.Table:
    return pa.table(
        [
            list(partitions),
            [is_found] * len(partitions),
            [records.payload() for records in partitions.values()],
        ],
        schema=_SHUFFLE_BLOCK_ARROW_SCHEMA,
    )


def _carry_forward_spans(spans: Spans, partition_id: int) -> pa.Table:
    """Keep the spans found so far in their current partition until duplicate detection finishes."""
    return _to_shuffle_blocks(
        {partition_id: spans.joined()} if len(spans) else {}, True
    )


def _group_spans_by_document(parcels: pa.Table) -> pa.Table:
    rank, variant, start, length = (
        Spans.read(parcels["payload"].to_pylist()).joined().columns
    )
    offsets = run_offsets(run_start_mask(rank, variant))
    columns = [
        rank[offsets[:-1]],
        variant[offsets[:-1]],
        to_list_array(start, offsets),
        to_list_array(start + length, offsets),
    ]
    return pa.table(columns, names=[*ROW_KEY, "starts", "ends"])
