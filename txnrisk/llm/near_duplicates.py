"""Group near-duplicate documents using MinHash LSH, Bayesian pruning, exact verification and connected components.

Each group only needs enough edges to be connected, so a bucket's full set of pairs is never materialised:

1. Documents with identical shingle sets are collapsed into one node.
2. Each member of an LSH bucket is compared with the bucket's pivot (its smallest node). This connects most groups.
3. If the non-pivot members of a bucket still span several components, the bucket is split into tiles of bounded size.
   A task compares a tile's pairs that are not yet connected, and returns only the edges that merge components.

Every candidate pair is therefore either compared or connected, and every edge is verified on the full shingle sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import arrays
from txnrisk.llm.corpus import (
    MAX_RANK,
    ROW_KEY,
    broadcast_if_small,
    with_row_key,
    store,
)
from txnrisk.llm.minhash import Similarity
from txnrisk.llm.texts import blocks
from txnrisk.plans.components import connected_components

# Target number of shingles per side of a tile. Each member adds `_MEMBER_OVERHEAD` on top of its own shingle count.
TILE_SHINGLES = 1_000_000
_MEMBER_OVERHEAD = 500

_SIGNATURE_SCHEMA = "rank long, variant long, n_shingles long, set_high long, set_low long, signature binary"
_SHINGLE_SET_KEY = ["set_high", "set_low"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and `kept` for each input row.

    `kept` is true if the row has that smallest id. Matching ignores case for ASCII letters. Null texts and texts without
    words match nothing. Rows are compared by text even when ids are duplicated, so identical rows get identical results.
    Null ids sort last, so `component_id` is null only if the group has no other id. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(with_row_key(docs), similarity, tile_shingles)
    doc_id, component_id = (
        F.nullif(F.col(name), F.lit(MAX_RANK)) for name in ("rank", "first.rank")
    )
    has_min_id = F.col("rank") == F.col("first.rank")
    return grouped.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        has_min_id.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Deduplicate each group to exactly one row with the group's smallest id, preserving all columns.

    Texts without words belong to no group and are only deduplicated on exact id and text.
    """
    keyed_docs = with_row_key(docs)
    is_canonical = F.struct(*ROW_KEY) == F.col("first")
    key_counts = (
        _assign_duplicate_groups(keyed_docs, similarity, tile_shingles)
        .groupBy(*ROW_KEY, is_canonical.alias("stays"))
        .count()
    )
    duplicate_keys = store(key_counts.filter("NOT stays OR count > 1").drop("count"))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
    )
    deduplicated_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("stays")), ROW_KEY, "left_semi"
    ).dropDuplicates(ROW_KEY)
    return unique_docs.select("row.*").union(deduplicated_docs.select("row.*"))


def _assign_duplicate_groups(
    keyed_docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return each row's key, its `n_shingles`, and the smallest row key in its group as `first`."""
    signatures = keyed_docs.select(*ROW_KEY, "text").mapInArrow(
        partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
    )
    signatures = store(signatures.withColumn("number", F.monotonically_increasing_id()))
    non_empty_docs = signatures.filter("n_shingles > 0")
    distinct_sets = store(
        non_empty_docs.groupBy(*_SHINGLE_SET_KEY).agg(F.min("number").alias("node"))
    )
    nodes = non_empty_docs.withColumnRenamed("number", "node").join(
        distinct_sets.select("node"), "node"
    )

    roots = _find_connected_components(keyed_docs, nodes, similarity, tile_shingles)
    set_roots = distinct_sets.join(roots, "node", "left").select(
        *_SHINGLE_SET_KEY, F.coalesce("root", "node").alias("root")
    )
    members = store(
        non_empty_docs.join(set_roots, _SHINGLE_SET_KEY).select(
            *ROW_KEY, "n_shingles", "root"
        )
    )
    # Materialise so that adaptive query execution can split the skewed join when one group holds much of the corpus.
    canonical_keys = store(
        members.groupBy("root").agg(F.min(F.struct(*ROW_KEY)).alias("first"))
    )
    empty_docs = signatures.filter("n_shingles = 0").select(
        *ROW_KEY, "n_shingles", F.struct(*ROW_KEY).alias("first")
    )
    return members.join(canonical_keys, "root").drop("root").unionByName(empty_docs)


def _find_connected_components(
    keyed_docs: DataFrame, nodes: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component."""
    bucket_members = _pair_with_bucket_pivots(nodes, similarity)
    pairs = store(bucket_members.select("node", "pivot").distinct())
    candidate_ids = pairs.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidates = store(
        nodes.join(candidate_ids, "node").select(
            "node", *ROW_KEY, "n_shingles", "signature"
        )
    )
    texts = keyed_docs.join(
        broadcast_if_small(candidates.select("node", *ROW_KEY)), ROW_KEY
    ).select("node", "text")
    shingle_sets = store(
        texts.distinct().mapInArrow(
            partial(_compute_shingle_sets, similarity),
            "node long, shingles array<long>",
        )
    )

    initial_components = connected_components(
        _verify_candidate_pairs(pairs, candidates, shingle_sets, similarity)
    )
    member_roots = bucket_members.join(initial_components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    tiles = _tile_unresolved_buckets(
        store(member_roots.join(candidates.select("node", "n_shingles"), "node")),
        tile_shingles,
    )
    enriched_tiles = tiles.join(candidates.select("node", "signature"), "node").join(
        shingle_sets, "node"
    )
    cross_component_links = enriched_tiles.groupBy(
        "bucket", "band", "low", "high"
    ).applyInArrow(
        lambda tile: _find_cross_component_links(tile, similarity),
        "node long, root long",
    )
    return connected_components(initial_components.union(cross_component_links))


def _compute_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches):
        shingles, offsets = similarity.shingle_sets(texts)
        digest = [
            arrays.row_sums(hashes.view(np.int64), offsets)
            for hashes in (shingles, arrays.mix64(shingles))
        ]
        signatures = similarity.signatures(shingles, offsets)
        signatures = arrays.to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * similarity.hashes
        )
        columns = [
            batch["rank"],
            batch["variant"],
            np.diff(offsets),
            *digest,
            signatures,
        ]
        yield pa.record_batch(
            columns, names=[*ROW_KEY, "n_shingles", *_SHINGLE_SET_KEY, "signature"]
        )


def _compute_shingle_sets(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches):
        shingles, offsets = similarity.shingle_sets(texts)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": arrays.to_list_array(shingles.view(np.int64), offsets),
            }
        )


def _pair_with_bucket_pivots(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `bucket`, `band`, `node` and `pivot` (the bucket's smallest node) for each non-pivot bucket member."""
    width = similarity.band_width
    band = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * width + 1, width)
    )
    members = nodes.select("node", "signature", band.alias("band")).select(
        bucket.alias("bucket"), "band", "node"
    )
    buckets = members.groupBy("bucket", "band").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    candidate_buckets = store(buckets.filter("size > 1").drop("size"))
    return store(
        members.join(broadcast_if_small(candidate_buckets), ["bucket", "band"]).filter(
            "node != pivot"
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    signatures: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the (`node`, `pivot`) pairs that meet the threshold. Pairs are pruned before joining the shingle sets."""

    def join_both_sides(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
        for join_key, alias in (("node", "left"), ("pivot", "right")):
            df = df.join(
                lookup_df.select(
                    F.col("node").alias(join_key), F.col(column).alias(alias)
                ),
                join_key,
            )
        return df

    def prune(batches):
        for batch in batches:
            left, right = (
                _to_signature_matrix(batch[name], similarity)
                for name in ("left", "right")
            )
            yield batch.select(["node", "pivot"]).take(
                similarity.survivors(left, right)
            )

    remaining_pairs = join_both_sides(pairs, signatures, "signature").mapInArrow(
        prune, "node long, pivot long"
    )
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("left", "right"), "left", "right")
    )
    return (
        join_both_sides(remaining_pairs, shingle_sets, "shingles")
        .filter(similarity.is_link(*sizes))
        .select("node", "pivot")
    )


def _tile_unresolved_buckets(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Split buckets that span several components into tiles (`low`, `high`), returning one row per tile member.

    A bucket's largest component is assigned to the last blocks, which need no comparisons among themselves. The cost
    of a large duplicate group with a few unrelated documents is therefore linear in the group's size.
    """
    load = F.sum(F.col("n_shingles") + _MEMBER_OVERHEAD).alias("load")
    component_loads = members.groupBy("bucket", "band", "root").agg(load)
    largest = F.max(F.struct("load", "root"))
    buckets = component_loads.groupBy("bucket", "band").agg(
        largest["root"].alias("largest"),
        F.ceil(largest["load"] / tile_shingles).alias("closed_blocks"),
        F.ceil((F.sum("load") - largest["load"]) / tile_shingles).alias("open_blocks"),
    )
    in_largest = F.col("root") == F.col("largest")
    open_blocks = F.col("open_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_largest, open_blocks + F.pmod(node_hash, "closed_blocks")
    ).otherwise(F.pmod(node_hash, open_blocks))
    num_partners = F.when(in_largest, open_blocks).otherwise(
        open_blocks + F.col("closed_blocks")
    )
    block_members = members.join(
        store(buckets.filter("open_blocks > 0")), ["bucket", "band"]
    ).withColumn("block", block)
    tile_members = block_members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    ).filter("partner != block")
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return tile_members.select(
        "bucket", "band", low.alias("low"), high.alias("high"), "block", "node", "root"
    )


def _find_cross_component_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return the edges that merge components within a tile. Each pair is compared only in the first band it shares.

    The low block is compared with the high block, and also with itself when `high == low + 1`.
    """
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    roots = tile["root"].to_numpy().copy()
    signatures = _to_signature_matrix(tile["signature"], similarity)
    earlier_bands = signatures[:, : band * similarity.band_width].reshape(
        len(roots), band, similarity.band_width
    )
    earlier_bands = earlier_bands @ arrays.mix64(
        np.arange(1, similarity.band_width + 1, dtype=np.uint64)
    )
    sets = _TileShingleSets(tile["shingles"])
    low_count = np.count_nonzero(tile["block"].to_numpy() == low)
    links = []

    for member in range(low_count):
        start = member + 1 if high == low + 1 else low_count
        candidates = start + np.flatnonzero(roots[start:] != roots[member])
        candidates = candidates[
            ~(earlier_bands[candidates] == earlier_bands[member]).any(axis=1)
        ]
        candidates = candidates[
            similarity.survivors(
                *np.broadcast_arrays(signatures[member], signatures[candidates])
            )
        ]
        if not len(candidates):
            continue
        matches = candidates[
            similarity.is_link(
                sets.shared(member, candidates),
                sets.sizes[member],
                sets.sizes[candidates],
            )
        ]
        for root in sorted(set(roots[matches].tolist())):
            links.append((root, roots[member]))
            roots[roots == root] = roots[member]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )


class _TileShingleSets:
    """The full shingle sets of a tile, dictionary-encoded so that a membership test is a single array lookup."""

    def __init__(self, sets: pa.ChunkedArray):
        sets = sets.combine_chunks()
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._offsets = arrays.counts_to_offsets(self.sizes)
        self._shingles, first_indices = arrays.first_seen(sets.flatten().to_numpy())
        self._is_own = np.zeros(len(first_indices), bool)

    def shared(self, member: int, candidates: np.ndarray) -> np.ndarray:
        member_shingles = self._shingles[
            self._offsets[member] : self._offsets[member + 1]
        ]
        self._is_own[member_shingles] = True
        is_shared = self._is_own[
            self._shingles[
                arrays.concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._is_own[member_shingles] = False
        return arrays.row_sums(
            is_shared, arrays.counts_to_offsets(self.sizes[candidates])
        )


def _to_signature_matrix(
    signatures: pa.Array | pa.ChunkedArray, similarity: Similarity
) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, similarity.hashes
    )
