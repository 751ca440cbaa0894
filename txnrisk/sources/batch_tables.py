"""Parquet tables with exactly-once writes per batch ID, even when a restart replays a batch.

Plain Parquet has no transactions, so each batch is written to a staging folder and renamed into place. Like Spark
checkpoints, this requires a file system with atomic renames and a single writer per table.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.operators.deliveries import latest_per_key
from txnrisk.schemas import BOOLEAN, LONG, build_schema
from txnrisk.session import would_broadcast
from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import stream_files

# Lookups of up to this many keys push an IN filter down to the Parquet reader, which skips non-matching pages.
_MAX_LISTED_KEYS = 1_000
# This many distinct keys almost certainly cover all of a few dozen hash buckets.
_PROBE_ROWS = 1_000
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The inclusive range of batch IDs in a layer.
Layer = tuple[int, int]


class BatchTable:
    """An append-only table with one `batch=N` partition per batch, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.path = self.batch_log = path
        self._schema = schema
        self._root = Folder(spark, path).create()
        self._written: dict[int, Folder] = {}

    def batch_ids(self) -> list[int]:
        return sorted(int(name.removeprefix("batch=")) for name in self._root.names())

    def has(self, batch_id: int) -> bool:
        return self._folder(batch_id).exists()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch unless it already exists."""
        folder = self._folder(batch_id)
        if not folder.exists():
            with folder.drafted() as staging:
                df.select(*self._schema.names).write.parquet(staging.path)
            self._written[batch_id] = folder

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(batch_ids).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include the `batch` partition column."""
        reader = self._root.spark.read.schema(build_schema(self._schema, batch=LONG))
        paths = (
            [self.path]
            if batch_ids is None
            else [self._folder(batch_id).path for batch_id in batch_ids]
        )
        return reader.option("basePath", self.path).parquet(*paths)

    def stream(self) -> DataFrame:
        """Read the table as a stream, for a downstream stage of the job that writes it."""
        return stream_files(
            self._root.spark, self.path, build_schema(self._schema, batch=LONG)
        ).drop("batch")

    def drop_own_batches(self, below: int) -> None:
        """Delete batches written by this instance with IDs less than `below`. Batches from earlier runs are kept."""
        for batch_id in [
            written_id for written_id in self._written if written_id < below
        ]:
            self._written.pop(batch_id).remove()

    def _folder(self, batch_id: int) -> Folder:
        return self._root / f"batch={batch_id}"


class BatchState:
    """State persisted between micro-batches.

    Spark's state store assigns each key to one task. Using a table keeps a hot key's state distributed across tasks.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = BatchTable(spark, path, schema)

    def has(self, batch_id: int) -> bool:
        return self._table.has(batch_id)

    def recall(self, batch_id: int) -> DataFrame:
        """Load the state saved by the latest batch before `batch_id`."""
        return self._table.read(
            [
                stored_id
                for stored_id in self._table.batch_ids()
                if stored_id < batch_id
            ][-1:]
        )

    def remember(self, df: DataFrame, batch_id: int) -> None:
        """Save the new state. Call this last, as it marks the batch as complete."""
        self._table.write(df, batch_id)
        self._table.drop_own_batches(below=batch_id)


def hash_partition(key: str, num_buckets: int = 32) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def distinct_partitions(
    df: DataFrame, part: Column, candidates: set[int] | None = None
) -> set[int]:
    """Return the distinct partition values (dates, weeks or hash buckets) in `df`, limited to `candidates` if given.

    Skips the full scan when the first rows already cover every candidate.
    """
    partitions_df = df.select(part)
    if candidates is not None:
        sample = [value for (value,) in partitions_df.take(_PROBE_ROWS)]
        if len(sample) < _PROBE_ROWS or candidates.issubset(sample):
            return candidates.intersection(sample)
    partitions = {value for (value,) in partitions_df.distinct().collect()}
    return partitions if candidates is None else partitions & candidates


class LayeredTable:
    """A log-structured table for streaming appends and reads, whose cost scales with batch size, not table size.

    Each batch adds a layer, partitioned by the integer expression `part` so that reads can prune partitions. Once
    `fold_after` layers accumulate they are compacted into one; a large layer is included only when the newer layers
    together match its size. Each row is thus rewritten a logarithmic number of times, and the layer count stays low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column | None = None,
        fold_after: int = 8,
    ):
        self.batch_log = path
        self._root = Folder(spark, path).create()
        self._schema = schema
        self._keys = list(keys)
        self._part = part
        self._fold_after = fold_after
        self._written: dict[Layer, Folder] = {}

    def last_batch_id(self) -> int | None:
        return max((last_id for _, last_id in self._layers()), default=None)

    def has(self, batch_id: int) -> bool:
        last_id = self.last_batch_id()
        return last_id is not None and batch_id <= last_id

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, unless this batch has already been applied."""
        if not self.has(batch_id):
            self._store(df, (batch_id, batch_id))
            self._fold()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        return self._combined(self._layers(), partitions)

    def lookup(self, lookup_df: DataFrame, for_join: bool = False) -> DataFrame:
        """Return the rows matching the keys of the materialized `lookup_df`, without a shuffle if it is small.

        With `for_join`, the result is only meant to be joined with `lookup_df` and may include other keys. When
        `lookup_df` is too large to broadcast, filtering here would scan and shuffle it a second time just to drop rows
        that the join drops anyway.
        """
        df = self.around(lookup_df)
        keys_df = lookup_df.select(*self._keys)
        if for_join and not would_broadcast(keys_df):
            return df
        return df.join(keys_df, self._keys, "left_semi")

    def around(self, lookup_df: DataFrame) -> DataFrame:
        """Read candidate rows for the materialized `lookup_df`, using partition pruning and predicate pushdown."""
        df = self.read(
            None
            if self._part is None
            else distinct_partitions(lookup_df, self._part, self._stored_parts())
        )
        if (
            len(key_rows := lookup_df.select(self._keys[0]).take(_MAX_LISTED_KEYS + 1))
            <= _MAX_LISTED_KEYS
        ):
            df = df.filter(F.col(self._keys[0]).isin([key for (key,) in key_rows]))
        return df

    def _combined(
        self, layers: Sequence[Layer], partitions: Collection[int] | None = None
    ) -> DataFrame:
        folders = list(map(self._folder, layers))
        if partitions is not None:
            folders = [
                child
                for folder in folders
                for part in partitions
                if (child := folder / f"part={part}").exists()
            ]
        reader = self._root.spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _layers(self) -> list[Layer]:
        """Return the layers not superseded by compaction, oldest first."""
        all_layers = [
            tuple(map(int, name.removeprefix("batches=").split("-")))
            for name in self._root.names()
        ]
        active_layers = []
        for first_id, last_id in sorted(
            all_layers, key=lambda layer: (layer[0], -layer[1])
        ):
            if not active_layers or first_id > active_layers[-1][1]:
                active_layers.append((first_id, last_id))
        return active_layers

    def _stored_parts(self) -> set[int]:
        names = {
            name.removeprefix("part=")
            for layer in self._layers()
            for name in self._folder(layer).names()
        }
        return {int(name) for name in names - {_NULL_PARTITION}}

    def _store(self, df: DataFrame, layer: Layer) -> None:
        df = df.select(*self._schema.names)
        folder = self._folder(layer)
        with folder.drafted() as staging:
            if self._part is None:
                df.write.parquet(staging.path)
            else:
                subpartitions = self._subfolders()
                rebalanced_df = df.withColumn("part", self._part).hint(
                    "rebalance", "part"
                )
                sorted_df = rebalanced_df.sortWithinPartitions(
                    "part", *subpartitions.values(), *self._keys
                )
                sorted_df.withColumns(subpartitions).write.partitionBy(
                    "part", *subpartitions
                ).parquet(staging.path)
            staging.write_text("_bytes", str(staging.size_in_bytes()))
        self._written[layer] = folder

    def _fold(self) -> None:
        layers = self._layers()
        start_indices = range(len(layers) - self._fold_after + 1)
        sizes = [
            int(self._folder(layer).read_text("_bytes"))
            for layer in layers
            if start_indices
        ]
        start = next(
            (
                start
                for start in start_indices
                if sizes[start] <= sum(sizes[start + 1 :])
            ),
            None,
        )
        if start is not None:
            # Layers superseded by this compaction are kept until the next one, so in-flight reads can finish.
            for stale_layer in self._written.keys() - layers:
                self._written.pop(stale_layer).remove()
            compacted_df = (
                self._combined(layers[start:])
                if start
                else self._as_stored(self.read())
            )
            self._store(compacted_df, (layers[start][0], layers[-1][1]))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _subfolders(self) -> dict[str, Column]:
        """Return the columns that subpartition each partition of a layer."""
        return {}

    def _folder(self, layer: Layer) -> Folder:
        return self._root / f"batches={layer[0]}-{layer[1]}"


class KeyedTable(LayeredTable):
    """A merge-on-read table with one row per key and partition. Upserts write only changed rows; the latest layer wins.

    `is_new` optionally flags inserts of keys never written before. They replace no rows and go to separate files within
    a partition, so a scan for replaced keys can skip them using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        is_new: Column | None = None,
        **layer_options,
    ):
        super().__init__(
            spark, path, build_schema(schema, removed=BOOLEAN), keys, **layer_options
        )
        self._is_new = is_new

    def write(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the `removed` rows it does not replace, unless this batch has already been applied."""
        changes = self._as_stored(df)
        if removed is not None:
            tombstones = self._placed(removed).join(
                self._placed(df), [*self._keys, "part"], "left_anti"
            )
            changes = changes.unionByName(
                tombstones.withColumn("removed", F.lit(True)), allowMissingColumns=True
            )
        super().write(changes, batch_id)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return super().read(partitions).filter("NOT removed").drop("removed")

    def _combined(
        self, layers: Sequence[Layer], partitions: Collection[int] | None = None
    ) -> DataFrame:
        scan = super()._combined
        merge_keys = [*self._keys, "part"]
        if len(layers) < 2:
            return scan(layers, partitions)
        layer_dfs = (
            scan([layer], partitions).withColumn("batch", F.lit(layer[1]))
            for layer in layers[1:]
        )
        changes = self._placed(reduce(DataFrame.union, layer_dfs))
        latest_changes = (
            changes
            if len(layers) == 2
            else latest_per_key(changes, merge_keys, ["batch"])
        )
        unchanged = self._placed(scan(layers[:1], partitions)).join(
            self._replacing(changes), merge_keys, "left_anti"
        )
        return unchanged.unionByName(latest_changes.drop("batch")).select(
            *self._schema.names
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumn("removed", F.lit(False))

    def _subfolders(self) -> dict[str, Column]:
        return {} if self._is_new is None else {"new": self._is_new}

    def _replacing(self, changes: DataFrame) -> DataFrame:
        return (
            changes
            if self._is_new is None
            else changes.filter(~self._is_new.eqNullSafe(True) | F.col("removed"))
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.lit(0) if self._part is None else self._part)
