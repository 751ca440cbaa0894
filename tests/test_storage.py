"""Tests for folders, scratch storage and tables with idempotent batch writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.compare import collect_column_by_key
from tests.support.streams import unreadable
from tests.support.tables import create_df
from txnrisk.plans.scratch import (
    CHECKPOINT_DIR_CONF_KEY,
    materialize,
    get_checkpoint_folder,
)
from txnrisk.schemas import BOOLEAN, LONG, STRING, build_schema
from txnrisk.sources.batch_tables import (
    BatchState,
    BatchTable,
    KeyedTable,
    hash_partition,
)
from txnrisk.sources.folders import Folder

ENTRY_SCHEMA = build_schema(key=STRING, value=LONG)


def entries(spark, **values):
    return create_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        ENTRY_SCHEMA,
    )


def content(df):
    return collect_column_by_key(df, "key", "value")


def test_user_supplied_folder_cannot_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).create().remove()
    assert tmp_path.exists()


def test_staged_write_does_not_overwrite_existing_folder(spark, tmp_path):
    target = Folder(spark, str(tmp_path / "model"))
    target.write_text("note", "first")
    with pytest.raises(FileExistsError), target.drafted() as staging:
        staging.write_text("note", "second")
    assert target.read_text("note") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR_CONF_KEY)).as_uri()
    files = materialize(entries(spark, a=1)).inputFiles()
    assert files and all(uri.startswith(checkpoint_uri) for uri in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ENTRY_SCHEMA)
    table.write(entries(spark, a=1), 0)
    table.write(entries(spark, a=1), 0)
    failing_expr = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.write(
            spark.range(8).select(
                F.lit("lost").alias("key"), failing_expr.alias("value")
            ),
            1,
        )
    assert content(table.read()) == {"a": 1}

    table.write(entries(spark, b=2), 1)
    assert content(spark.read.parquet(str(tmp_path))) == {"a": 1, "b": 2}


def test_state_survives_restart_and_cleans_up_only_current_run_snapshots(
    spark, tmp_path
):
    BatchState(spark, str(tmp_path), ENTRY_SCHEMA).remember(entries(spark, a=0), 0)
    state = BatchState(spark, str(tmp_path), ENTRY_SCHEMA)
    assert content(state.recall(0)) == {}
    for batch_id in (1, 2, 3):
        assert content(state.recall(batch_id)) == {"a": batch_id - 1}
        state.remember(entries(spark, a=batch_id), batch_id)
    assert Folder(spark, str(tmp_path)).names() == ["batch=0", "batch=3"]


@pytest.mark.parametrize("parts", [None, 3])
def test_upserts_and_deletes_across_compactions(spark, tmp_path, parts):
    partition_expr = parts and hash_partition("key", parts)
    table, expected = (
        KeyedTable(
            spark,
            str(tmp_path),
            ENTRY_SCHEMA,
            ["key"],
            part=partition_expr,
            fold_after=3,
        ),
        {},
    )
    batches = [
        ("abc", ""),
        ("a", "b"),
        ("bd", ""),
        ("e", "a"),
        ("a", "c"),
        ("d", "e"),
        ("f", ""),
        ("", "d"),
    ]
    for batch_id, (upserted_keys, deleted_keys) in enumerate(batches):
        changes = dict.fromkeys(upserted_keys, batch_id)
        table.write(
            entries(spark, **changes),
            batch_id,
            removed=entries(spark, **dict.fromkeys(deleted_keys)),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if key not in deleted_keys
        }
        assert content(table.read()) == expected

    table.write(entries(spark, replayed=1), 2)
    assert content(table.read()) == expected
    assert not {"batches=0-0", "batches=1-1", "batches=2-2"} & set(
        Folder(spark, str(tmp_path)).names()
    )


def test_layers_with_and_without_insert_flag_merge_across_compactions(spark, tmp_path):
    table_options = {"part": hash_partition("key", 2), "fold_after": 3}
    unflagged_table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], **table_options
    )
    unflagged_table.write(
        spark.range(20_000).selectExpr("string(id) AS key", "id AS value"), 0
    )
    unflagged_table.write(entries(spark, **{"1": -1, "a": -1}), 1)
    table = KeyedTable(
        spark,
        str(tmp_path),
        build_schema(ENTRY_SCHEMA, is_new=BOOLEAN),
        ["key"],
        F.col("is_new"),
        **table_options,
    )
    expected = {str(n): n for n in range(20_000)} | {"1": -1, "a": -1}
    assert content(table.read()) == expected

    for batch_id, (upserted_keys, deleted_key) in enumerate(
        [("2b", "3"), ("abc", "4"), ("2d", "c"), ("de", "b")], 2
    ):
        changes = dict.fromkeys(upserted_keys, -batch_id)
        flagged_df = entries(spark, **changes).withColumn(
            "is_new", F.col("key").isin(changes.keys() - expected.keys())
        )
        table.write(
            flagged_df,
            batch_id,
            removed=table.read().filter(F.col("key") == deleted_key),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if key != deleted_key
        }
        assert content(table.read()) == expected


def test_small_upserts_do_not_read_or_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], fold_after=3)
    table.write(spark.range(50_000).selectExpr("string(id) AS key", "id AS value"), 0)
    with unreadable(tmp_path.rglob("*.parquet")):
        for batch_id in range(1, 8):
            table.write(
                entries(spark, a=batch_id),
                batch_id,
                removed=entries(spark, **{str(batch_id): None}),
            )
    assert content(table.read().filter("value < 9")) == {"0": 0, "8": 8, "a": 7}


def test_lookup_prunes_partitions_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], part=F.ascii("key"))
    table.write(entries(spark, a=1, aa=2, b=3), 0)
    table.write(entries(spark, a=4, c=5), 1)
    with unreadable(
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != f"part={ord('a')}"
    ):
        assert content(table.lookup(entries(spark, a=None, z=None))) == {"a": 4}


def test_lookup_reads_partition_matched_only_by_last_of_many_keys(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], part=-F.ascii("key")
    )
    table.write(
        create_df(
            spark,
            [{"key": key, "value": 1} for key in ("a0", "c", "", None)],
            ENTRY_SCHEMA,
        ),
        0,
    )
    table.write(entries(spark, b=2), 1)
    lookup_keys_df = create_df(
        spark,
        [
            {"key": key}
            for key in (None, "", "c0", *(f"a{n}" for n in range(2_000)), "b", "b")
        ],
        ENTRY_SCHEMA,
    )
    assert content(table.lookup(lookup_keys_df)) == {"": 1, "a0": 1, "b": 2}
