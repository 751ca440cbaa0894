"""Tests for the skew-safe operations against plain Python references, with a third of the rows on one hot key."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_same_rows,
    collect_column_by_key,
    collect_rows,
    run_sql,
)
from tests.support.tables import at, create_df
from txnrisk.definitions import sql_definition
from txnrisk.operators.labels import with_labels
from txnrisk.patterns import merchants
from txnrisk.plans.components import connected_components
from txnrisk.plans.hot_keys import find_hot_keys
from txnrisk.plans.joins import as_of_join, interval_join, salted_join
from txnrisk.plans.ranking import take_lowest_percent
from txnrisk.plans.running import (
    agg_following,
    agg_preceding,
    running_row_number,
    agg_cumulative,
    with_running_aggregates,
)
from txnrisk.plans.sessions import merge_sessions
from txnrisk.plans.small_tables import SmallTable
from txnrisk.schemas import LONG, STRING, TIMESTAMP, build_schema
from txnrisk.sources.tables import read_tables
from txnrisk.tuning import rule_sets

ROW_SCHEMA = build_schema(id=LONG, key=STRING, time=LONG, day=LONG, value=LONG)


def skewed_rows(count=1500):
    """Generate skewed rows: about a third share one key, a fifth have a null key, and half share one time."""
    rng = random.Random(3)
    times = [rng.choice([500, rng.randrange(1000)]) for _ in range(count)]
    keys = [
        rng.choices(["hot", None, f"key_{rng.randrange(200)}"], [5, 3, 7])[0]
        for _ in range(count)
    ]
    return [
        {
            "id": n,
            "key": key,
            "time": time,
            "day": time // 100,
            "value": rng.choice([None, rng.randrange(-50, 50)]),
        }
        for n, (key, time) in enumerate(zip(keys, times, strict=True))
    ]


ROWS = skewed_rows()


def group_rows(rows, keys):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups.values()


@pytest.mark.parametrize("session", ["spark", "strained"])
@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_running_aggregates_match_python_reference(request, session, keys):
    def aggregate_values(agg_func, rows):
        values = [row["value"] for row in rows if row["value"] is not None]
        return agg_func(values) if values else None

    expected = [
        {
            "id": row["id"],
            "place": n + 1,
            "sum_before": aggregate_values(sum, group[:n]),
            "least_after": aggregate_values(min, group[n + 1 :]),
            "most_today": aggregate_values(
                max, [other for other in group[: n + 1] if other["day"] == row["day"]]
            ),
            "rest_of_today": aggregate_values(
                sum, [other for other in group[n + 1 :] if other["day"] == row["day"]]
            ),
        }
        for group in group_rows(ROWS, keys)
        for n, row in enumerate(group)
    ]
    aggregates = {
        "place": running_row_number(),
        "sum_before": agg_preceding(F.sum, "value"),
        "least_after": agg_following(F.min, "value"),
        "most_today": agg_cumulative(F.max, "value", period="day"),
        "rest_of_today": agg_following(F.sum, "value", period="day"),
    }
    df = create_df(request.getfixturevalue(session), ROWS, ROW_SCHEMA)
    assert_same_rows(
        collect_rows(with_running_aggregates(df, keys, ["time", "id"], aggregates)),
        expected,
    )


def test_hot_key_slices_are_smaller_than_shuffle_partition(spark):
    total = 300_000
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(total).select("id", key.alias("key"), F.lit(0).alias("time"))
    hot_keys = find_hot_keys(df, ["key"], ["time", "id"])
    max_slice_size = (
        hot_keys.with_ordered_slice(df, "slice")
        .groupBy("key", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert (
        max_slice_size < total / int(spark.conf.get("spark.sql.shuffle.partitions")) / 2
    )
    assert df.filter(hot_keys.is_hot).count() == total // 3
    assert find_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how):
    left = create_df(strained, ROWS, ROW_SCHEMA)
    right_rows = [
        {"key": key, "extra": n}
        for n, key in enumerate(["hot", "hot", None, "key_1", "absent"])
    ]
    right = create_df(strained, right_rows, build_schema(key=STRING, extra=LONG))
    salted = salted_join(left, right, ["key"], how, spread_by="id")
    assert_same_rows(collect_rows(salted), collect_rows(left.join(right, ["key"], how)))


@pytest.mark.parametrize("keys", [["key"], []])
def test_interval_join_matches_plain_join_with_skew_on_both_sides(strained, keys):
    left = create_df(strained, ROWS[:300], ROW_SCHEMA).dropna()
    right = (
        create_df(strained, ROWS[300:500], ROW_SCHEMA)
        .dropna()
        .selectExpr(*keys, "id AS other", "time AS moment")
    )
    bounds = F.col("time"), F.col("time") + F.col("value")
    joined = interval_join(
        left, right, keys, bounds, "moment", interval_id="id", point_id="other"
    )
    assert_same_rows(
        collect_rows(joined),
        collect_rows(
            left.join(right, keys or None).filter(F.col("moment").between(*bounds))
        ),
    )


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    total = 300_000
    df = session.range(total).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined = salted_join(df, df.groupBy("key").count(), ["key"], spread_by="id")
    for result in (
        joined,
        with_running_aggregates(df, ["key"], ["id"], {"count": running_row_number()}),
    ):
        partitions = collect_rows(
            result.filter("count > 0")
            .select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert sum(partition["count"] for partition in partitions) == total
        assert max(partition["count"] for partition in partitions) < total / 6


@pytest.mark.parametrize("max_small_rows", [1000, 3], ids=["in place", "shuffled"])
@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_as_of_join_finds_latest_effective_version(strained, keys, max_small_rows):
    versions = [
        {"key": key, "time": 100 + 50 * n, "version": n}
        for n, key in enumerate(["key_1", "key_2", "hot"] * 5)
    ]
    rows = [*ROWS, {"id": -1, "key": "hot", "time": None}]

    def get_effective_version(row):
        candidates = [
            version
            for version in versions
            if all(version[key] == row[key] for key in keys)
        ]
        return max(
            (
                v["version"]
                for v in candidates
                if row["time"] is not None and v["time"] <= row["time"]
            ),
            default=None,
        )

    versions_df = create_df(
        strained,
        [*versions, {"key": "hot", "version": 99}],
        build_schema(key=STRING, time=LONG, version=LONG),
    )
    joined = as_of_join(
        create_df(strained, rows, ROW_SCHEMA),
        versions_df,
        keys,
        "time",
        row_id="id",
        name="found",
        max_small_rows=max_small_rows,
    )
    assert collect_column_by_key(
        joined.select("id", "found.version"), "id", "version"
    ) == {r["id"]: get_effective_version(r) for r in rows}


def test_take_lowest_percent_rounds_quota_up(strained):
    rows = [row for row in ROWS if row["key"]]
    expected = [
        {"id": row["id"], "group_size": len(group), "quota": quota}
        for group in group_rows(rows, ["key"])
        for quota in [-(-len(group) * 40 // 100)]
        for row in group[:quota]
    ]
    assert_same_rows(
        collect_rows(
            take_lowest_percent(
                create_df(strained, rows, ROW_SCHEMA),
                ["key"],
                ["day", "time", "id"],
                40,
            )
        ),
        expected,
    )


def test_small_table_is_none_above_row_limit(spark):
    assert SmallTable.if_at_most(spark.range(11), 10) is None
    assert sorted(SmallTable.if_at_most(spark.range(10), 10).values("id")) == list(
        range(10)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 1000])
def test_small_table_search_finds_every_insertion_point(spark, size):
    evens = SmallTable.first_rows(spark.range(2 * size - 2, -1, -2), size)
    counts = evens.with_count_up_to(
        spark.range(-1, 2 * size + 2), "count", [F.col("id")]
    ).filter("count >= 0")
    assert collect_column_by_key(counts, "id", "count") == {
        n: min(n // 2 + 1, size) for n in range(-1, 2 * size + 2)
    }


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(300), 300)
    star = [(1200, n) for n in range(1000, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001)]
    edges = [
        {"a": a, "b": b} for a, b in [*pairwise(chain), *star, *cycle, (3000, 3000)]
    ]
    roots = collect_column_by_key(
        connected_components(create_df(spark, edges, build_schema(a=LONG, b=LONG))),
        "node",
        "root",
    )
    assert roots == {
        node: node // 1000 * 1000
        for node in [*range(1, 300), *range(1001, 1201), 2001, 2002]
    }


def test_session_ends_only_when_gap_is_exceeded(spark):
    spans = [(0, 0), (30, 30), (30, 200), (90, 100), (230, 230), (261, 261)]
    rows = [
        {"key": "a", "first_ts": at(minutes=first), "last_ts": at(minutes=last), "n": 1}
        for first, last in spans
    ]
    sessions = create_df(
        spark,
        rows,
        build_schema(key=STRING, first_ts=TIMESTAMP, last_ts=TIMESTAMP, n=LONG),
    )
    expected = [
        {"first_ts": at(minutes=0), "last_ts": at(minutes=230), "n": 5},
        {"first_ts": at(minutes=261), "last_ts": at(minutes=261), "n": 1},
    ]
    assert_same_rows(
        collect_rows(merge_sessions(sessions, ["key"], timedelta(minutes=30), ["n"])),
        expected,
    )


@pytest.mark.parametrize(
    "contested_above", [0, 10**9], ids=["all contested", "none contested"]
)
def test_merchant_fraud_rates_are_independent_of_contested_threshold(
    spark, awkward_dir, contested_above
):
    transactions, verdicts = read_tables(spark, awkward_dir, "transactions", "verdicts")
    rates = merchants.fraud_rate_on_arrival(transactions, verdicts, contested_above)
    assert_same_rows(
        collect_rows(rates),
        run_sql(sql_definition(merchants.merchant_fraud_rate_as_of), awkward_dir),
    )


def test_all_rule_sets_are_evaluated_across_multiple_passes(spark, awkward_dir):
    transactions, verdicts, candidates = read_tables(
        spark, awkward_dir, "transactions", "verdicts", "rule_sets"
    )
    comparison = rule_sets.compare_rule_sets(
        with_labels(transactions, verdicts), candidates, rule_sets_per_pass=2
    )
    assert_same_rows(
        collect_rows(comparison),
        run_sql(sql_definition(rule_sets.backtest_rule_sets), awkward_dir),
    )
