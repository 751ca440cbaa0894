"""Topic health checks: missing offsets, run coverage gaps, and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from txnrisk.functions.clock import utc_date, utc_hour
from txnrisk.functions.scoring import is_alert, risk_score
from txnrisk.functions.values import decimal_number, null_to_empty, null_to_zero
from txnrisk.operators.deliveries import TOPIC_ORDER
from txnrisk.operators.messages import parse_payload
from txnrisk.operators.scoring import score_messages
from txnrisk.plans.joins import as_of_join, salted_join
from txnrisk.plans.running import agg_preceding, agg_cumulative, with_running_aggregates
from txnrisk.plans.scratch import materialize
from txnrisk.schemas import STRING, TRANSACTION_PAYLOAD_SCHEMA, build_schema
from txnrisk.sources.tables import read_table, read_tables

# The JSON type that producers should send for each key; null is allowed for all.
EXPECTED_JSON_TYPES = {
    **dict.fromkeys(TRANSACTION_PAYLOAD_SCHEMA.names, "string"),
    "amount": "number",
    "is_high_risk_country": "boolean",
    "labels": "array",
}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges per `topic` and partition, with the broker timestamps before and after each.

    Gaps are detected from offsets alone, packed 64 per row. A second pass looks up the boundary messages' timestamps;
    it shuffles the other messages only if the materialized gaps table is too large to broadcast.
    """
    keys = ["topic", "topic_partition"]
    ranges = with_running_aggregates(
        _find_contiguous_offsets(messages, keys),
        keys,
        ["first"],
        {"last_seen": agg_preceding(F.max, "last")},
    )
    gaps = materialize(
        ranges.filter("first - last_seen > 1").select(
            F.struct(*keys).alias("part"), "last_seen", "first"
        )
    )
    boundaries = gaps.withColumn(
        "topic_offset", F.explode(F.array("last_seen", "first"))
    )
    timestamps = messages.select(
        F.struct(*keys).alias("part"), "topic_offset", "broker_ts"
    )
    last_seen = F.col("last_seen")
    first = F.col("first")
    offset = F.col("topic_offset")
    gaps_with_ts = (
        timestamps.join(boundaries, ["part", "topic_offset"])
        .groupBy("part", "last_seen", "first")
        .agg(
            F.max(F.when(offset == last_seen, F.col("broker_ts"))).alias("before_ts"),
            F.min(F.when(offset == first, F.col("broker_ts"))).alias("after_ts"),
        )
    )
    return gaps_with_ts.select(
        "part.*",
        (last_seen + 1).alias("gap_start"),
        (first - 1).alias("gap_end"),
        (first - last_seen - 1).alias("missing_count"),
        "before_ts",
        "after_ts",
    )


def _find_contiguous_offsets(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Return `first` and `last` for each contiguous range in a 64-offset block. Blocks are shuffled as bitmasks."""
    offset = F.col("topic_offset")
    base = F.col("base")
    mask = F.col("mask")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    blocks = materialize(
        messages.groupBy(*keys, offset.bitwiseAND(-64).alias("base")).agg(
            F.bit_or(bit).alias("mask")
        )
    )

    def find_boundaries(neighbour_mask: Column, full_block_pos: int) -> Column:
        boundary_mask = mask.bitwiseAND(F.bitwise_not(neighbour_mask))
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda pos: F.getbit(boundary_mask, pos) == 1,
        )
        return F.transform(
            F.when(mask == -1, F.lit([full_block_pos])).otherwise(positions),
            lambda pos: base + pos,
        )

    starts = find_boundaries(F.shiftleft(mask, 1), 0)
    ends = find_boundaries(F.shiftrightunsigned(mask, 1), 63)
    return blocks.select(
        *keys, F.inline(F.arrays_zip(starts, ends)).alias("first", "last")
    )


def count_active_runs(runs: DataFrame) -> DataFrame:
    """Return the number of `active` runs as of each `broker_ts` at which a run starts or ends."""
    ended_at = F.timestamp_micros(
        F.unix_micros("started_at") + F.col("run_seconds").cast("long") * 1_000_000
    )
    events = runs.filter("run_seconds IS NULL OR run_seconds > 0").select(
        F.stack(F.lit(2), "started_at", F.lit(1), ended_at, F.lit(-1)).alias(
            "broker_ts", "change"
        )
    )
    deltas = events.dropna().groupBy("broker_ts").agg(F.sum("change").alias("change"))
    return with_running_aggregates(
        deltas,
        [],
        ["broker_ts"],
        {"active": agg_cumulative(F.sum, "change")},
        shaped_like=events,
    )


def hourly_run_coverage(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return hourly counts of messages missed by all runs, missed alerts, and messages covered by multiple runs."""
    projected = messages.select(*TOPIC_ORDER, "payload")
    coverage = as_of_join(
        projected,
        count_active_runs(runs),
        [],
        "broker_ts",
        row_id="message_id",
        name="coverage",
    )
    coverage = coverage.withColumn("run_count", null_to_zero("coverage.active"))
    is_missed = F.col("run_count") == 0
    # Only missed messages need a score, so skip parsing the other payloads.
    scored = score_messages(
        coverage.withColumn("payload", F.when(is_missed, F.col("payload")))
    )
    return scored.groupBy(utc_hour("broker_ts").alias("hour_start")).agg(
        F.count("*").alias("message_count"),
        F.count_if(is_missed).alias("missed_count"),
        F.count_if(F.col("run_count") > 1).alias("overlap_count"),
        F.count_if(is_missed & is_alert()).alias("missed_alerts"),
    )


def daily_key_types(messages: DataFrame) -> DataFrame:
    """Count JSON objects by day, top-level key and value type, and flag whether each key and type is expected."""
    objects = parse_payload(messages, MapType(STRING, VariantType())).filter(
        F.isnotnull("body")
    )
    entries = objects.select(
        utc_date("broker_ts").alias("broker_date"),
        F.posexplode_outer("body").alias("place", "field_name", "value"),
    )
    counts = materialize(
        entries.groupBy(
            "broker_date", "field_name", _json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("message_count"),
            F.count_if(null_to_zero("place") == 0).alias("objects"),
        )
    )
    objects_per_day = counts.groupBy("broker_date").agg(
        F.sum("objects").alias("day_objects")
    )
    allowed = [
        f"{json_type}:{key}"
        for key, expected in EXPECTED_JSON_TYPES.items()
        for json_type in (expected, "null")
    ]
    field_counts = counts.dropna(subset=["field_name"])
    return salted_join(
        field_counts, objects_per_day, ["broker_date"], spread_by="field_name"
    ).select(
        "broker_date",
        "field_name",
        "json_type",
        "message_count",
        (F.col("message_count") / F.col("day_objects")).alias("share"),
        F.concat_ws(":", "json_type", "field_name").isin(allowed).alias("expected"),
    )


def _json_type(value: Column) -> Column:
    """Return a variant's JSON type name, inferred from the first character of its serialized form."""
    types = {
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
        "n": "null",
    }
    first_char = F.coalesce(F.to_json(value).substr(1, 1), F.lit("n"))
    return F.coalesce(
        F.map_from_arrays(F.lit(list(types)), F.lit(list(types.values())))[first_char],
        F.lit("number"),
    )


def rescore_mistyped(messages: DataFrame) -> DataFrame:
    """Return the messages whose score changes when quoted numbers or booleans are coerced to their intended types."""
    scored = score_messages(messages, "transaction_id")
    candidates = scored.filter(F.isnull("amount") | F.isnull("is_high_risk_country"))
    as_strings = parse_payload(
        candidates, build_schema(amount=STRING, is_high_risk_country=STRING)
    )
    rescored = as_strings.select(
        "message_id",
        "transaction_id",
        decimal_number("body.amount").alias("meant_amount"),
        F.lower(null_to_empty("body.is_high_risk_country"))
        .isin("true", "1")
        .alias("meant_high_risk"),
        "score",
    ).withColumn("meant_score", risk_score("meant_amount", "meant_high_risk"))
    return rescored.filter("meant_score != score").withColumn(
        "alert_lost", is_alert("meant_score") & ~is_alert()
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets missing from the landed copies of both topics, which indicate message loss."""
    raw, alerts = read_tables(spark, data_dir, "raw_messages", "alert_messages")
    return find_offset_gaps(
        raw.withColumn("topic", F.lit("raw")).union(
            alerts.withColumn("topic", F.lit("alerts"))
        )
    )


def run_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per hour that were skipped or scored twice by short runs starting from the latest offset."""
    return hourly_run_coverage(
        *read_tables(spark, data_dir, "raw_messages", "scorer_runs")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and value types that producers send, to detect drift that the fixed schema would hide."""
    return daily_key_types(read_table(spark, data_dir, "raw_messages"))


def mistyped_message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages whose quoted amount or country flag was parsed as null, and flag any missed alerts."""
    return rescore_mistyped(read_table(spark, data_dir, "raw_messages"))
