"""Compare sketch estimates with exact results, on data large enough for every sketch to start compressing."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows, run_sql
from tests.support.tables import write_data_folder
from txnrisk.reports import sketches
from txnrisk.schemas import TABLE_SCHEMAS
from txnrisk.sources.synthetic import generate_transactions
from txnrisk.sources.tables import table_path

EXACT_REACH = """
SELECT merchant, date_trunc('week', received_date)::DATE AS week_start, count(*) AS row_count,
       count(DISTINCT nullif(card_id, '')) AS cards, count(DISTINCT nullif(device_id, '')) AS devices
FROM {{scored_archive}} WHERE merchant <> '' GROUP BY ALL
"""
SORTED_AMOUNTS = """
SELECT merchant, currency, list(spend ORDER BY spend) AS amounts
FROM {{scored_archive}} WHERE spend IS NOT NULL GROUP BY ALL
"""
ALERTS_PER_IDENTIFIER = """
WITH alerts AS (SELECT user_id, card_id, device_id, ip, merchant FROM {{scored_archive}} WHERE score >= 1)
SELECT kind, identifier, count(*) AS alerts, (SELECT count(*) FROM alerts) AS total
FROM (UNPIVOT alerts ON COLUMNS(*) INTO NAME kind VALUE identifier) WHERE identifier <> '' GROUP BY kind, identifier
"""


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    data_dir = write_data_folder(tmp_path_factory.mktemp("busy"))
    sequence_no = F.col("sequence_no")
    skewed_user_id = F.when(sequence_no % 3 == 0, "a third").when(
        sequence_no % 57 == 1, "just over 1%"
    )
    payments_df = generate_transactions(spark, 150_000).withColumns(
        {
            "record_id": sequence_no,
            "received_at": F.timestamp_seconds(sequence_no * 8),
            "device_id": F.col("ip"),
            "user_id": F.coalesce(
                skewed_user_id.when(sequence_no % 240 == 2, "just under 0.5%"),
                "user_id",
            ),
        }
    )
    payments_df.to(TABLE_SCHEMAS["transactions"]).write.mode("append").parquet(
        table_path(data_dir, "transactions")
    )
    return data_dir


@pytest.fixture(params=["busy_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, *keys):
    rows_by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def test_weekly_reach_is_within_five_percent(spark, data_dir):
    estimated = index_by_key(
        collect_rows(sketches.approx_merchant_reach(spark, data_dir)),
        "merchant",
        "week_start",
    )
    exact = index_by_key(run_sql(EXACT_REACH, data_dir), "merchant", "week_start")
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["row_count"] == row["row_count"]
        for kind in ("cards", "devices"):
            assert estimated[key][f"approx_{kind}"] == pytest.approx(
                row[kind], rel=0.05
            )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    estimated = index_by_key(
        collect_rows(sketches.approx_amount_quantiles(spark, data_dir)),
        "merchant",
        "currency",
    )
    exact = index_by_key(run_sql(SORTED_AMOUNTS, data_dir), "merchant", "currency")
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        amounts = exact[key]["amounts"]
        assert (row["amount_count"], row["large_count"]) == (
            len(amounts),
            sum(amount > 700 for amount in amounts),
        )
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}"]
            tolerance = 0.002 * len(amounts) + 1
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(amounts)
                <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_identifiers(spark, data_dir):
    estimated = index_by_key(
        collect_rows(sketches.approx_heavy_hitters(spark, data_dir)),
        "kind",
        "identifier",
    )
    exact = index_by_key(run_sql(ALERTS_PER_IDENTIFIER, data_dir), "kind", "identifier")
    assert {
        key for key, row in exact.items() if row["alerts"] >= 0.01 * row["total"]
    } <= estimated.keys()
    for key, row in estimated.items():
        alert_count = exact[key]["alerts"]
        total_alerts = exact[key]["total"]
        assert row["total_alerts"] == total_alerts
        assert (
            alert_count
            >= 0.005 * total_alerts
            >= abs(row["approx_alerts"] - alert_count)
        )
