"""Tests for the trained models: held-out accuracy, temporal leakage, and fits against a NumPy reference."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.awkward import awkward_tables
from tests.support.compare import (
    area_under_curve,
    assert_same_rows,
    collect_column_by_key,
    collect_rows,
    run_sql,
)
from tests.support.streams import delete_last_commits, split_into_batches
from tests.support.tables import (
    at,
    append_data_file,
    create_df,
    message,
    payment,
    make_verdict,
    write_data_folder,
)
from txnrisk.catalog import jobs
from txnrisk.models import (
    anomalies,
    online,
    promotion,
    reasons,
    retraining,
    rule_fitting,
    serving,
    walk_forward,
)
from txnrisk.models.features import AMOUNT, COUNTRY, DEVICE, PAYMENT_FEATURES, with_bins
from txnrisk.models.scorecard import Scorecard
from txnrisk.operators.labels import weekly_label_changes
from txnrisk.review import live_queue
from txnrisk.schemas import BOOLEAN, DOUBLE, TIMESTAMP, build_schema
from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import read_tables, stream_table

ARCHIVE_LABELS = "SELECT record_id AS id, is_fraud FROM {{labelled_archive}} WHERE is_fraud IS NOT NULL"
PAYMENT_LABELS = "SELECT transaction_id AS id, is_fraud FROM {{current_labels}}"
# Job -> (label join key, prediction column, minimum ROC AUC).
ACCURACY = {
    "walk_forward_retraining": ("record_id", "fraud_probability", 0.75),
    "retrain_fraud_model": ("record_id", "fraud_probability", 0.75),
    "retrain_from_label_queue": ("tx_id", "fraud_probability", 0.6),
    "stream_model_scoring": ("transaction_id", "fraud_probability", 0.7),
    "anomaly_scores": ("record_id", "anomaly_score", 0.7),
}
LATER_CASES = """
SELECT tx_id, min(queued_at) AS first_queued_at FROM {{queue_lines}}
WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING first_queued_at >= '2025-10-01'
"""
TRAINING_ROWS_PER_WEEK = """
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', received_date)::DATE AS week_start
    FROM {{scored_archive}} WHERE received_date >= DATE '2025-09-15'
), known AS (
    SELECT greatest(min(received_at), min(decided_at)) AS since
    FROM {{scored_archive}} JOIN {{distinct_verdicts}} USING (transaction_id)
    WHERE is_fraud IS NOT NULL GROUP BY record_id
)
SELECT week_start, (SELECT count(*) FROM known WHERE since < week_start) AS training_rows FROM weeks
"""


def held_out_area(rows, data_dir, key, estimate):
    labels = run_sql(ARCHIVE_LABELS if key == "record_id" else PAYMENT_LABELS, data_dir)
    is_fraud = {label["id"]: label["is_fraud"] for label in labels}
    return area_under_curve(
        [(row[estimate], is_fraud[row[key]]) for row in rows if row[key] in is_fraud]
    )


def check_accuracy(spark, data_dir, name):
    key, prediction_col, min_auc = ACCURACY[name]
    rows = collect_rows(jobs()[name](spark, data_dir))
    assert all(
        math.isfinite(row[prediction_col]) and 0 <= row.get("fraud_probability", 0) <= 1
        for row in rows
    )
    assert held_out_area(rows, data_dir, key, prediction_col) >= min_auc


@pytest.mark.parametrize("name", ACCURACY)
def test_accuracy_on_held_out_labels(side_by_side, spark, large_sample_dir, name):
    side_by_side(partial(check_accuracy, spark, large_sample_dir))


def test_retraining_outperforms_rules_and_records_auc(spark, sample_dir, tmp_path):
    rows = collect_rows(
        retraining.retrain_fraud_model(spark, sample_dir, path=str(tmp_path))
    )
    compute_auc = partial(held_out_area, rows, sample_dir, "record_id")
    recorded_auc = collect_column_by_key(
        spark.read.parquet(f"{tmp_path}/quality"), "scorer", "auc"
    )
    assert recorded_auc == pytest.approx(
        {"model": compute_auc("fraud_probability"), "rules": compute_auc("rule_score")}
    )
    assert recorded_auc["model"] > recorded_auc["rules"]
    assert Scorecard.load(Folder(spark, f"{tmp_path}/model")).training_rows > 0


def test_tags_and_future_data_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    cutoff = at(days=-2)
    horizon = at(days=7)
    tables = awkward_tables()
    snapshot_dir = write_data_folder(
        tmp_path,
        transactions=[
            row | {"labels": None}
            for row in tables["transactions"]
            if row["received_at"] < horizon
        ],
        verdicts=[row for row in tables["verdicts"] if row["decided_at"] < cutoff],
    )
    snapshot_predictions, full_predictions = (
        collect_column_by_key(
            retraining.retrain_fraud_model(spark, data_dir, cutoff),
            "record_id",
            "fraud_probability",
        )
        for data_dir in (snapshot_dir, awkward_dir)
    )
    assert len(set(snapshot_predictions.values())) > 10
    assert {
        record_id: full_predictions[record_id] for record_id in snapshot_predictions
    } == pytest.approx(snapshot_predictions)
    assert set(full_predictions) == {
        row["record_id"]
        for row in tables["transactions"]
        if row["received_at"] >= cutoff
    }


def test_queue_cases_after_cutoff_are_scored_despite_missing_fields(spark, awkward_dir):
    rows = collect_rows(retraining.retrain_from_label_queue(spark, awkward_dir))
    assert_same_rows(rows, run_sql(LATER_CASES, awkward_dir))
    assert all(0 <= row["fraud_probability"] <= 1 for row in rows)


def test_served_model_scores_every_message_deterministically(spark, awkward_dir):
    predictions = collect_column_by_key(
        serving.stream_model_scoring(spark, awkward_dir),
        "message_id",
        "fraud_probability",
    )
    payloads = {
        row["message_id"]: row["payload"] for row in awkward_tables()["raw_messages"]
    }
    assert predictions.keys() == payloads.keys()
    assert all(0 < prediction < 1 for prediction in predictions.values())
    assert len(
        {(payloads[n], prediction) for n, prediction in predictions.items()}
    ) == len(set(payloads.values()))


def test_walk_forward_trains_on_data_available_at_each_week_start(
    strained, awkward_dir, tmp_path
):
    scored = walk_forward.walk_forward_retraining(
        strained, awkward_dir, path=str(tmp_path)
    )
    weeks = run_sql(TRAINING_ROWS_PER_WEEK, awkward_dir)
    assert_same_rows(
        collect_rows(scored.select("week_start", "training_rows").distinct()), weeks
    )
    assert Folder(strained, f"{tmp_path}/models").names() == sorted(
        str(week["week_start"]) for week in weeks
    )
    assert strained.read.parquet(f"{tmp_path}/quality").filter(
        "scorer = 'model'"
    ).count() == len(weeks)

    standalone_scored = retraining.retrain_fraud_model(
        strained, awkward_dir, cutoff=at()
    )
    expected = collect_column_by_key(
        standalone_scored, "record_id", "fraud_probability"
    )
    week_predictions = collect_column_by_key(
        scored.filter(F.col("week_start") == at().date()),
        "record_id",
        "fraud_probability",
    )
    assert week_predictions
    assert week_predictions == pytest.approx(
        {record_id: expected[record_id] for record_id in week_predictions}
    )


def test_repeated_label_flips_produce_one_delta_per_week(spark):
    alternating_verdicts = [
        make_verdict(n, "tx_1", n % 2 == 1, at(minutes=n)) for n in range(12_001)
    ]
    deltas = weekly_label_changes(create_df(spark, alternating_verdicts, "verdicts"))
    assert_same_rows(
        collect_rows(deltas),
        [{"known_step": 1, "fraud_step": 1}, {"known_step": 0, "fraud_step": -1}],
    )


@pytest.mark.parametrize(
    ("verdicts", "expected"), [([], 0.0), ([False], 0.0), ([True, True], 1.0)]
)
def test_prediction_falls_back_to_fraud_rate_without_both_classes(
    spark, verdicts, expected
):
    binned = with_bins(
        create_df(spark, [payment(0), payment(1, amount=900.0)], "transactions"),
        PAYMENT_FEATURES,
    )
    verdicts_df = create_df(
        spark,
        [make_verdict(n, f"tx_{n}", is_fraud) for n, is_fraud in enumerate(verdicts)],
        "verdicts",
    )
    model = retraining.train_before(binned, verdicts_df, PAYMENT_FEATURES, at(days=1))
    assert collect_column_by_key(
        binned.withColumn("p", model.probability()), "record_id", "p"
    ) == {0: expected, 1: expected}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_refitted_rule_weights_match_newtons_method(request, spark, data):
    data_dir = request.getfixturevalue(data)
    labelled_sql = "SELECT * FROM {{labelled_archive}} WHERE is_fraud IS NOT NULL AND isfinite(coalesce(amount, 0))"
    rows = run_sql(labelled_sql, data_dir)
    features = np.array(
        [
            [1, *(row[component] for component in rule_fitting.RULE_COMPONENTS)]
            for row in rows
        ]
    )
    labels = np.array([row["is_fraud"] for row in rows])
    ridge = np.diag([0, 0.001, 0.001, 0.001])
    weights = np.zeros(4)
    for _ in range(30):
        predictions = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * predictions * (1 - predictions)) @ features / len(
            rows
        ) + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (predictions - labels) / len(rows) + ridge @ weights
        )

    fitted = collect_rows(rule_fitting.refit_rule_weights(spark, data_dir))
    expected = dict(
        zip(["intercept", *rule_fitting.RULE_COMPONENTS], weights, strict=True)
    )
    assert {row["term"]: row["weight"] for row in fitted} == pytest.approx(
        expected, abs=1e-6
    )
    assert {row["training_rows"] for row in fitted} == {len(rows)}


def test_flags_exactly_top_one_percent_by_anomaly_score(strained, awkward_dir):
    rows = collect_rows(anomalies.anomaly_scores(strained, awkward_dir))
    assert len(rows) == len(awkward_tables()["transactions"])
    ranked = sorted(rows, key=lambda row: (-row["anomaly_score"], row["record_id"]))
    assert [row["is_anomaly"] for row in ranked] == [
        rank < len(rows) / 100 for rank in range(len(rows))
    ]


def test_reasons_rank_features_that_raise_odds_by_contribution(spark):
    model = Scorecard(
        baseline=-1.0, points={AMOUNT: [-0.5] * 8 + [1.5] * 3, COUNTRY: [-0.1, 2.0]}
    )
    payments = [
        payment(1),
        payment(2, amount=900.0),
        payment(3, amount=900.0, is_high_risk_country=True),
    ]
    binned = with_bins(
        create_df(spark, payments, "transactions"), model.points
    ).withColumn("rule_score", F.lit(0.0))
    expected = [
        {
            "record_id": 2,
            "place": 1,
            "reason": "amount: 700 to 1000",
            "odds_factor": math.exp(1.5),
        },
        {
            "record_id": 3,
            "place": 1,
            "reason": "country: high-risk",
            "odds_factor": math.exp(2.0),
        },
        {
            "record_id": 3,
            "place": 2,
            "reason": "amount: 700 to 1000",
            "odds_factor": math.exp(1.5),
        },
    ]
    assert_same_rows(collect_rows(reasons.explain_alerts(binned, model)), expected)


def test_every_predicted_fraud_has_top_reason(spark, sample_dir):
    transactions, verdicts = read_tables(spark, sample_dir, "transactions", "verdicts")
    binned = reasons.build_explainable_archive(transactions, verdicts)
    cutoff = retraining.ARCHIVE_CUTOFF
    model = retraining.train_before(
        binned, verdicts, reasons.EXPLAINABLE_FEATURES, cutoff
    )
    held_out = binned.filter(F.col("received_at") >= cutoff).withColumn(
        "fraud_probability", model.probability()
    )
    predictions = collect_rows(held_out.select("record_id", "fraud_probability"))
    top_reasons = collect_rows(
        reasons.model_alert_reasons(spark, sample_dir).filter(
            "place = 1 AND odds_factor > 1"
        )
    )
    assert top_reasons
    assert_same_rows(
        top_reasons, [row for row in predictions if row["fraud_probability"] >= 0.5]
    )
    assert (
        held_out_area(predictions, sample_dir, "record_id", "fraud_probability") >= 0.75
    )


def test_merchant_reason_requires_fraud_history_at_that_merchant(spark, tmp_path):
    merchants = ["store bad", "store good"]
    payments = [
        payment(n, merchant=merchants[n % 2], ts=at(hours=n)) for n in range(204)
    ]
    verdicts = [
        make_verdict(n, f"tx_{n}", n % 2 == 0, at(hours=n, minutes=1))
        for n in range(200)
    ]
    data_dir = write_data_folder(tmp_path, transactions=payments, verdicts=verdicts)
    merchant_reasons = reasons.model_alert_reasons(
        spark, data_dir, at(hours=200)
    ).filter("feature = 'merchant'")
    reason = "merchant: store bad (fraud in 100 of 100 judged payments)"
    assert collect_column_by_key(merchant_reasons, "record_id", "reason") == {
        200: reason,
        202: reason,
    }


def test_live_queue_review_covers_all_cases_and_is_idempotent(
    spark, large_sample_dir, tmp_path
):
    expected = run_sql(live_queue.QUEUE_CASES_SQL, large_sample_dir)
    for run in ("first", "second"):
        paths = {"queue": f"{tmp_path}/queue", "path": f"{tmp_path}/{run}"}
        cases = collect_rows(
            live_queue.live_queue_review_and_retrain(spark, large_sample_dir, **paths)
        )
        assert_same_rows(cases, expected)
    assert all(
        (case["is_fraud"] is None)
        != (case["place"] is case["fraud_probability"] is None)
        for case in cases
    )
    ranked = sorted(
        (case for case in cases if case["place"]),
        key=lambda c: (-c["fraud_probability"], c["tx_id"]),
    )
    assert [case["place"] for case in ranked] == list(range(1, len(ranked) + 1))
    assert held_out_area(ranked, large_sample_dir, "tx_id", "fraud_probability") >= 0.6
    assert spark.read.parquet(f"{tmp_path}/second/worklist").count() == len(ranked)
    assert Scorecard.load(
        Folder(spark, f"{tmp_path}/second/model")
    ).training_rows == len(cases) - len(ranked)


def test_model_catches_more_fraud_than_rules_at_equal_alert_volume(spark, sample_dir):
    days = collect_rows(promotion.model_versus_rules(spark, sample_dir))
    assert all(
        day["caught_by_model"] <= min(day["alert_count"], day["fraud_count"])
        for day in days
    )
    assert sum(day["caught_by_model"] for day in days) > sum(
        day["caught_by_rules"] for day in days
    )


def test_model_alert_budget_matches_daily_rule_alert_count(strained):
    # (day, rule score, probability, label). On the first day, four payments tie for rank 2.
    cases = [
        (0, 0.1, 0.9, True),
        (0, 1.0, 0.5, True),
        *[(0, 0.1, 0.5, False)] * 3,
        (0, 1.4, 0.1, False),
    ]
    cases += [
        (1, 0.2, 0.9, True),
        *((2, float(n < 30), n / 100, n >= 60) for n in range(100)),
    ]
    schema = build_schema(
        received_at=TIMESTAMP,
        rule_score=DOUBLE,
        fraud_probability=DOUBLE,
        is_fraud=BOOLEAN,
    )
    rows = [
        dict(zip(schema.names, (at(days=day), *rest), strict=True))
        for day, *rest in cases
    ]
    expected = [
        {
            "received_date": at(days=0).date(),
            "alert_count": 2,
            "caught_by_rules": 1,
            "caught_by_model": 1.25,
        },
        {
            "received_date": at(days=1).date(),
            "alert_count": 0,
            "caught_by_rules": 0,
            "caught_by_model": 0.0,
        },
        {
            "received_date": at(days=2).date(),
            "alert_count": 30,
            "caught_by_rules": 0,
            "caught_by_model": 30.0,
        },
    ]
    assert_same_rows(
        collect_rows(
            promotion.compare_at_equal_alert_volume(create_df(strained, rows, schema))
        ),
        expected,
    )


def test_serving_rejects_model_with_history_features(spark, awkward_dir, tmp_path):
    model = Scorecard(10, 0.1, -2.0, {DEVICE: [0.0, -0.5, 0.1, 2.0]})
    folder = Folder(spark, f"{tmp_path}/model")
    model.save(folder)
    assert Scorecard.load(folder) == model
    messages = stream_table(spark, awkward_dir, "raw_messages")
    with pytest.raises(ValueError, match="device"):
        serving.model_scoring_job(
            messages, folder.path, f"{tmp_path}/scored", f"{tmp_path}/checkpoints"
        )


def test_online_updates_match_full_retraining_and_reach_running_scorer(
    spark, awkward_dir, tmp_path
):
    transactions, verdicts = read_tables(spark, awkward_dir, "transactions", "verdicts")
    model = online.OnlineModel(spark, f"{tmp_path}/versions")
    archive_snapshots = [transactions.filter(F.col("received_at") < at()), transactions]
    read_stream = partial(stream_table, spark, write_data_folder(tmp_path))
    with model.scoring_job(
        read_stream("raw_messages"), f"{tmp_path}/scored", f"{tmp_path}/serve"
    ).started() as (scoring_query,):
        for batch_id, batch in enumerate(split_into_batches("verdicts", 2)):
            append_data_file(tmp_path, "verdicts", batch)
            model.learning_job(
                read_stream("verdicts"),
                archive_snapshots[batch_id],
                f"{tmp_path}/learn",
            ).drain()
            delete_last_commits(tmp_path / "learn")
            append_data_file(
                tmp_path, "raw_messages", [message(batch_id, {"amount": 900})]
            )
            scoring_query.processAllAvailable()
    assert collect_column_by_key(
        spark.read.parquet(f"{tmp_path}/scored"), "message_id", "model_version"
    ) == {0: 0, 1: 1}

    binned = with_bins(transactions, PAYMENT_FEATURES)
    retrained, (_, updated) = (
        retraining.train_before(binned, verdicts, PAYMENT_FEATURES, at(days=999)),
        model.newest(),
    )
    assert (updated.training_rows, updated.fraud_share) == (
        retrained.training_rows,
        retrained.fraud_share,
    )
    for feature in PAYMENT_FEATURES:
        assert updated.points[feature] == pytest.approx(retrained.points[feature])
