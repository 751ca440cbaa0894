"""Refit the weights of the existing rules and calibrate their scores using labelled data."""

import sys

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import to_thousandths
from txnrisk.functions.values import is_finite
from txnrisk.operators.labels import filter_labelled
from txnrisk.operators.scoring import with_rule_components, with_score
from txnrisk.plans.scratch import materialize, new_scratch_path
from txnrisk.sources.tables import read_tables

RULE_COMPONENTS = ("base_score", "high_risk_flag", "large_amount_flag")
# Regularization strength: the coefficient on the sum of squared weights added to the mean log loss.
L2_PENALTY = 0.0005


def fit_rule_weights(labelled: DataFrame, penalty: float = L2_PENALTY) -> DataFrame:
    """Fit a ridge logistic regression and return its intercept and three weights, or no rows if a class is missing."""
    components = with_rule_components(
        labelled.filter(F.isnull("amount") | is_finite("amount"))
    )
    count_exprs = [F.count("*").alias("known"), F.count_if("is_fraud").alias("fraud")]
    cells = materialize(components.groupBy(*RULE_COMPONENTS).agg(*count_exprs))
    totals = cells.agg(
        F.sum("known").alias("training_rows"), F.sum("fraud").alias("fraud")
    )
    trainable = totals.filter("fraud > 0 AND fraud < training_rows")

    weights = {}
    if not trainable.isEmpty():
        # MLlib halves its L2 term. The tolerance is near the limit of double precision to keep weights reproducible.
        regression = LogisticRegression(
            weightCol="weight",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-15,
            maxIter=500,
        )
        model = regression.fit(_to_weighted_examples(cells))
        weights = {
            "intercept": model.intercept,
            **dict(zip(RULE_COMPONENTS, model.coefficients.tolist(), strict=True)),
        }
    terms = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values()))).cast(
        "map<string, double>"
    )
    return trainable.select(F.explode(terms).alias("term", "weight"), "training_rows")


def _to_weighted_examples(cells: DataFrame) -> DataFrame:
    """Convert cell counts to one MLlib row per cell and `label`, with rule component `features` and a `weight`."""
    by_label = F.stack(
        F.lit(2),
        F.lit(1.0),
        F.col("fraud"),
        F.lit(0.0),
        F.col("known") - F.col("fraud"),
    )
    features = array_to_vector(F.array(*RULE_COMPONENTS)).alias("features")
    return cells.select(features, by_label.alias("label", "weight")).filter(
        "weight > 0"
    )


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Return each score's label counts and its fraud probability, calibrated by isotonic regression."""
    counts = scored.groupBy("score").agg(
        F.count("*").alias("labelled_count"),
        F.count_if("is_fraud").alias("fraud_count"),
    )
    observed = materialize(counts).withColumn(
        "fraud_share", F.col("fraud_count") / F.col("labelled_count")
    )
    if observed.isEmpty():
        calibrated = observed.withColumnRenamed("fraud_share", "fraud_probability")
    else:
        regression = IsotonicRegression(
            featuresCol="finite",
            labelCol="fraud_share",
            weightCol="labelled_count",
            predictionCol="fraud_probability",
        )
        # Clamp the score: it has no lower bound, and MLlib rejects infinite values.
        examples = observed.withColumn(
            "finite", F.greatest("score", F.lit(-sys.float_info.max))
        )
        calibrated = regression.fit(examples).transform(examples)
    return calibrated.select(
        to_thousandths().alias("score_milli"),
        "labelled_count",
        "fraud_count",
        "fraud_probability",
    )


def refit_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the three rules on the labelled transactions."""
    return fit_rule_weights(
        filter_labelled(*read_tables(spark, data_dir, "transactions", "verdicts"))
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write and return a calibration table that maps each rule score to a fraud probability."""
    mapping = fit_calibration(
        with_score(
            filter_labelled(*read_tables(spark, data_dir, "transactions", "verdicts"))
        )
    )
    path = path or new_scratch_path(spark, "calibration")
    mapping.write.parquet(path)
    return spark.read.schema(mapping.schema).parquet(path)
