"""Fraud scorecard: a logistic regression on binned features, stored as a human-readable table of points.

Training uses MLlib. Inference is a plain column expression, so it runs inside any batch or streaming query.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from statistics import fmean

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.values import double_array_lit
from txnrisk.models.features import (
    ARCHIVE_FEATURES,
    Feature,
    bin_columns,
    sum_counts_by_bin,
    lookup_bin_value,
)
from txnrisk.sources.folders import Folder

# Approximate precision of a Gaussian prior on each bin's points. It regularizes rare bins, less so as labels accumulate.
PRIOR_PRECISION = 3.0
# Minimum probability at which a payment is flagged as likely fraud.
FRAUD_THRESHOLD = 0.5

_MODEL_FILE = "scorecard.json"
# There are fewer than 400,000 cells (bin combinations), regardless of the number of payments.
_FITTING_TASKS = 4

FeatureBin = tuple[Feature, int]


@dataclass(frozen=True)
class Scorecard:
    """Additive model of fraud log-odds: `baseline` for an average training payment, plus each feature's bin points.

    If the training data is empty or has only one class, `points` is empty and every prediction is `fraud_share`.
    """

    training_rows: int = 0
    fraud_share: float = 0.0
    baseline: float = 0.0
    points: Mapping[Feature, Sequence[float]] = field(default_factory=dict)

    def contribution(self, feature: Feature) -> Column:
        return lookup_bin_value(feature, self.points[feature])

    def probability(self) -> Column:
        """Return the fraud probability expression. Requires the bin columns of the model's features."""
        return predict_with_selected_model([self], F.lit(0))

    def save(self, folder: Folder) -> None:
        """Write the model to a new folder, which becomes visible only once the write is complete."""
        points = {
            feature.name: dict(zip(feature.bands, values, strict=True))
            for feature, values in self.points.items()
        }
        with folder.drafted() as staging_dir:
            staging_dir.write_text(
                _MODEL_FILE, json.dumps({**vars(self), "points": points}, indent=2)
            )

    @classmethod
    def load(cls, folder: Folder) -> "Scorecard":
        saved = json.loads(folder.read_text(_MODEL_FILE))
        features_by_name = {feature.name: feature for feature in ARCHIVE_FEATURES}
        for name, bin_points in saved["points"].items():
            if name not in features_by_name or list(bin_points) != list(
                features_by_name[name].bands
            ):
                raise ValueError(
                    f"The model in {folder.path} was trained on other bands for '{name}'; retrain it"
                )
        points = {
            features_by_name[name]: list(bin_points.values())
            for name, bin_points in saved["points"].items()
        }
        return cls(**{**saved, "points": points})


def predict_with_selected_model(
    models: Sequence[Scorecard], model_index: Column
) -> Column:
    """Predict fraud probability with the model at `model_index`. More models grow the lookup arrays, not the code."""
    log_odds = double_array_lit(model.baseline for model in models)[model_index]
    for feature in dict.fromkeys(
        feature for model in models for feature in model.points
    ):
        num_bins = len(feature.bands)
        points = double_array_lit(
            value
            for model in models
            for value in model.points.get(feature, [0.0] * num_bins)
        )
        log_odds += points[model_index * num_bins + F.col(feature.column)]
    has_points = (
        double_array_lit(len(model.points) for model in models)[model_index] > 0
    )
    fraud_rates = double_array_lit(model.fraud_share for model in models)
    return F.when(has_points, 1 / (1 + F.exp(-log_odds))).otherwise(
        fraud_rates[model_index]
    )


def count_cells(labelled: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Count labelled (`known`) and `fraud` rows per bin combination, the sufficient statistics for training."""
    return labelled.groupBy(*bin_columns(features)).agg(
        F.count("is_fraud").alias("known"), F.count_if("is_fraud").alias("fraud")
    )


def sum_cell_counts(cells: DataFrame, features: Sequence[Feature]) -> DataFrame:
    return cells.groupBy(*bin_columns(features)).agg(
        F.sum("known").alias("known"), F.sum("fraud").alias("fraud")
    )


def fit_scorecard(cells: DataFrame, features: Sequence[Feature]) -> Scorecard:
    """Fit a scorecard to cell counts, which are cached across training passes and recomputed on executor loss."""
    cached_cells = (
        cells.filter("known > 0")
        .repartition(_FITTING_TASKS, *bin_columns(features))
        .persist()
    )
    try:
        rows_per_bin, fraud_per_bin = sum_counts_by_bin(
            cached_cells, features, "known", "fraud"
        )
        num_rows = sum(rows_per_bin[features[0]])
        num_fraud = sum(fraud_per_bin[features[0]])
        fraud_rate = num_fraud / num_rows if num_rows else 0.0
        # Drop zero-variance bins: one that contains none or all of the rows carries no signal.
        informative_bins = [
            (f, i)
            for f in features
            for i, count in enumerate(rows_per_bin[f])
            if 0 < count < num_rows
        ]
        if not informative_bins or num_fraud in (0, num_rows):
            return Scorecard(num_rows, fraud_rate)
        baseline, weights = _fit_logistic_regression(
            cached_cells,
            informative_bins,
            PRIOR_PRECISION / (num_rows * fraud_rate * (1 - fraud_rate)),
        )
    finally:
        cached_cells.unpersist()

    points = {}
    for feature, row_counts in rows_per_bin.items():
        bin_weights = [
            weights.get((feature, bin_index), 0.0)
            for bin_index in range(len(row_counts))
        ]
        mean_weight = fmean(bin_weights, row_counts)
        baseline += mean_weight
        points[feature] = [weight - mean_weight for weight in bin_weights]
    return Scorecard(num_rows, fraud_rate, baseline, points)


def _fit_logistic_regression(
    cells: DataFrame, bins: Sequence[FeatureBin], penalty: float
) -> tuple[float, dict[FeatureBin, float]]:
    """Return the intercept and bin weights. Uses reweighted least squares, which needs a tenth of L-BFGS's passes."""
    indicators = F.expr(
        f"array({', '.join(f'{feature.column} = {bin_index}' for feature, bin_index in bins)})"
    )
    examples = cells.select(
        array_to_vector(indicators.cast("array<double>")).alias("features"),
        (F.col("fraud") / F.col("known")).alias("label"),
        "known",
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="known", regParam=penalty, tol=1e-3
    ).fit(examples)
    return model.intercept, dict(zip(bins, model.coefficients.tolist(), strict=True))
