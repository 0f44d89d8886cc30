"""Logistic regression over named features, fitted with MLlib and applied as a plain SQL expression."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuledger.operators.frames import aggregate
from menuledger.operators.skew import with_group_position
from menuledger.sinks.runs import Run
from menuledger.workspace import cached

# Minimal regularization to keep coefficients finite when an outcome is rare or the training set is small.
L2_PENALTY = 1e-3
# Partitions are summed in nondeterministic order, so coefficients are rounded to make them reproducible.
COEFFICIENT_PLACES = 6


def _build_terms(features: Mapping[str, str]) -> dict[str, str]:
    return {
        name: f"CAST({expr} AS double)"
        for name, expr in {"baseline": "1", **features}.items()
    }


def fit(
    examples: DataFrame, features: Mapping[str, str], outcome: str, weight: str = "1"
) -> dict[str, float]:
    """Fit the model and return its intercept ('baseline') and a coefficient per feature (name to SQL expression).

    Aggregate examples with identical features into one row, with their count as ``weight`` and their positive rate as
    ``outcome``: two heavily weighted rows labelled 0 and 1 initialize the solver so poorly that it diverges. Constant
    features get a coefficient of 0. If the outcome is constant, only the intercept is estimated, from the base rate.
    """
    values_expr = f"array({', '.join(f'CAST({expr} AS double)' for expr in features.values())}) AS values"
    training_df = examples.selectExpr(
        values_expr,
        f"CAST({outcome} AS double) AS label",
        f"CAST({weight} AS double) AS weight",
    )
    with cached(training_df):
        positives, negatives, *has_variance = training_df.selectExpr(
            *[
                f"coalesce(sum(weight * {class_share}), 0)"
                for class_share in ("label", "(1 - label)")
            ],
            *[f"min(values[{i}]) < max(values[{i}])" for i in range(len(features))],
        ).first()
        varying_features = {
            name: i for i, name in enumerate(features) if has_variance[i]
        }
        coefficients = {"baseline": math.log((positives + 1) / (negatives + 1))}
        if positives and negatives and varying_features:
            feature_vector = array_to_vector(
                F.expr(
                    f"array({', '.join(f'values[{i}]' for i in varying_features.values())})"
                )
            )
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=L2_PENALTY, weightCol="weight", tol=1e-4
            )
            model = regression.fit(training_df.withColumn("features", feature_vector))
            coefficients = {
                "baseline": model.intercept,
                **dict(zip(varying_features, model.coefficients)),
            }
    return {
        name: round(float(coefficients.get(name, 0)), COEFFICIENT_PLACES)
        for name in _build_terms(features)
    }


def log_odds_expr(
    features: Mapping[str, str], coefficients: Mapping[str, float]
) -> str:
    """Return a SQL expression for a row's predicted log-odds."""
    return " + ".join(
        f"{coefficients[name]!r}D * {term}"
        for name, term in _build_terms(features).items()
    )


def sigmoid_expr(log_odds: str) -> str:
    """Return a SQL expression that converts log-odds to a probability."""
    return f"1 / (1 + exp(-({log_odds})))"


def save_parameters(
    spark: SparkSession, parameters: Mapping[str, Any], run: Run
) -> None:
    """Write the model parameters as a single JSON document."""
    run.write(
        "parameters",
        spark.range(1, numPartitions=1).select(F.lit(json.dumps(parameters))),
        "text",
    )


def load_parameters(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the parameters that :func:`save_parameters` wrote to a run folder."""
    return json.loads(spark.read.text(f"{folder}/parameters").first()[0])


def evaluate_predictions(scored_df: DataFrame, outcome: str) -> DataFrame:
    """Compute the exact ROC AUC of ``probability`` (ties count half) and the predicted and actual rates per ``label``."""
    score_counts_df = aggregate(
        scored_df,
        ["label", "probability"],
        hits=f"count_if({outcome})",
        misses=f"count_if(NOT {outcome})",
    )
    # Each positive is concordant with every lower-scoring negative and with half of the tied negatives.
    concordant_pairs = "sum(hits * (weight_before + misses / 2))"
    return aggregate(
        with_group_position(score_counts_df, ["label"], ["probability"], "misses"),
        ["label"],
        positives="sum(hits)",
        negatives="sum(misses)",
        roc_area=f"try_divide({concordant_pairs}, CAST(sum(hits) AS double) * sum(misses))",
        mean_probability="sum(probability * (hits + misses)) / sum(hits + misses)",
        positive_share="sum(hits) / sum(hits + misses)",
    )
