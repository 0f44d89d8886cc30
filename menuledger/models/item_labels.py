"""Train classifiers on manually labelled dishes to predict labels at unlabelled venues."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.quantiles import percentile_rank
from menuledger.functions.sql import case_when
from menuledger.models import logistic
from menuledger.operators.evaluation import LABELS
from menuledger.operators.frames import ITEM_KEY, apply_rules, with_columns
from menuledger.sinks.runs import Run, latest_run_folder
from menuledger.workspace import run_concurrently, store

# Hold out entire venues, because the model must generalize to unseen venues.
IS_HELD_OUT = "pmod(site_id, 5) = 0"

_IN_VENUE = "OVER (PARTITION BY site_id)"
_IN_CATEGORY = "OVER (PARTITION BY site_id, category)"


def _clamp(expr: str, limit: float) -> str:
    return f"greatest(least(coalesce(CAST({expr} AS double), 0), {limit}), -{limit})"


def _log_ratio(value: str, baseline: str) -> str:
    return _clamp(f"ln((greatest({value}, 0) + 1) / (greatest({baseline}, 0) + 1))", 3)


# Features are bounded and relative to the dish's venue or category, so they do not depend on venue size or currency.
_BASE_FEATURES = {
    "volume_rank": f"{percentile_rank('units_sold')} - 0.5",
    "margin_rank": f"{percentile_rank('gp_pct')} - 0.5",
    "price_rank": f"{percentile_rank('sell_price')} - 0.5",
    "waste_rank": f"{percentile_rank('waste_qty')} - 0.5",
    "volume_in_venue": _log_ratio("units_sold", f"avg(units_sold) {_IN_VENUE}"),
    "waste_in_venue": _log_ratio("waste_qty", f"avg(waste_qty) {_IN_VENUE}"),
}
_CATEGORY_FEATURES = {
    "volume_in_category": _log_ratio(
        "units_sold", f"median(units_sold) {_IN_CATEGORY}"
    ),
    "price_in_category": _log_ratio("sell_price", f"median(sell_price) {_IN_CATEGORY}"),
    "margin_in_category": _clamp(f"10 * (gp_pct - median(gp_pct) {_IN_CATEGORY})", 3),
    "margin": _clamp("5 * (gp_pct - 0.7)", 2),
}
_FEATURES = {
    **{name: name for name in (*_BASE_FEATURES, *_CATEGORY_FEATURES)},
    **{
        f"{name} squared": f"4 * {name} * {name}"
        for name in ("volume_rank", "margin_rank", "waste_rank")
    },
}


def build_dish_features(performance: DataFrame) -> DataFrame:
    """Compute the model's input features for each dish."""
    features = with_columns(
        with_columns(performance, **_BASE_FEATURES), **_CATEGORY_FEATURES
    )
    return features.select(*ITEM_KEY, *_BASE_FEATURES, *_CATEGORY_FEATURES)


@dataclass(frozen=True)
class LabelModel:
    """Multi-label classifier with one logistic regression per label."""

    coefficients: dict[str, dict[str, float]]

    @classmethod
    def train(cls, examples: DataFrame, run: Run) -> LabelModel:
        """Fit on :func:`build_dish_features` output joined to ``labelled_<label>`` flags, and save the model to the run."""
        spark = examples.sparkSession
        fitted_coefficients = run_concurrently(
            spark,
            [
                partial(logistic.fit, examples, _FEATURES, f"labelled_{label}")
                for label in LABELS
            ],
        )
        model = cls(dict(zip(LABELS, fitted_coefficients)))
        logistic.save_parameters(spark, model.coefficients, run)
        return model

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> LabelModel:
        """Load the most recently trained model from an output folder."""
        return cls(logistic.load_parameters(spark, latest_run_folder(spark, output)))

    def score(self, features: DataFrame) -> DataFrame:
        """Return one row per dish and ``label``, with the predicted ``probability`` that a reviewer would assign it."""
        rules = {
            label: {
                "probability": logistic.sigmoid_expr(
                    logistic.log_odds_expr(_FEATURES, coefficients)
                )
            }
            for label, coefficients in self.coefficients.items()
        }
        return apply_rules(features, rules, "label").drop("rule_no")


def train_and_test(
    performance: DataFrame,
    labels: DataFrame,
    output: str,
    held_out: str = IS_HELD_OUT,
    **reports: DataFrame,
) -> DataFrame:
    """Train on the labelled dishes that are not held out, then score every dish.

    Writes a run under ``output`` containing the model, its per-label ``quality`` metrics on the held-out venues, and
    any ``reports`` on the input data.
    """
    dishes = store(
        with_columns(
            build_dish_features(performance).join(labels, ITEM_KEY, "left"),
            held_out=held_out,
        ),
        "dish-figures",
    )
    ground_truth_expr = case_when(
        (f"label = '{label}'", f"labelled_{label}") for label in LABELS
    )
    with Run(dishes.sparkSession, output) as run:
        run.write_all(reports, "json")
        model = LabelModel.train(
            dishes.filter("labelled_star IS NOT NULL AND NOT held_out"), run
        )
        predictions = model.score(dishes).selectExpr(
            *ITEM_KEY,
            "label",
            f"{ground_truth_expr} AS reviewed",
            "held_out",
            "probability",
        )
        test_predictions = predictions.filter("held_out AND reviewed IS NOT NULL")
        run.write(
            "quality",
            logistic.evaluate_predictions(test_predictions, "reviewed"),
            "json",
        )
        return predictions
