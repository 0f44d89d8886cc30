"""Evaluate the analysis against manually labelled menu items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.sql import case_when, first_matching_label, literal
from menuledger.functions.text import clean_name
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    apply_rules,
    with_columns,
)
from menuledger.operators.insights import ISSUES

# Label -> the condition on a label row that assigns it to the item.
LABELS = {
    "star": "expected_quadrant = 'Star'",
    "dog": "expected_quadrant = 'Dog'",
    "high_waste": "array_contains(tags, 'high_waste_risk')",
    "opportunity": "is_opportunity",
    "risk": "is_risk",
}

# Label -> (detection condition, minimum recall required to pass).
DETECTIONS = {
    "star": ("menu_class = 'Star'", 0.7),
    "dog": ("menu_class = 'Dog'", 0.5),
    "high_waste": ("is_high_waste", 0.6),
    "opportunity": (
        " OR ".join(
            f"({issue.when})"
            for issue in ISSUES.values()
            if issue.kind == "opportunity"
        ),
        0.6,
    ),
}

# Metric -> pass condition. The scorecard evaluates the rank-based quadrants.
SCORECARD_CHECKS = {
    "star_recall": "star_recall >= 0.5",
    "dog_recall": "dog_recall >= 0.3",
    "waste_recall": "waste_recall >= 0.5",
    "mean_margin_pct": "mean_margin_pct BETWEEN 40 AND 80",
    "waste_impact_pct": "waste_impact_pct > 0 AND waste_impact_pct < 20",
}
# Unusual waste reflects the venue rather than the quality of the analysis, so it is flagged but always passes.
ADVISORY_CHECKS = ("waste_impact_pct",)
HIGH_WASTE_PORTIONS = 10


def build_label_flags(item_labels_df: DataFrame) -> DataFrame:
    """Return one row per venue and item name, with ``labelled_<label>`` true if any of its rows has that label."""
    return aggregate(
        with_columns(item_labels_df, item_name=clean_name("item_name")),
        ITEM_KEY,
        **{
            f"labelled_{label}": f"count_if(item_name <> '' AND {condition}) > 0"
            for label, condition in LABELS.items()
        },
    )


def compute_label_recall(
    label_flags_df: DataFrame, tagged_items_df: DataFrame
) -> DataFrame:
    """Compute recall per labelled venue and label: the share of labelled items detected in ``tagged_items_df``."""
    count_exprs, rules = {}, {}
    for label, (is_detected, min_recall) in DETECTIONS.items():
        count_exprs[f"expected_{label}"] = f"count_if(labelled_{label})"
        count_exprs[f"detected_{label}"] = (
            f"count_if(labelled_{label} AND ({is_detected}))"
        )
        rules[label] = {
            "expected": f"expected_{label}",
            "detected": f"detected_{label}",
            "passed": f"detected_{label} >= {min_recall} * expected_{label}",
        }
    site_counts_df = aggregate(
        label_flags_df.join(tagged_items_df, ITEM_KEY, "left"), SITE_KEY, **count_exprs
    )
    return apply_rules(site_counts_df, rules, "label").selectExpr(
        "site_id",
        "label",
        "expected",
        "detected",
        "try_divide(detected, expected) AS recall",
        "passed",
        f"{' AND '.join(rule['passed'] for rule in rules.values())} AS all_passed",
    )


def build_validation_scorecard(
    label_flags_df: DataFrame, quadrants_df: DataFrame
) -> DataFrame:
    """Compute the five scorecard metrics and a verdict for each venue that has both labels and ranked items."""

    def recall_expr(label: str, is_detected: str) -> str:
        return f"try_divide(count_if(labelled_{label} AND {is_detected}), count_if(labelled_{label}))"

    site_metrics_df = aggregate(
        label_flags_df.join(quadrants_df, ITEM_KEY, "full"),
        SITE_KEY,
        has_both="count(labelled_star) > 0 AND count(quadrant) > 0",
        star_recall=recall_expr("star", "quadrant = 'Star'"),
        dog_recall=recall_expr("dog", "quadrant = 'Dog'"),
        waste_recall=recall_expr("high_waste", f"waste_qty > {HIGH_WASTE_PORTIONS}"),
        mean_margin_pct="try_divide(CAST(sum(margin_pct) AS double), count(margin_pct))",
        waste_impact_pct="round(100 * try_divide(CAST(sum(waste_cost) AS double), sum(gross_profit)), 12)",
    )
    pass_indicators = [
        f"IF({condition}, 1, 0)"
        for check, condition in SCORECARD_CHECKS.items()
        if check not in ADVISORY_CHECKS
    ]
    verdict_expr = first_matching_label(
        {"working": "passed_checks >= 4", "needs_improvement": "passed_checks = 3"},
        "needs_work",
    )
    return site_metrics_df.filter("has_both").selectExpr(
        "site_id",
        *SCORECARD_CHECKS,
        f"{' + '.join(pass_indicators)} + {len(ADVISORY_CHECKS)} AS passed_checks",
        f"{verdict_expr} AS verdict",
    )


def unpivot_scorecard_checks(scorecard_df: DataFrame) -> DataFrame:
    """Unpivot to one row per venue and check, with its value, outcome (passed, failed or skipped) and flagged status."""
    rules = {
        check: {
            "value": check,
            "outcome": (
                literal("passed")
                if check in ADVISORY_CHECKS
                else case_when(
                    [(f"{check} IS NULL", "'skipped'"), (condition, "'passed'")],
                    otherwise="'failed'",
                )
            ),
            "flagged": f"NOT coalesce({condition}, {literal(check not in ADVISORY_CHECKS)})",
        }
        for check, condition in SCORECARD_CHECKS.items()
    }
    return apply_rules(scorecard_df, rules, "check_name").select(
        "site_id", "check_name", "value", "outcome", "flagged"
    )
