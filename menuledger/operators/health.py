"""Aggregate a venue's data quality findings into a health score and a pass/fail result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.sql import (
    first_matching_label,
    concat_matching_labels,
    literal,
    literals,
    collect_ordered_list,
)
from menuledger.operators.frames import SITE_KEY, aggregate, join_site_metrics

SOURCE_WEIGHTS = {"menu": 0.4, "sales": 0.5, "waste": 0.1}
# Health level -> minimum score.
HEALTH_LEVELS = {"excellent": 90, "good": 75, "acceptable": 60, "poor": 40}
SEVERITIES = ("critical", "error", "warning", "info")
MIN_SCORE = 60
MAX_ERRORS = 2
MAX_RECOMMENDATIONS = 5

# Informational only: these do not affect the pass/fail result.
BASIC_ISSUES = {
    "empty_menu": "menu_rows = 0",
    "empty_sales": "sales_rows = 0",
    "few_sales": "sales_rows BETWEEN 1 AND 9",
}


def assess_data_health(
    row_counts_df: DataFrame, findings_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Compute a health score and pass/fail result for each venue in ``row_counts_df``.

    ``row_counts_df`` must have ``menu_rows``, ``sales_rows`` and ``waste_rows``, and ``findings_df`` must have
    ``source``. Waste is scored only if the venue has waste rows or a waste penalty. An unreadable menu or sales
    input sets the score to 0.
    """
    agg_exprs = {
        **{
            f"{source}_penalty": f"sum(IF(source = '{source}', penalty, 0))"
            for source in SOURCE_WEIGHTS
        },
        **{
            f"{severity}s": f"count_if(severity = '{severity}')"
            for severity in SEVERITIES
        },
        "unreadable": "count_if(check_name = 'unreadable_input' AND source <> 'waste')",
    }
    severity_sort_key = f"struct(severity, array_position(array({literals(SOURCE_WEIGHTS)}), source), check_name)"
    recommendations_expr = collect_ordered_list(
        "recommendation", severity_sort_key, where="severity IN ('critical', 'error')"
    )
    site_metrics_df = join_site_metrics(
        row_counts_df,
        aggregate(findings_df, SITE_KEY, advice=recommendations_expr, **agg_exprs),
        zero=list(agg_exprs),
    )

    weighted_sum = " + ".join(
        f"coalesce({weight} * {source}_score, 0)"
        for source, weight in SOURCE_WEIGHTS.items()
    )
    total_weight = " + ".join(
        f"IF({source}_score IS NULL, 0, {weight})"
        for source, weight in SOURCE_WEIGHTS.items()
    )
    level_expr = first_matching_label(
        {level: f"score >= {threshold}" for level, threshold in HEALTH_LEVELS.items()},
        otherwise="critical",
    )
    reliability_expr = first_matching_label(
        {
            "high": "score >= 85 AND sales_rows > 1000",
            "medium": "score >= 70 AND sales_rows > 100",
        },
        otherwise="low",
    )
    return site_metrics_df.selectExpr(
        "site_id",
        "100 - menu_penalty AS menu_score",
        "100 - sales_penalty AS sales_score",
        "IF(waste_rows > 0 OR waste_penalty > 0, 100 - waste_penalty, NULL) AS waste_score",
        f"IF(unreadable > 0, 0, round(({weighted_sum}) / ({total_weight}), 11)) AS score",
        *[f"{severity}s" for severity in SEVERITIES],
        f"{level_expr} AS health_level",
        f"{reliability_expr} AS reliability",
        f"criticals = 0 AND errors <= {MAX_ERRORS} AS safe_to_proceed",
        f"safe_to_proceed AND score >= {literal(min_score)} AS passed",
        f"{concat_matching_labels(BASIC_ISSUES)} AS basic_issues",
        f"slice(coalesce(advice, array()), 1, {MAX_RECOMMENDATIONS}) AS recommendations",
    )
