"""Data quality gates that a venue's menu and sales must pass before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    apply_rules,
    join_site_metrics,
)
from menuledger.operators.loading import count_menu_rows_by_name

MAX_BAD_DATE_SHARE = "0.05"
MAX_UNMATCHED_SHARE = "0.20"

# Order matters: the first failing gate is the one reported.
QUALITY_GATES = {
    "uncategorized": {
        "bad": "uncategorized_rows",
        "total": "menu_rows",
        "max_share": "0",
    },
    "unusable_menu_rows": {
        "bad": "unusable_rows",
        "total": "menu_rows",
        "max_share": "0.05",
    },
    "duplicate_names": {
        "bad": "repeated_names",
        "total": "item_count",
        "max_share": "0",
    },
    "bad_dates": {
        "bad": "bad_time_lines",
        "total": "raw_lines",
        "max_share": MAX_BAD_DATE_SHARE,
    },
    "unmatched_sales": {
        "bad": "unmatched_lines",
        "total": "line_count",
        "max_share": MAX_UNMATCHED_SHARE,
    },
}

_COUNT_EXPRS = {
    "menu_rows": "sum(raw_rows)",
    "uncategorized_rows": "sum(uncategorized_rows)",
    "unusable_rows": "sum(raw_rows - usable_rows)",
    "item_count": "count_if(usable_rows > 0)",
    "repeated_names": "count_if(usable_rows > 1)",
    "raw_lines": "sum(raw_lines)",
    "bad_time_lines": "sum(bad_time_lines)",
    "line_count": "sum(line_count)",
    "unmatched_lines": "sum(IF(usable_rows > 0, 0, line_count))",
}


def evaluate_quality_gates(
    sites_df: DataFrame, parsed_menu_df: DataFrame, sales_by_name_df: DataFrame
) -> DataFrame:
    """Return the counts and outcome of every gate for each venue in ``sites_df``. A gate with no input rows passes."""
    counts_df = aggregate(
        count_menu_rows_by_name(parsed_menu_df).join(
            sales_by_name_df, ITEM_KEY, "full"
        ),
        SITE_KEY,
        **_COUNT_EXPRS,
    )
    site_counts_df = join_site_metrics(
        sites_df.select(SITE_KEY), counts_df, zero=list(_COUNT_EXPRS)
    )
    return apply_rules(site_counts_df, QUALITY_GATES, "gate").selectExpr(
        "site_id",
        "gate",
        "rule_no + 1 AS ordinal",
        "bad",
        "total",
        "bad <= max_share * total AS passed",
    )


def get_first_failed_gate(gate_results_df: DataFrame) -> DataFrame:
    """Return each venue's first failing gate as ``failed_gate``, which is null if all gates passed."""
    return aggregate(
        gate_results_df, SITE_KEY, failed_gate="min_by(gate, IF(passed, NULL, ordinal))"
    )
