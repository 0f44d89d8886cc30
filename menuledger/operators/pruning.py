"""Iteratively prune loss-making and underperforming items from menus."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from menuledger.functions.numbers import cast_money, ratio
from menuledger.functions.sql import first_matching_label
from menuledger.operators.frames import ITEM_KEY, with_columns, union_all
from menuledger.operators.insights import ISSUES
from menuledger.workspace import store

REMOVAL_ISSUES = ("negative_gp_after_waste", "underperformer")

# Consecutive passes share one shuffle, so several are chained before the result is written.
PASSES_PER_WRITE = 4

_IS_RETAINED = "issue IS NULL"


def _mark_failing_items(items: DataFrame, pass_number: int) -> DataFrame:
    """Recompute benchmarks over the retained items and flag those that match a removal rule."""
    over_category = "OVER (PARTITION BY site_id, category)"
    with_median = with_columns(
        items,
        median_units=f"percentile(IF({_IS_RETAINED}, units_sold, NULL), 0.5) OVER (PARTITION BY site_id)",
    )
    with_sums = with_columns(
        with_median,
        cat_profit=cast_money(
            f"sum(IF({_IS_RETAINED}, gp_after_waste, 0)) {over_category}"
        ),
        cat_revenue=cast_money(f"sum(IF({_IS_RETAINED}, revenue, 0)) {over_category}"),
    )
    flagged = with_columns(
        with_sums,
        cat_gp_pct_after_waste=ratio("cat_profit", "cat_revenue"),
        failing=first_matching_label(
            {issue: ISSUES[issue].when for issue in REMOVAL_ISSUES}
        ),
    )
    return with_columns(
        flagged,
        removed_in_round=f"IF({_IS_RETAINED} AND failing IS NOT NULL, {pass_number}, removed_in_round)",
        issue="coalesce(issue, failing)",
    ).select(items.columns)


def prune_menus(performance: DataFrame) -> DataFrame:
    """Remove loss-making and underperforming items iteratively until a pass removes nothing.

    Each removal raises the benchmarks for the remaining items. Returns every item with the pass and issue that removed
    it, if any, and its venue's final item count and profit. Converged venues are excluded from later passes.
    """
    pending = performance.selectExpr(
        *ITEM_KEY,
        "category",
        "units_sold",
        "revenue",
        "gp_after_waste",
        "gp_pct_after_waste",
        "CAST(NULL AS int) AS removed_in_round",
        "CAST(NULL AS string) AS issue",
    )
    converged_dfs = []
    pass_numbers = itertools.count(1)
    while not converged_dfs or not pending.isEmpty():
        for pass_number in itertools.islice(pass_numbers, PASSES_PER_WRITE):
            pending = _mark_failing_items(pending, pass_number)
        status_exprs = {
            "still_changing": f"count_if(removed_in_round = {pass_number}) OVER (PARTITION BY site_id) > 0",
            "final_item_count": f"count_if({_IS_RETAINED}) OVER (PARTITION BY site_id)",
            "final_gp_after_waste": f"sum(IF({_IS_RETAINED}, gp_after_waste, 0)) OVER (PARTITION BY site_id)",
        }
        state = store(with_columns(pending, **status_exprs), "pruned-menus")
        converged_dfs.append(state.filter("NOT still_changing"))
        pending = state.filter("still_changing").drop(*status_exprs)
    return union_all(converged_dfs).select(
        *ITEM_KEY,
        "removed_in_round",
        "issue",
        "final_item_count",
        "final_gp_after_waste",
    )
