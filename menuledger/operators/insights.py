"""Detect menu risks and opportunities, estimate their impact and aggregate them per venue.

The rules expect classified and benchmarked items. All margins in this module are net of waste.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from menuledger.functions.numbers import (
    format_amount,
    margin_gap,
    cast_money,
    format_percent,
    total,
)
from menuledger.functions.sql import case_when, literal, literals, collect_ordered_list
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    apply_rules,
    with_columns,
    with_row_number,
    join_site_metrics,
)

# Multipliers applied to an impact estimate to get the lower and upper bounds of its reported range.
LOW_ESTIMATE, HIGH_ESTIMATE = 0.5, 1.5
# Offset added to the venue's margin to get an item's target margin, and the share of the gap assumed attainable.
TARGET_MARGIN_LEAD, UPLIFT_CONFIDENCE = 0.05, 0.6

WASTE_TAGS = ("waste", "high_waste_ratio", "avoidable_waste")

_MARGIN_GAP_VS_CATEGORY = margin_gap("gp_pct_after_waste", "cat_gp_pct_after_waste")
_MARGIN_GAP_VS_VENUE = margin_gap("gp_pct_after_waste", "site_gp_pct_after_waste")
_IS_UNDERPRICED = f"(is_high_volume AND {_MARGIN_GAP_VS_CATEGORY} >= 0.03 AND {_MARGIN_GAP_VS_VENUE} >= 0.03)"
_MARGIN_TEXT = format_percent("gp_pct_after_waste")
_WASTE_SHARE_TEXT = format_percent("waste_cost / gross_profit")


@dataclass(frozen=True)
class Issue:
    """A rule that detects one type of risk or opportunity for a menu item."""

    kind: str
    severity: str
    strength: int
    urgency: str
    when: str
    impact: str
    # SQL ``concat`` arguments for the text that follows the item name in the one-sentence summary.
    finding: str
    # Whether to fall back to the margin uplift when the rule's own impact is not positive.
    falls_back_on_uplift: bool = False


ISSUES = {
    "negative_gp_after_waste": Issue(
        kind="risk",
        severity="critical",
        strength=95,
        urgency="high",
        when="gp_after_waste < 0",
        impact="-gp_after_waste",
        finding=f"'loses ', {format_amount('-gp_after_waste')}, ' once its waste is counted.'",
    ),
    "high_waste_ratio": Issue(
        kind="risk",
        severity="high",
        strength=85,
        urgency="high",
        when="gp_after_waste >= 0 AND gross_profit > 0 AND waste_cost > 0.2 * gross_profit",
        impact="0.5 * waste_cost",
        finding=f"'gives up ', {_WASTE_SHARE_TEXT}, ' of its gross profit to waste.'",
    ),
    "overpriced_low_volume": Issue(
        kind="risk",
        severity="medium",
        strength=70,
        urgency="medium",
        when=f"NOT is_high_volume AND units_sold < median_units AND {_MARGIN_GAP_VS_CATEGORY} <= 0.01",
        impact="0.02 * revenue",
        finding="'sold only ', units_sold, ' units and earns no better margin than its section.'",
    ),
    "underperformer": Issue(
        kind="risk",
        severity="medium",
        strength=60,
        urgency="low",
        when=f"10 * units_sold < 3 * median_units AND {_MARGIN_GAP_VS_CATEGORY} < -0.05 AND revenue > 0",
        impact="IF(gp_after_waste < 0, -gp_after_waste, 0.01 * revenue)",
        finding=f"'hardly sells, and its margin of ', {_MARGIN_TEXT}, ' trails its section.'",
    ),
    "underpriced_high_performer": Issue(
        kind="opportunity",
        severity="high",
        strength=80,
        urgency="medium",
        when=_IS_UNDERPRICED,
        impact="0.03 * revenue",
        finding=f"'sells well at a margin of ', {_MARGIN_TEXT}, ' and could bear a higher price.'",
        falls_back_on_uplift=True,
    ),
    "avoidable_waste": Issue(
        kind="opportunity",
        severity="medium",
        strength=75,
        urgency="medium",
        when="gross_profit > 0 AND waste_cost > 0.1 * gross_profit AND waste_cost <= 0.3 * gross_profit",
        impact="0.4 * waste_cost",
        finding=f"'is profitable, but tighter preparation would cut waste of ', {format_amount('waste_cost')}, '.'",
    ),
    "high_volume_strong_margin": Issue(
        kind="opportunity",
        severity="medium",
        strength=70,
        urgency="low",
        when=f"NOT {_IS_UNDERPRICED} AND 2 * units_sold >= 3 * median_units AND {_MARGIN_GAP_VS_VENUE} >= 0.05",
        impact="0.02 * revenue",
        finding=f"'pairs high volume with a margin of ', {_MARGIN_TEXT}, ' and deserves promotion.'",
        falls_back_on_uplift=True,
    ),
}


def detect_issues(
    items_df: DataFrame, kinds: tuple[str, ...] = ("risk", "opportunity")
) -> DataFrame:
    """Return one row per item and detected issue of the given ``kinds``, with the issue's attributes and impact."""
    issues = {name: issue for name, issue in ISSUES.items() if issue.kind in kinds}
    rules = {
        name: {"when": issue.when, "impact": cast_money(issue.impact)}
        for name, issue in issues.items()
    }
    attribute_exprs = {
        name: f"array({literals(getattr(issue, name) for issue in issues.values())})[rule_no]"
        for name in ("kind", "severity", "strength", "urgency", "falls_back_on_uplift")
    }
    return with_columns(apply_rules(items_df, rules, "issue"), **attribute_exprs)


def with_margin_uplift(
    items_df: DataFrame,
    margin_offset: float = TARGET_MARGIN_LEAD,
    confidence: float = UPLIFT_CONFIDENCE,
) -> DataFrame:
    """Add each item's extra profit at the venue's margin plus ``margin_offset``, with low and high estimates."""
    return with_columns(
        items_df,
        target_margin=f"site_gp_pct_after_waste + {literal(margin_offset)}",
        uplift="greatest(target_margin * IF(units_sold > 0, revenue, sell_price) - gp_after_waste, 0)",
        uplift_low=f"{LOW_ESTIMATE} * {literal(confidence)} * uplift",
        uplift_high=f"{HIGH_ESTIMATE} * {literal(confidence)} * uplift",
    )


def rank_insights(items_df: DataFrame) -> DataFrame:
    """Return all issues with their impact range, ranked per venue and kind: opportunities by impact, risks by strength."""

    def impact_bound_expr(multiplier: float, uplift_col: str) -> str:
        return f"IF(impact > 0, {cast_money(f'{multiplier} * impact')}, {cast_money(f'IF(falls_back_on_uplift, {uplift_col}, 0)')})"

    issues_df = with_columns(
        detect_issues(with_margin_uplift(items_df)),
        impact_low=impact_bound_expr(LOW_ESTIMATE, "uplift_low"),
        impact_high=impact_bound_expr(HIGH_ESTIMATE, "uplift_high"),
    )
    order_by = "IF(kind = 'risk', strength, impact_high) DESC, gross_profit DESC, item_name, strength DESC"
    finding_expr = case_when(
        (f"issue = '{name}'", f"concat({issue.finding})")
        for name, issue in ISSUES.items()
    )
    return with_row_number(issues_df, ["site_id", "kind"], order_by).selectExpr(
        *ITEM_KEY,
        "issue",
        "kind",
        "concat(issue, '_', substr(translate(lower(item_name), ' ()', '_'), 1, 30)) AS insight_id",
        "impact_low",
        "impact_high",
        "strength",
        "urgency",
        "array(issue, lower(category), lower(menu_class)) AS tags",
        "ordinal",
        "concat(item_name, ': ', initcap(replace(issue, '_', ' '))) AS label",
        f"concat(item_name, ' ', {finding_expr}) AS summary",
    )


def scored_insights(insights_df: DataFrame, reliability_df: DataFrame) -> DataFrame:
    """Format ranked insights for output: add the venue's reliability score as ``confidence`` and comma-separate the tags."""
    scored_df = insights_df.join(
        reliability_df.selectExpr("site_id", "score AS confidence"), SITE_KEY, "left"
    )
    return with_columns(scored_df, tags="array_join(tags, ',')")


def project_profit(
    insights_df: DataFrame, topline_df: DataFrame, reliability_df: DataFrame
) -> DataFrame:
    """Project each venue's gross profit using the low, midpoint and high estimates of its opportunities."""
    agg_exprs = {
        "risks": "count_if(kind = 'risk')",
        "opportunities": "count_if(kind = 'opportunity')",
        "uplift_low": total("IF(kind = 'opportunity', impact_low, 0)"),
        "uplift_high": total("IF(kind = 'opportunity', impact_high, 0)"),
    }
    site_metrics_df = join_site_metrics(
        topline_df,
        aggregate(insights_df, SITE_KEY, **agg_exprs),
        reliability_df,
        zero=list(agg_exprs),
    )
    return site_metrics_df.selectExpr(
        "site_id",
        *agg_exprs,
        "total_gp_after_waste AS baseline_gp",
        "baseline_gp + uplift_low AS conservative_gp",
        "baseline_gp + 0.5 * (uplift_low + uplift_high) AS target_gp",
        "baseline_gp + uplift_high AS optimistic_gp",
        "days_of_data",
        "score AS reliability",
    )


def build_waste_strategy(
    insights_df: DataFrame, sites_df: DataFrame, max_items: int = 5
) -> DataFrame:
    """Summarize waste insights for each venue in ``sites_df``: counts, potential saving and top-ranked items per kind."""
    waste_insights_df = with_row_number(
        insights_df.filter(f"arrays_overlap(tags, array({literals(WASTE_TAGS)}))"),
        ["site_id", "kind"],
        "ordinal",
        "place",
    )
    item_list_exprs = {
        f"{kind}_items": collect_ordered_list(
            "item_name", "place", f"kind = '{kind}' AND place <= {max_items}"
        )
        for kind in ("risk", "opportunity")
    }
    metric_exprs = {
        "waste_risks": "count_if(kind = 'risk')",
        "waste_opportunities": "count_if(kind = 'opportunity')",
        "potential_saving": total("IF(kind = 'opportunity', impact_high, 0)"),
    }
    site_metrics_df = join_site_metrics(
        sites_df.select(SITE_KEY),
        aggregate(waste_insights_df, SITE_KEY, **metric_exprs, **item_list_exprs),
        zero=list(metric_exprs),
    )
    return with_columns(
        site_metrics_df,
        **{column: f"concat_ws('|', {column})" for column in item_list_exprs},
    )
