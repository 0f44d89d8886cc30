"""Ranked opportunity and risk shortlists, and the action plan, shown at the start of a venue's report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import format_amount, cast_money, format_percent
from menuledger.functions.quantiles import exceeds_quantile, rank_counts
from menuledger.functions.times import day_name
from menuledger.operators.frames import (
    SITE_KEY,
    Rules,
    aggregate,
    apply_rules,
    with_columns,
    with_row_number,
    top_k,
    union_all,
)

SHORTLIST_LENGTH = 10
PLAN_SECTIONS = {"protect": 5, "fix": 3}
_CANDIDATE_COLUMNS = (
    "site_id",
    "rule_no",
    "rule_name",
    "subject",
    "metric",
    "priority",
    "most_rows",
    "message",
)


def _build_rule(
    condition: str, subject: str, metric: str, priority: str, max_rows: int, advice: str
) -> dict[str, str]:
    """Build a rule ranked by ascending ``priority``. ``advice`` holds the ``concat`` arguments after the subject."""
    return {
        "when": condition,
        "subject": subject,
        "metric": cast_money(metric),
        "priority": cast_money(priority),
        "most_rows": str(max_rows),
        "message": f"concat({subject}, ': ', {advice})",
    }


def _top_items_rule(condition: str, metric: str, advice: str) -> dict[str, str]:
    return _build_rule(condition, "item_name", metric, f"-{metric}", 5, advice)


def _bottom_items_rule(condition: str, metric: str, advice: str) -> dict[str, str]:
    return _build_rule(condition, "item_name", metric, metric, 5, advice)


def _category_rule(
    condition: str, priority: str, max_rows: int, advice: str
) -> dict[str, str]:
    """Build a category-level rule. Category totals repeat on every item, so only one item per category is matched."""
    return _build_rule(
        f"leads_category AND {condition}",
        "category",
        "cat_revenue",
        priority,
        max_rows,
        advice,
    )


OPPORTUNITY_RULES = {
    "underpriced_driver": _top_items_rule(
        "is_underpriced",
        "gross_profit",
        "'popular and ahead of its section on margin; test a small price rise.'",
    ),
    "premium_puzzle": _top_items_rule(
        "menu_class = 'Puzzle' AND is_premium_opportunity",
        "gross_profit",
        f"'earns a margin of ', {format_percent('gp_pct')}, ' but is seldom ordered; make it more prominent.'",
    ),
    "plowhorse": _top_items_rule(
        "menu_class = 'Plowhorse'",
        "units_sold",
        "'sold ', units_sold, ' units on a thin margin; rework recipe or price.'",
    ),
    "weak_category": _category_rule(
        "cat_gp_pct_after_waste < site_gp_pct_after_waste",
        "-cat_revenue",
        3,
        f"'its margin of ', {format_percent('cat_gp_pct_after_waste')}, ' trails the whole menu; check its costs.'",
    ),
    "waste_cut": _top_items_rule(
        "waste_cost > 0",
        "waste_cost",
        f"{format_amount('waste_cost')}, ' was thrown away; prepare smaller batches.'",
    ),
}

RISK_RULES = {
    "overpriced": _bottom_items_rule(
        "is_overpriced",
        "units_sold",
        "'only ', units_sold, ' sold, with no margin to make up for it; rethink the price.'",
    ),
    "true_dog": _bottom_items_rule(
        f"NOT {exceeds_quantile('units_sold', '0.3')} AND NOT {exceeds_quantile('gp_pct_after_waste', '0.4')}",
        "gp_after_waste",
        "'among the weakest on both volume and margin; replace or remove it.'",
    ),
    "heavy_waste": _top_items_rule(
        "is_top_waste",
        "waste_cost",
        f"'waste of ', {format_amount('waste_cost')}, ' is among the highest on the menu.'",
    ),
    "small_category": _category_rule(
        "cat_revenue < 0.08 * site_revenue",
        "0",
        SHORTLIST_LENGTH,
        "'brings in under 8% of revenue; trim or relaunch it.'",
    ),
}


def _build_candidates(items: DataFrame, rules: Rules) -> DataFrame:
    with_ranks = with_columns(
        items,
        **rank_counts("gp_pct_after_waste"),
        leads_category="row_number() OVER (PARTITION BY site_id, category ORDER BY item_name) = 1",
    )
    return apply_rules(with_ranks, rules, "rule_name").select(*_CANDIDATE_COLUMNS)


def _build_shortlist(candidates: DataFrame) -> DataFrame:
    top_per_rule = with_row_number(
        candidates, ["site_id", "rule_no"], "priority, subject", "place"
    ).filter("place <= most_rows")
    shortlist = top_k(top_per_rule, SITE_KEY, "rule_no, place", SHORTLIST_LENGTH)
    return shortlist.select(
        "site_id", "ordinal", "rule_name", "subject", "metric", "message"
    )


def _quiet_day_candidates(booking_days: DataFrame) -> DataFrame:
    booking_stats = aggregate(
        booking_days,
        SITE_KEY,
        busiest=day_name("min_by(day_no, struct(-total_covers, day_no))"),
        quietest=day_name("min_by(day_no, struct(total_covers, day_no))"),
        spread="max(total_covers) - min(total_covers)",
    )
    advice = "quietest, ' books ', spread, ' fewer covers than ', busiest, '; aim offers at it.'"
    rule = _build_rule(
        "TRUE", "concat(busiest, '/', quietest)", "spread", "0", 1, advice
    )
    candidates = apply_rules(booking_stats, {"quiet_day": rule}, "rule_name")
    return with_columns(candidates, rule_no=str(len(OPPORTUNITY_RULES))).select(
        *_CANDIDATE_COLUMNS
    )


def opportunity_shortlist(
    items: DataFrame, booking_days: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the top ten opportunities for each venue. ``sites`` lists the venues present in the tagged ``items``."""
    quiet_days = _quiet_day_candidates(booking_days).join(sites, SITE_KEY, "left_semi")
    return _build_shortlist(
        _build_candidates(items, OPPORTUNITY_RULES).unionByName(quiet_days)
    )


def risk_shortlist(items: DataFrame) -> DataFrame:
    """Return the top ten risks for each venue."""
    return _build_shortlist(_build_candidates(items, RISK_RULES))


def action_plan(
    opportunities: DataFrame, risks: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Build each venue's action plan from its top opportunities (protect), top risks (fix) and scenarios (test)."""
    shortlist_sections = [
        shortlist.filter(f"ordinal <= {max_rows}").selectExpr(
            "site_id",
            f"{i} AS section_no",
            f"'{section}' AS section",
            "ordinal AS place",
            "rule_name",
            "subject",
            "metric",
        )
        for i, (shortlist, (section, max_rows)) in enumerate(
            zip((opportunities, risks), PLAN_SECTIONS.items())
        )
    ]
    scenario_section = scenarios.selectExpr(
        "site_id",
        f"{len(shortlist_sections)} AS section_no",
        "'test' AS section",
        "0 AS place",
        "'scenario' AS rule_name",
        "scenario AS subject",
        "delta_gp_after_waste AS metric",
    )
    actions = with_row_number(
        union_all([*shortlist_sections, scenario_section]),
        SITE_KEY,
        "section_no, place, subject",
    )
    return actions.select(
        "site_id", "ordinal", "section", "rule_name", "subject", "metric"
    )
