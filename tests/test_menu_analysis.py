"""Test the core menu analysis with worked examples, boundary cases and exact-arithmetic reference implementations."""

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from menuledger import Analysis, Settings, Tables
from menuledger.operators import insights, pruning, scenarios, validation
from menuledger.operators.frames import format_report
from tests.brute_force import to_exact_items, group_rows, aggregate_margin, quantile
from tests.support import (
    make_analysis,
    assert_same_rows,
    collect_by_key,
    menu_row,
    collect_rows,
    sale_row,
    waste_row,
)

# Name, category, price, cost, units sold and portions wasted.
BISTRO_DISHES = [
    ("Burger", "Mains", 10, 4, 30, 5),
    ("Pizza", "Mains", 12, 5, 25, 3),
    ("Pasta", "Mains", 14, 6, 15, 4),
    ("Salad", "Starters", 8, 3, 20, 2),
    ("Soup", "Starters", 6, 2, 10, 1),
]


def make_venue_analysis(spark, dishes, settings=None):
    return make_analysis(
        spark,
        settings,
        menu_rows=[
            menu_row(name, price, cost, category)
            for name, category, price, cost, _, _ in dishes
        ],
        order_lines=[sale_row(name, units) for name, *_, units, _ in dishes],
        waste_log=[waste_row(name, portions) for name, *_, portions in dishes],
    )


@pytest.fixture(scope="module")
def bistro(spark):
    return make_venue_analysis(spark, BISTRO_DISHES).keep("items")


@pytest.fixture(scope="module")
def tricky(spark, tricky_folder):
    return Analysis.of_folder(spark, tricky_folder).keep("items")


def test_worked_example_totals(bistro):
    (topline,) = collect_rows(bistro.topline)
    totals = [
        topline[f"total_{name}"]
        for name in ("revenue", "gp", "waste_cost", "gp_after_waste")
    ]
    assert totals == [1030, 615, 67, 548]
    assert topline["avg_gp_pct_after_waste"] == pytest.approx(548 / 1030)


def test_worked_example_classes_tags_and_issues(bistro):
    items = collect_by_key(bistro.items, "item_name")
    assert [items[name]["menu_class"] for name, *_ in BISTRO_DISHES] == [
        "Plowhorse",
        "Plowhorse",
        "Dog",
        "Puzzle",
        "Puzzle",
    ]
    assert (
        items["Soup"]["volume_cutoff"],
        items["Soup"]["margin_cutoff"],
    ) == pytest.approx((24, 0.62))
    assert {name: item["tags"] for name, item in items.items() if item["tags"]} == {
        "Pasta": "Overpriced Risk, High Waste Risk, Top Waste Contributor"
    }
    assert {row["insight_id"] for row in collect_rows(bistro.insights)} == {
        "avoidable_waste_burger",
        "avoidable_waste_pasta",
        "overpriced_low_volume_pasta",
    }


def test_worked_example_scenarios(bistro):
    assert collect_by_key(bistro.scenarios, "scenario", "delta_gp_after_waste") == {
        "A_premium_up_8": 0,
        "B_puzzles_down_10": Decimal("-10.20"),
        "C_mains_up_5": Decimal("17.70"),
        "D_cost_inflation_5": Decimal("-20.75"),
    }


def test_settings_control_scenario_names_and_results(spark):
    settings = Settings(
        elasticity=0,
        mains_price_change=0.125,
        mains_keywords=("START",),
        cost_inflation=0.1,
    )
    deltas = collect_by_key(
        make_venue_analysis(spark, BISTRO_DISHES, settings).scenarios,
        "scenario",
        "delta_gp_after_waste",
    )
    assert (deltas["C_mains_up_12.5"], deltas["D_cost_inflation_10"]) == (
        Decimal("27.5"),
        Decimal("-41.5"),
    )


def test_price_simulation_accepts_custom_filter_change_and_elasticity(bistro):
    simulated = collect_by_key(
        scenarios.simulate_price_change(
            bistro.items, F.col("item_name") == "Pasta", 0.2, -1
        ),
        "item_name",
    )
    # 15 / 1.2 is exactly 12.5, which half-even rounding takes to 12.
    assert (simulated["Pasta"]["new_units"], simulated["Pasta"]["new_price"]) == (
        12,
        Decimal("16.8"),
    )
    assert (
        simulated["Soup"]["new_gp_after_waste"] == simulated["Soup"]["gp_after_waste"]
    )
    assert (
        collect_by_key(
            scenarios.simulate_price_change(bistro.items, "TRUE", 1.0, -2),
            "item_name",
            "new_units",
        )["Salad"]
        == 5
    )


def test_multiple_waste_records_do_not_fan_out_sales(spark):
    analysis = make_analysis(
        spark,
        menu_rows=[menu_row("Pie")],
        order_lines=[sale_row("Pie", 3)],
        waste_log=[waste_row(" Pie", 1)] * 2,
    )
    (pie,) = collect_rows(analysis.classified)
    assert (pie["revenue"], pie["waste_cost"], pie["menu_class"]) == (30, 8, "Star")


def test_maximum_amounts_do_not_overflow(spark):
    max_value = 999_999_999
    analysis = make_venue_analysis(
        spark,
        [
            ("Gold", "Mains", max_value, -max_value, max_value, max_value),
            ("Dust", "Mains", "1e-8", max_value, 1, max_value),
        ],
    )
    assert (
        collect_by_key(analysis.keep("items").items, "item_name", "revenue")["Gold"]
        == max_value**2
    )
    assert len(collect_rows(analysis.action_plan)) >= 4
    assert collect_rows(analysis.insights)


@pytest.mark.parametrize(
    ("portions", "issues"),
    [
        ("10", set()),
        ("10.001", {"avoidable_waste"}),
        ("20", {"avoidable_waste"}),
        ("30", {"avoidable_waste", "high_waste_ratio"}),
        ("100", {"high_waste_ratio"}),
        ("100.001", {"negative_gp_after_waste"}),
    ],
)
def test_waste_thresholds(spark, portions, issues):
    items = make_venue_analysis(
        spark, [("Pie", "Mains", "0.2", "0.1", 100, portions)]
    ).items
    assert {
        row["issue"]
        for row in collect_rows(insights.detect_issues(items).select("issue"))
    } == issues


def test_total_mismatches_beyond_tolerance_are_flagged(bistro):
    def get_mismatch_flags(topline, categories):
        (row,) = collect_rows(validation.compare_totals(topline, categories))
        return row["units_mismatch"], row["revenue_mismatch"]

    within_tolerance = bistro.topline.withColumns(
        {"total_units_sold": F.lit(102), "total_revenue": F.lit(Decimal("1031.02"))}
    )
    assert get_mismatch_flags(within_tolerance, bistro.categories) == (False, False)
    assert get_mismatch_flags(
        bistro.topline, bistro.categories.filter("category = 'Mains'")
    ) == (True, True)
    assert get_mismatch_flags(
        bistro.topline.withColumn("total_revenue", F.lit(0)), bistro.categories
    ) == (False, True)


def test_venue_results_are_independent_of_other_venues(spark, tricky_folder, tricky):
    single_venue = Analysis(Tables(spark, tricky_folder).of_sites([4]))
    assert_same_rows(
        collect_rows(format_report(single_venue.items)),
        collect_rows(format_report(tricky.items.filter("site_id = 4"))),
    )


def reference_classification(item, menu):
    """Return an item's expected class, tags and margin issues, computed from their definitions with exact fractions."""

    def menu_quantile(metric, level):
        return quantile([other[metric] for other in menu], level)

    level = "0.7" if len(menu) < 30 else "0.6" if len(menu) < 80 else "0.5"
    units = item["units_sold"]
    margin = item["gp_pct"]
    net_margin = item["gp_pct_after_waste"]
    is_high_volume = units >= menu_quantile("units_sold", level)
    is_high_margin = margin >= menu_quantile("gp_pct", level)
    median_units = menu_quantile("units_sold", "0.5")
    category_items = [other for other in menu if other["category"] == item["category"]]
    margin_gap = 100 * (
        margin - sum(other["gp_pct"] for other in category_items) / len(category_items)
    )
    net_gap_vs_category = 100 * (net_margin - aggregate_margin(category_items))
    net_gap_vs_venue = 100 * (net_margin - aggregate_margin(menu))
    is_underpriced = (
        is_high_volume and net_gap_vs_category >= 3 and net_gap_vs_venue >= 3
    )
    label_conditions = {
        ("Dog", "Puzzle", "Plowhorse", "Star")[
            2 * is_high_volume + is_high_margin
        ]: True,
        "Strategic Anchor": item["sell_price"] > menu_quantile("sell_price", "0.8")
        and margin > menu_quantile("gp_pct", "0.5"),
        "Underpriced Driver": margin_gap > 3 and is_high_volume,
        "Overpriced Risk": units < menu_quantile("units_sold", "0.3")
        and margin_gap < 1,
        "Premium Opportunity": margin_gap > 5
        and units < menu_quantile("units_sold", "0.4"),
        "High Waste Risk": 100 * item["waste_cost"] > 15 * max(item["gross_profit"], 1),
        "Top Waste Contributor": item["waste_cost"]
        > menu_quantile("waste_cost", "0.8"),
        "overpriced_low_volume": not is_high_volume
        and units < median_units
        and net_gap_vs_category <= 1,
        "underperformer": 10 * units < 3 * median_units
        and net_gap_vs_category < -5
        and item["revenue"] > 0,
        "underpriced_high_performer": is_underpriced,
        "high_volume_strong_margin": not is_underpriced
        and 2 * units >= 3 * median_units
        and net_gap_vs_venue >= 5,
    }
    return {label for label, applies in label_conditions.items() if applies}


def test_classes_tags_and_issues_match_exact_reference(tricky):
    issues = group_rows(
        collect_rows(tricky.insights.filter("issue NOT LIKE '%waste%'")),
        "site_id",
        "item_name",
    )
    for site_id, menu in group_rows(
        to_exact_items(collect_rows(tricky.items)), "site_id"
    ).items():
        for item in menu:
            actual = {
                item["menu_class"],
                *item["tags"].split(", "),
                *(row["issue"] for row in issues[site_id, item["item_name"]]),
            }
            assert actual - {""} == reference_classification(item, menu), item


def reference_pruning(menu):
    removed, remaining, round_number = {}, menu, 0
    while remaining:
        round_number += 1
        median_units = quantile([item["units_sold"] for item in remaining], "0.5")
        items_by_category = group_rows(remaining, "category")
        for item in remaining:
            is_low_margin = item["gp_pct_after_waste"] < aggregate_margin(
                items_by_category[item["category"]]
            ) - Fraction(1, 20)
            if item["gp_after_waste"] < 0:
                removed[item["item_name"]] = (round_number, "negative_gp_after_waste")
            elif (
                10 * item["units_sold"] < 3 * median_units
                and is_low_margin
                and item["revenue"] > 0
            ):
                removed[item["item_name"]] = (round_number, "underperformer")
        if len(remaining) + len(removed) == len(menu):
            break
        remaining = [item for item in menu if item["item_name"] not in removed]
    final_totals = {
        "final_item_count": len(remaining),
        "final_gp_after_waste": sum(item["gp_after_waste"] for item in remaining),
    }
    for item in menu:
        removed_in_round, issue = removed.get(item["item_name"], (None, None))
        yield {
            "site_id": item["site_id"],
            "item_name": item["item_name"],
            "removed_in_round": removed_in_round,
            "issue": issue,
            **final_totals,
        }


def assert_pruned_correctly(performance):
    menus = group_rows(to_exact_items(collect_rows(performance)), "site_id").values()
    pruned = collect_rows(pruning.prune_menus(performance))
    assert_same_rows(pruned, [row for menu in menus for row in reference_pruning(menu)])
    return pruned


def test_pruning_matches_brute_force(spark, folder):
    assert_pruned_correctly(Analysis.of_folder(spark, folder).performance)


def test_pruning_has_no_iteration_limit(spark):
    # Each removal raises the median just enough for the next weak dish to fall below the threshold.
    weak_dishes = [(f"Weak {n}", "Mains", 10, 9, 299 + 15 * n, 0) for n in range(11)]
    strong_dishes = [
        (f"Strong {n}", "Mains", 10, 1, 1000 + 100 * n, 0) for n in range(12)
    ]
    pruned = assert_pruned_correctly(
        make_venue_analysis(spark, weak_dishes + strong_dishes).performance
    )
    assert max(row["removed_in_round"] or 0 for row in pruned) == 11


def reference_breakeven(site_id, items):
    item_inputs = [
        (
            item["units_sold"],
            float(item["sell_price"]),
            float(item["cost_per_unit"]),
            item["category"],
        )
        for item in items
    ]
    elasticities = {"Mains": -0.6, "Desserts": -0.8, "Drinks": -1.2}

    def compute_profit(rise):
        return sum(
            units
            * (1 + rise) ** elasticities.get(category, -1)
            * (price * (1 + rise) - 1.05 * cost)
            for units, price, cost, category in item_inputs
        )

    base_gp = sum(units * (price - cost) for units, price, cost, _ in item_inputs)
    price_rise = None
    if compute_profit(0.3) >= base_gp:
        price_rise = 0.0
        for decimal_places in range(3, 13):
            while compute_profit(price_rise + 10**-decimal_places) < base_gp:
                price_rise += 10**-decimal_places
    metrics = {
        "base_gp": base_gp,
        "inflated_gp": compute_profit(0),
        "capped_gp": compute_profit(0.3),
    }
    return {
        "site_id": site_id,
        **metrics,
        "reachable": price_rise is not None,
        "price_rise": price_rise,
    }


def test_breakeven_rise_matches_numeric_search(spark, folder):
    performance = Analysis.of_folder(spark, folder).performance
    sold_items = collect_rows(
        performance.filter("units_sold > 0 AND sell_price > 0 AND cost_per_unit > 0")
    )
    expected = [
        reference_breakeven(site_id, items)
        for site_id, items in group_rows(sold_items, "site_id").items()
    ]
    assert_same_rows(
        collect_rows(scenarios.breakeven_price_rise(performance)), expected
    )


def test_breakeven_is_unreachable_for_low_cost_drinks(spark):
    (result,) = collect_rows(
        scenarios.breakeven_price_rise(
            make_venue_analysis(spark, [("Soda", "Drinks", 10, 1, 50, 0)]).performance
        )
    )
    assert (result["reachable"], result["price_rise"]) == (False, None)
