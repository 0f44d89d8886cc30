"""Test the knapsack solver against exhaustive search and a dynamic programming reference over total volume."""

import math
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from menuledger import Analysis
from menuledger.cli import main
from menuledger.models.price_plan import solve_multiple_choice_knapsack, plan_prices
from menuledger.queries import what_if
from tests.brute_force import to_exact_items, group_rows
from tests.support import (
    make_analysis,
    collect_by_key,
    menu_row,
    latest_run_dir,
    collect_rows,
    sale_row,
    waste_row,
    read_csv_output,
)

ELASTICITIES = {"Mains": -0.6, "Desserts": -0.8, "Drinks": -1.2}
OPTIONS = st.lists(
    st.tuples(st.integers(-40, 40), st.integers(-9, 9)), min_size=3, max_size=3
)


def project_units_and_profit(item, change_pct):
    """Return an item's projected units and profit after waste for a percentage price change."""
    price_factor = (
        Fraction(100 + change_pct, 100)
        if item["units_sold"] > 0 and item["sell_price"] > 0
        else Fraction(1)
    )
    units = round(
        item["units_sold"] * price_factor ** ELASTICITIES.get(item["category"], -1)
    )
    waste = (
        round(units * item["waste_qty"] / item["units_sold"])
        if item["units_sold"]
        else item["waste_qty"]
    )
    return units, float(
        units * item["sell_price"] * price_factor
        - (units + waste) * item["cost_per_unit"]
    )


def reference_max_profit(items):
    best_by_volume = np.zeros(1)
    for item in items:
        options = [
            project_units_and_profit(item, change_pct)
            for change_pct in range(-30, 31, 5)
        ]
        previous = best_by_volume
        best_by_volume = np.full(len(best_by_volume) + max(options)[0], -np.inf)
        for units, profit in options:
            best_by_volume[units : units + len(previous)] = np.maximum(
                best_by_volume[units : units + len(previous)], previous + profit
            )
    return best_by_volume[
        math.ceil(Fraction(95, 100) * sum(item["units_sold"] for item in items)) :
    ].max()


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(OPTIONS, min_size=1, max_size=5), st.integers(-12, 0))
def test_solver_matches_exhaustive_search(item_options, min_units):
    menu = [[(0, 0), *options] for options in item_options]
    choices = solve_multiple_choice_knapsack(
        np.array(menu)[..., 0] / 10, np.array(menu)[..., 1], min_units
    )
    profit, units = map(
        sum, zip(*(options[choice] for options, choice in zip(menu, choices)))
    )
    plan_totals = (tuple(map(sum, zip(*plan))) for plan in product(*menu))
    assert units >= min_units and profit == max(
        plan_profit
        for plan_profit, plan_units in plan_totals
        if plan_units >= min_units
    )


def test_solver_optimum_is_scale_invariant_on_large_menu():
    rng = np.random.default_rng(2)
    price_factors = 1 + np.array([0, *range(-30, 31, 5)]) / 100
    prices = rng.uniform(3, 30, (300, 1))
    base_units = rng.integers(1, 2000, (300, 1))
    units = np.rint(
        base_units * price_factors ** rng.choice([-0.6, -1, -1.2], (300, 1))
    ).astype(np.int64)
    profits = units * (price_factors - rng.uniform(0.2, 0.5, (300, 1))) * prices
    min_units = int(0.95 * base_units.sum())
    base_choices, scaled_choices = (
        solve_multiple_choice_knapsack(
            profits * scale, units * scale, min_units * scale
        )
        for scale in (1, 10**6)
    )
    assert profits[range(300), scaled_choices].sum() == pytest.approx(
        profits[range(300), base_choices].sum(), abs=1e-6
    )


def test_plan_is_feasible_and_optimal_for_every_venue(spark, folder):
    plans = group_rows(collect_rows(what_if.menu_price_plan(spark, folder)), "site_id")
    menus = group_rows(
        to_exact_items(collect_rows(Analysis.of_folder(spark, folder).performance)),
        "site_id",
    )
    assert plans.keys() == menus.keys()
    for site_id, items in menus.items():
        plan = {row["item_name"]: row for row in plans[site_id]}
        rows = [plan.pop(item["item_name"]) for item in items]
        actual = [(row["new_units"], row["new_gp_after_waste"]) for row in rows]
        assert not plan
        assert actual == [
            pytest.approx(project_units_and_profit(item, row["change_pct"]))
            for item, row in zip(items, rows)
        ]
        assert 100 * sum(units for units, _ in actual) >= 95 * sum(
            item["units_sold"] for item in items
        )
        max_profit, baseline_profit = reference_max_profit(items), sum(
            project_units_and_profit(item, 0)[1] for item in items
        )
        assert sum(profit for _, profit in actual) == pytest.approx(
            max_profit, abs=1e-5
        )
        assert all(
            (row["best_gp"], row["unchanged_gp"])
            == pytest.approx((max_profit, baseline_profit))
            for row in rows
        )


def test_plan_accepts_custom_steps_elasticities_and_volume_limit(cluster):
    menu = [
        menu_row("Pie"),
        menu_row("Tea", category="Drinks"),
        menu_row("Water", 0, 0),
        menu_row("Unsold"),
    ]
    lines = [sale_row("Pie", 100), sale_row("Tea", 100), sale_row("Water", 100)]
    items = make_analysis(
        cluster, menu_rows=menu, order_lines=lines, waste_log=[waste_row("Unsold", 0.5)]
    ).performance
    plan = plan_prices(
        items, [100], {"Mains": 0}, other_elasticity=-0.1, max_volume_loss=0.02
    )
    assert collect_by_key(plan, "item_name", "change_pct") == {
        "Pie": 100,
        "Tea": 0,
        "Water": 0,
        "Unsold": 0,
    }
    with pytest.raises(ValueError):
        plan_prices(items, [-100])


def test_cli_writes_price_plan(spark, tmp_path):
    (tmp_path / "menu.csv").write_text("Item,Category,Price,Cost\nPie,Mains,10,4\n")
    (tmp_path / "sales.csv").write_text("Date,Item,Qty\n2024-03-01,Pie,1000\n")
    input_args = [f"--{name}={tmp_path}/{name}.csv" for name in ("menu", "sales")]
    assert (
        main(
            [
                "plan-prices",
                *input_args,
                f"--output={tmp_path}",
                "--format=csv",
                "--steps",
                "8",
                "9",
                "10",
            ]
        )
        == 0
    )
    assert [
        (row["change_pct"], row["new_units"])
        for row in read_csv_output(latest_run_dir(spark, tmp_path))
    ] == [("9", "950")]
