"""Jointly optimize a venue's prices to maximize profit, subject to a limit on lost sales volume.

This is a multiple-choice knapsack problem, solved exactly. Lagrangian relaxation with a shadow price per unit sold gives
an upper bound on profit, and gives each option a regret relative to the best option for its item. Only plans with low
total regret can approach the bound, so few partial plans are enumerated, regardless of the venue's sales volume.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from menuledger.functions.numbers import MONEY
from menuledger.functions.sql import case_when, literal, literals
from menuledger.operators.frames import ITEM_KEY, with_columns
from menuledger.operators.scenarios import (
    COURSE_ELASTICITIES,
    GRID_CHANGES_PCT,
    apply_price_factor,
)
from menuledger.operators.venue_tasks import apply_per_venue

MAX_VOLUME_LOSS = 0.05
_BISECTION_STEPS = 80
# Relative tolerance for floating-point sums.
_PRECISION = 1e-13


def _find_shadow_price(profits: np.ndarray, units: np.ndarray, min_units: int) -> float:
    """Bisect for the lowest shadow price at which independently optimized items sell at least ``min_units`` in total."""
    low = 0.0
    high = float(np.ptp(profits, axis=1).max()) + 1
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        total_units = np.take_along_axis(
            units, (profits + mid * units).argmax(axis=1)[:, None], axis=1
        ).sum()
        low, high = (low, mid) if total_units >= min_units else (mid, high)
    return high


def _solve_within_regret(
    profits: np.ndarray,
    units: np.ndarray,
    min_units: int,
    regrets: np.ndarray,
    max_regret: float,
) -> tuple[float, list[int]]:
    """Return the profit and choices of the best feasible plan whose total regret is at most ``max_regret``.

    Adds one item at a time, pruning dominated partial plans: those that another matches or beats on both units and profit.
    """
    plan_units = np.zeros(1, np.int64)
    plan_profits = np.zeros(1)
    plan_regrets = np.zeros(1)
    backpointers = []
    for item_profits, item_units, item_regrets in zip(profits, units, regrets):
        parents, choices = np.nonzero(
            plan_regrets[:, None] + item_regrets <= max_regret
        )
        plan_units = plan_units[parents] + item_units[choices]
        plan_profits = plan_profits[parents] + item_profits[choices]
        order = np.lexsort((-plan_profits, -plan_units))
        frontier = order[
            plan_profits[order]
            > np.append(-np.inf, np.maximum.accumulate(plan_profits[order])[:-1])
        ]
        plan_units = plan_units[frontier]
        plan_profits = plan_profits[frontier]
        plan_regrets = plan_regrets[parents[frontier]] + item_regrets[choices[frontier]]
        backpointers.append(
            (parents[frontier].astype(np.int32), choices[frontier].astype(np.int16))
        )
    plan_index = np.count_nonzero(plan_units >= min_units) - 1
    solution = []
    profit = plan_profits[plan_index]
    for parents, choices in reversed(backpointers):
        solution.append(int(choices[plan_index]))
        plan_index = parents[plan_index]
    return profit, solution[::-1]


def solve_multiple_choice_knapsack(
    profits: np.ndarray, units: np.ndarray, min_units: int
) -> list[int]:
    """Select one column index per row to maximize total profit, subject to total units of at least ``min_units``."""
    shadow_price = _find_shadow_price(profits, units, min_units)
    relaxed_profits = profits + shadow_price * units
    regrets = relaxed_profits.max(axis=1, keepdims=True) - relaxed_profits
    upper_bound = relaxed_profits.max(axis=1).sum() - shadow_price * min_units
    tolerance = _PRECISION * (np.abs(relaxed_profits).sum() + 1)
    max_regret = shadow_price + tolerance
    while True:
        profit, solution = _solve_within_regret(
            profits, units, min_units, regrets, max_regret + tolerance
        )
        # Any better plan would be closer to the upper bound, and so within the regret limit already searched.
        if upper_bound - profit <= max_regret:
            return solution
        max_regret = min(4 * max_regret, upper_bound - profit)


def _plan_venue_prices(venue: pa.Table, kept_share: Fraction) -> pa.Table:
    options = venue.sort_by([("item_name", "ascending"), ("step_no", "ascending")])
    n_steps = options["step_no"][-1].as_py() + 1
    profits, units = (
        options[name].to_numpy().reshape(-1, n_steps)
        for name in ("profit", "new_units")
    )
    # Step 0 is the unchanged price; the other steps are measured relative to it.
    baseline_units = int(units[:, 0].sum())
    solution = solve_multiple_choice_knapsack(
        profits - profits[:, :1],
        units - units[:, :1],
        math.ceil(kept_share * baseline_units) - baseline_units,
    )
    item_offsets = np.arange(0, len(options), n_steps)
    return options.take(item_offsets + solution).append_column(
        "unchanged", options["new_gp_after_waste"].take(item_offsets)
    )


def plan_prices(
    performance: DataFrame,
    changes_pct: Sequence[int] = GRID_CHANGES_PCT,
    course_elasticities: Mapping[str, float] = COURSE_ELASTICITIES,
    other_elasticity: float = -1.0,
    max_volume_loss: float = MAX_VOLUME_LOSS,
) -> DataFrame:
    """Return each item's ``change_pct``, ``new_price``, ``new_units`` and ``new_gp_after_waste`` in its venue's optimal plan.

    Keeping the current price is always an option, and free or unsold items are never repriced. ``best_gp`` is the venue's
    profit after waste under the plan and ``unchanged_gp`` is the same at current prices. Ties are broken deterministically.
    """
    if min(changes_pct, default=0) <= -100 or not 0 <= max_volume_loss <= 1:
        raise ValueError(
            "A price cannot fall by 100% or more, and the volume lost is a share from 0 to 1"
        )
    steps_expr = f"posexplode(array({literals(sorted({0, *changes_pct}, key=lambda pct: (abs(pct), pct)))}))"
    price_grid_df = with_columns(
        performance.selectExpr("*", f"{steps_expr} AS (step_no, step)"),
        change_pct="IF(units_sold > 0 AND sell_price > 0, step, 0)",
        price_factor="CAST(100 + change_pct AS decimal(6)) * 0.01",
    )
    course_cases = [
        (f"category = {literal(course)}", literal(value))
        for course, value in course_elasticities.items()
    ]
    elasticity = case_when([*course_cases, ("TRUE", literal(other_elasticity))])
    columns = (
        *ITEM_KEY,
        "sell_price",
        "units_sold",
        "change_pct",
        "new_price",
        "new_units",
        "new_gp_after_waste",
    )
    options_df = apply_price_factor(price_grid_df, elasticity).selectExpr(
        *columns, "step_no", "double(new_gp_after_waste) AS profit"
    )
    schema = f"{options_df.schema.toNullable().toDDL()}, unchanged {MONEY}"
    plans_df = apply_per_venue(
        options_df,
        partial(_plan_venue_prices, kept_share=1 - Fraction(str(max_volume_loss))),
        schema,
    )
    return plans_df.selectExpr(
        *columns,
        "sum(unchanged) OVER (PARTITION BY site_id) AS unchanged_gp",
        "sum(new_gp_after_waste) OVER (PARTITION BY site_id) AS best_gp",
    )
