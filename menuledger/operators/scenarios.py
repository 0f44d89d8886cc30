"""What-if projections of price and cost changes.

Demand has constant elasticity: multiplying the price by f multiplies units sold by f ** elasticity.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuledger.functions.numbers import cast_money, ratio, total
from menuledger.functions.sql import case_when, first_matching_label, literal, literals
from menuledger.functions.text import contains_any
from menuledger.operators.frames import SITE_KEY, aggregate, apply_rules, with_columns
from menuledger.settings import DEFAULTS, Settings

IS_PREMIUM = "(menu_class = 'Star' OR is_strategic_anchor)"

# Profit changes up to this amount in either direction are treated as rounding noise.
NEUTRAL_BAND = 100

GRID_CHANGES_PCT = tuple(range(-30, 31, 5))
GRID_ELASTICITIES = {"inelastic": -0.3, "unit": -1.0, "elastic": -2.0}

# Price elasticity per category for a menu-wide price increase. Other categories default to -1.
COURSE_ELASTICITIES = {"Mains": -0.6, "Desserts": -0.8, "Drinks": -1.2}
MAX_PRICE_RISE = 0.3
_SEARCH_STEPS = 300
_BISECTIONS = 40


def _change_factor(change: float) -> str:
    if change <= -1:
        raise ValueError("A price or cost cannot fall by 100% or more")
    return literal(1 + Decimal(str(change)))


def apply_price_factor(items: DataFrame, elasticity_expr: str) -> DataFrame:
    """Project each item's metrics from its ``price_factor`` and a SQL elasticity. Quantities are rounded half-even."""
    demand_factor = f"IF(sell_price = 0, 1, pow(price_factor, {elasticity_expr}))"
    return with_columns(
        items,
        new_price="sell_price * price_factor",
        new_units=f"CAST(rint(round(units_sold * {demand_factor}, 8)) AS bigint)",
        new_waste_qty=(
            f"IF(units_sold > 0, CAST(rint({ratio('new_units * waste_qty', 'units_sold')}) AS bigint), waste_qty)"
        ),
        new_revenue=cast_money("new_units * new_price"),
        new_gp_after_waste=cast_money(
            f"new_revenue - {cast_money('new_units * cost_per_unit')} - {cast_money('new_waste_qty * cost_per_unit')}"
        ),
    )


def simulate_price_change(
    items: DataFrame, condition: Column | str, change: float, elasticity: float
) -> DataFrame:
    """Change the price of items matching ``condition`` and project units, waste, revenue and profit for all items.

    Waste scales with units sold and is unchanged for items with no sales.
    """
    flagged = items.withColumn(
        "selected", F.expr(condition) if isinstance(condition, str) else condition
    )
    with_factors = with_columns(
        flagged,
        selected="coalesce(selected, FALSE)",
        price_factor=f"IF(selected, {_change_factor(change)}, 1BD)",
    )
    return apply_price_factor(with_factors, literal(elasticity)).drop("price_factor")


def _profit_after_inflation(inflation: float) -> str:
    return cast_money(
        f"revenue - {cast_money('units_sold * cost_per_unit')} * {_change_factor(inflation)} - waste_cost"
    )


def cost_inflation(performance: DataFrame, inflation: float) -> DataFrame:
    """Project each item's profit after ingredient cost inflation, holding price, volume and waste cost constant."""
    return with_columns(
        performance,
        new_cost=f"cost_per_unit * {_change_factor(inflation)}",
        new_gp_after_waste=_profit_after_inflation(inflation),
        delta_gp_after_waste="new_gp_after_waste - gp_after_waste",
    )


def _format_percent(change: float) -> str:
    return format(abs(Decimal(str(change)) * 100).normalize(), "f")


def _price_scenario(
    name: str, condition: str, change: float
) -> dict[str, dict[str, str]]:
    direction = "down" if change < 0 else "up"
    factor = f"IF({condition}, {_change_factor(change)}, 1BD)"
    return {
        f"{name}_{direction}_{_format_percent(change)}": {
            "price_factor": factor,
            "inflates_costs": "FALSE",
        }
    }


def _cost_scenario(name: str, change: float) -> dict[str, dict[str, str]]:
    direction = "deflation" if change < 0 else "inflation"
    return {
        f"{name}_{direction}_{_format_percent(change)}": {
            "price_factor": "1BD",
            "inflates_costs": "TRUE",
        }
    }


def apply_standard_scenarios(
    items: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project every tagged item under the four standard scenarios. Scenario names include the percentage change."""
    scenarios = {
        **_price_scenario("A_premium", IS_PREMIUM, settings.premium_price_change),
        **_price_scenario(
            "B_puzzles", "menu_class = 'Puzzle'", settings.puzzle_price_change
        ),
        **_price_scenario(
            "C_mains",
            contains_any("category", settings.mains_keywords),
            settings.mains_price_change,
        ),
        **_cost_scenario("D_cost", settings.cost_inflation),
    }
    return with_columns(
        apply_price_factor(
            apply_rules(items, scenarios, "scenario"), literal(settings.elasticity)
        ),
        new_waste_qty="IF(inflates_costs, waste_qty, new_waste_qty)",
        new_gp_after_waste=f"IF(inflates_costs, {_profit_after_inflation(settings.cost_inflation)}, new_gp_after_waste)",
    )


def scenario_suite(items: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each venue's totals under the four standard scenarios, with the direction of the profit change."""
    totals = aggregate(
        apply_standard_scenarios(items, settings),
        ["site_id", "scenario"],
        base_revenue=total("revenue"),
        base_gp_after_waste=total("gp_after_waste"),
        scenario_revenue=total("new_revenue"),
        scenario_gp_after_waste=total("new_gp_after_waste"),
    )
    direction_conditions = {
        "positive": f"delta_gp_after_waste > {NEUTRAL_BAND}",
        "negative": f"delta_gp_after_waste < -{NEUTRAL_BAND}",
    }
    return with_columns(
        totals,
        delta_revenue="scenario_revenue - base_revenue",
        delta_gp_after_waste="scenario_gp_after_waste - base_gp_after_waste",
        direction=first_matching_label(direction_conditions, otherwise="neutral"),
    )


def _sum_where(condition: str, amount: str) -> str:
    """Return a SQL aggregate for the exact sum over matching rows, cast to double for use with ``pow``."""
    return f"CAST({total(f'IF({condition}, {amount}, 0)')} AS double)"


def price_sensitivity_grid(
    performance: DataFrame,
    changes_pct: Sequence[int] = GRID_CHANGES_PCT,
    elasticities: Mapping[str, float] = GRID_ELASTICITIES,
) -> DataFrame:
    """Project revenue and profit per venue and category over a grid of price changes and elasticities.

    Projections are not rounded, so three sums per category determine every grid point. This avoids a cross join
    between the grid and the items.
    """
    is_price_sensitive = "units_sold > 0 AND sell_price <> 0"
    cost_expr = f"{cast_money('units_sold * cost_per_unit')} + waste_cost"
    category_totals = aggregate(
        performance,
        ["site_id", "category"],
        takings=_sum_where(is_price_sensitive, "revenue"),
        moving_outlay=_sum_where(is_price_sensitive, cost_expr),
        fixed_outlay=_sum_where(f"NOT ({is_price_sensitive})", cost_expr),
    )
    demand_rules = {
        name: {"elasticity": f"{literal(elasticity)}D"}
        for name, elasticity in elasticities.items()
    }
    grid = with_columns(
        apply_rules(category_totals, demand_rules, "demand"),
        change_pct=f"explode(array({literals(changes_pct)}))",
    )
    projected = with_columns(
        grid,
        scenario_revenue="takings * pow(1 + change_pct / 100, elasticity + 1)",
        moving_gp="scenario_revenue - moving_outlay * pow(1 + change_pct / 100, elasticity)",
        # Normalize profit to roughly unit scale and round off floating-point error so equal profits tie.
        merit="round(try_divide(moving_gp, abs(takings) + abs(moving_outlay)), 13)",
    )
    rank_window = "PARTITION BY site_id, category, demand ORDER BY merit DESC, abs(change_pct), change_pct"
    return projected.selectExpr(
        "site_id",
        "category",
        "demand",
        "change_pct",
        "scenario_revenue",
        "moving_gp - fixed_outlay AS scenario_gp_after_waste",
        f"row_number() OVER ({rank_window}) = 1 AS is_best",
    )


def _find_min_solution(predicate: Callable[[str], str], upper_bound: str) -> str:
    """Return a SQL expression for the smallest x in [0, ``upper_bound``] that satisfies ``predicate``, or null.

    The predicate may not be monotonic, so a fine grid search finds the first match before bisection refines it.
    """
    step = f"({upper_bound} / {_SEARCH_STEPS})"
    first_match = (
        f"aggregate(sequence(0, {_SEARCH_STEPS}), CAST(NULL AS double),"
        f" (found, n) -> coalesce(found, IF({predicate(f'n * {step}')}, n * {step}, NULL)))"
    )
    midpoint = f"(x - {step} / pow(2, n))"
    return f"aggregate(sequence(1, {_BISECTIONS}), {first_match}, (x, n) -> IF(x > 0 AND {predicate(midpoint)}, {midpoint}, x))"


def breakeven_price_rise(
    performance: DataFrame,
    inflation: float = DEFAULTS.cost_inflation,
    category_elasticities: Mapping[str, float] = COURSE_ELASTICITIES,
    max_rise: float = MAX_PRICE_RISE,
) -> DataFrame:
    """Find the smallest menu-wide price increase that offsets ingredient cost inflation for each venue.

    A venue's profit curve depends only on its revenue and costs per elasticity, so the search runs on those
    pre-aggregated sums.
    """
    elasticities = [
        literal(value) for value in sorted({-1.0, *category_elasticities.values()})
    ]
    elasticity_cases = [
        (f"category = {literal(category)}", literal(value))
        for category, value in category_elasticities.items()
    ]
    items = with_columns(
        performance.filter("units_sold > 0 AND sell_price > 0 AND cost_per_unit > 0"),
        elasticity=case_when([*elasticity_cases, ("TRUE", "-1")]),
        costs=cast_money("units_sold * cost_per_unit"),
    )
    sum_exprs = {
        f"{amount}_{i}": _sum_where(f"elasticity = {elasticity}", amount)
        for i, elasticity in enumerate(elasticities)
        for amount in ("revenue", "costs")
    }

    def build_profit_expr(rise: str) -> str:
        return " + ".join(
            f"pow(1 + {rise}, {elasticity}) * (revenue_{i} * (1 + {rise}) - {_change_factor(inflation)} * costs_{i})"
            for i, elasticity in enumerate(elasticities)
        )

    upper_bound = f"{literal(max_rise)}D"
    min_rise_expr = _find_min_solution(
        lambda rise: f"{build_profit_expr(rise)} >= goal", upper_bound
    )
    return with_columns(
        aggregate(
            items, SITE_KEY, base_gp=_sum_where("TRUE", "revenue - costs"), **sum_exprs
        ),
        # Subtract a small tolerance so floating-point error cannot hide an exact break-even.
        goal="base_gp - 1e-13 * abs(base_gp)",
        inflated_gp=build_profit_expr("0"),
        capped_gp=build_profit_expr(upper_bound),
        reachable="capped_gp >= goal",
    ).selectExpr(
        "site_id",
        "base_gp",
        "inflated_gp",
        "capped_gp",
        "reachable",
        f"IF(reachable, {min_rise_expr}, NULL) AS price_rise",
    )
