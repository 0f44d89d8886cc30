"""Test the histogram bootstrap against a per-row Poisson bootstrap and check its confidence interval coverage."""

import numpy as np
import pyarrow as pa

from menuledger import Analysis
from menuledger.models.uncertainty import compute_bootstrap_intervals
from menuledger.queries import advice
from tests.brute_force import group_rows
from tests.support import (
    make_analysis,
    assert_same_rows,
    menu_row,
    collect_rows,
    query_duckdb_rows,
)

N_RESAMPLES = 2000


def reference_poisson_bootstrap(rows, id_col, amount_col, rng):
    amounts = [
        float(sum(row[amount_col] for row in group))
        for group in group_rows(rows, id_col).values()
    ]
    return np.array(amounts) @ rng.poisson(1, (len(amounts), N_RESAMPLES))


def compute_uplifts(price, cost, unit_profit, units, wasted):
    profit = units * unit_profit - wasted * cost
    revenue = (units * price).sum(axis=0)
    margin = np.where(revenue > 1e-9, profit.sum(axis=0) / np.maximum(revenue, 1e-9), 0)
    return np.maximum((margin + 0.05) * price * np.maximum(units, 1) - profit, 0)


def test_intervals_and_class_probabilities_match_reference_bootstrap(
    spark, cluster, tricky_folder
):
    actual = collect_rows(advice.item_result_uncertainty(spark, tricky_folder))
    assert_same_rows(
        collect_rows(advice.item_result_uncertainty(cluster, tricky_folder)), actual
    )
    for query, column in (
        ("margin_uplift_range", "uplift"),
        ("menu_engineering", "menu_class"),
    ):
        results, compare_cols = (actual, query_duckdb_rows(tricky_folder, query)), (
            "site_id",
            "item_name",
            column,
        )
        assert_same_rows(
            *(
                [{name: row[name] for name in compare_cols} for row in rows]
                for rows in results
            )
        )

    analysis = Analysis.of_folder(spark, tricky_folder)
    rng = np.random.default_rng(1)
    mismatches = 0
    intervals, sales, waste = (
        group_rows(rows, "site_id", "item_name")
        for rows in (actual, collect_rows(analysis.sales), collect_rows(analysis.waste))
    )
    for site, menu in group_rows(collect_rows(analysis.menu), "site_id").items():
        keys = [(site, item["item_name"]) for item in menu]
        units = np.array(
            [
                reference_poisson_bootstrap(sales[key], "line_id", "qty", rng)
                for key in keys
            ]
        )
        wasted = np.array(
            [
                reference_poisson_bootstrap(waste[key], "waste_id", "waste_qty", rng)
                for key in keys
            ]
        )
        unit_amounts = (
            [[float(item[name])] for item in menu]
            for name in ("sell_price", "cost_per_unit", "gp_per_unit")
        )
        bounds = np.quantile(
            compute_uplifts(*map(np.array, unit_amounts), units, wasted),
            [0.02, 0.09, 0.91, 0.98],
            axis=1,
        ).T
        cutoff = np.quantile(
            units, 0.7 if len(menu) < 30 else 0.6 if len(menu) < 80 else 0.5, axis=0
        )
        for key, (p02, p09, p91, p98), popular_prob in zip(
            keys, bounds, (units >= cutoff - 1e-9).mean(axis=1)
        ):
            (row,) = intervals[key]
            class_prob = (
                popular_prob
                if row["menu_class"] in ("Star", "Plowhorse")
                else 1 - popular_prob
            )
            in_bounds = (
                p02 - 1e-6 <= row["uplift_p05"] <= p09 + 1e-6
                and p91 - 1e-6 <= row["uplift_p95"] <= p98 + 1e-6
            )
            mismatches += not in_bounds or abs(row["class_chance"] - class_prob) > 0.07
    assert mismatches <= len(actual) / 100


def test_uplift_intervals_have_90_percent_coverage(spark):
    rng = np.random.default_rng(7)
    sites = np.arange(400)
    names = ["Pie", "Tart", "Tea"]
    price = np.array([[10], [8], [3]])
    cost = np.array([[6], [2], [1]])
    mean_sales = np.array([[120], [80], [100]])
    mean_waste = np.array([[25], [10], [5]])

    def simulate_events(mean_counts, id_col, amount_col):
        cells = np.repeat(
            np.arange(3 * len(sites)), rng.poisson(mean_counts, (3, len(sites))).ravel()
        )
        columns = {
            "site_id": cells % len(sites),
            "item_name": np.take(names, cells // len(sites)),
        }
        return spark.createDataFrame(
            pa.table(
                {
                    **columns,
                    id_col: np.arange(len(cells)),
                    amount_col: np.ones_like(cells),
                }
            )
        )

    menu_rows = [
        menu_row(name, p, c, site_id=site)
        for site in sites
        for name, (p,), (c,) in zip(names, price, cost)
    ]
    event_dfs = simulate_events(mean_sales, "line_id", "qty"), simulate_events(
        mean_waste, "waste_id", "waste_qty"
    )
    pie_rows = collect_rows(
        compute_bootstrap_intervals(
            make_analysis(spark, menu_rows=menu_rows).menu, *event_dfs
        ).filter("item_name = 'Pie'")
    )
    true_uplift = compute_uplifts(price, cost, price - cost, mean_sales, mean_waste)[
        0, 0
    ]
    assert (
        0.85
        < np.mean(
            [row["uplift_from"] <= true_uplift <= row["uplift_to"] for row in pie_rows]
        )
        < 0.95
    )
