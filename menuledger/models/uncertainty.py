"""Estimate the sampling uncertainty of each item's results with a Poisson bootstrap of order lines and waste records.

Each resample gives every order line and waste record a Poisson(1) weight. The k lines of an item that share a quantity
have a combined Poisson(k) weight, so lines are first aggregated into a histogram and the resampling cost is independent
of sales volume. Each venue's random generator is seeded from its id, so results do not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from menuledger.operators.classification import classify
from menuledger.operators.frames import ITEM_KEY, aggregate, with_columns, union_all
from menuledger.operators.insights import TARGET_MARGIN_LEAD, with_margin_uplift
from menuledger.operators.performance import item_performance, with_benchmarks
from menuledger.operators.venue_tasks import apply_per_venue
from menuledger.settings import DEFAULTS, Settings
from menuledger.workspace import store

_DRAWS_PER_BATCH = 1 << 20
_RATE_COLUMNS = ("sell_price", "cost_per_unit", "gp_per_unit")
_INTERVAL_SCHEMA = (
    "site_id bigint, item_name string, uplift double, uplift_from double, uplift_to double, menu_class string,"
    " class_chance double"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings: the number of resamples (``redraws``) and the uplift interval's confidence level (``coverage``)."""

    redraws: int = 1000
    coverage: float = 0.9
    seed: int = 0

    def __post_init__(self) -> None:
        if self.redraws < 1 or not 0 < self.coverage <= 1 or self.seed < 0:
            raise ValueError(
                "A bootstrap needs a redraw, a coverage above 0 and up to 1, and a seed from 0"
            )


def _build_quantity_histogram(sales: DataFrame, parsed_waste: DataFrame) -> DataFrame:
    """Count ``events`` per venue, item and quantity (``units`` sold or ``wasted``). Rows sharing an id form one event."""
    lines_df = aggregate(sales, ["line_id", *ITEM_KEY], units="sum(qty)")
    waste_df = aggregate(parsed_waste, ["waste_id", *ITEM_KEY], wasted="sum(waste_qty)")
    sales_histogram_df = aggregate(
        lines_df, [*ITEM_KEY, "units"], events="count(1)", units_sold="sum(units)"
    )
    return union_all(
        [
            sales_histogram_df,
            aggregate(
                waste_df,
                [*ITEM_KEY, "wasted"],
                events="count(1)",
                waste_qty="sum(wasted)",
            ),
        ]
    )


def _resample_quantities(items: pa.Table, bootstrap: BootstrapConfig) -> np.ndarray:
    """Return the resampled units sold and portions wasted, each indexed by item and resample."""
    rng = np.random.default_rng([bootstrap.seed, items["site_id"][0].as_py() % 2**64])
    histograms = items["histogram"].combine_chunks()
    parent_indices = pc.list_parent_indices(histograms).to_numpy()
    *quantities, event_counts = (
        column.to_numpy() for column in histograms.flatten().flatten()
    )
    totals = np.zeros((2, len(items), bootstrap.redraws))
    batch_size = max(_DRAWS_PER_BATCH // bootstrap.redraws, 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(event_counts), batch_size)
    ):
        weights = rng.poisson(
            event_counts[batch, None], (len(event_counts[batch]), bootstrap.redraws)
        )
        item_indices, item_offsets = np.unique(parent_indices[batch], return_index=True)
        for total, quantity in zip(totals, quantities):
            total[item_indices] += np.add.reduceat(
                quantity[batch, None] * weights, item_offsets
            )
    return totals


def _bootstrap_venue(venue: pa.Table, bootstrap: BootstrapConfig) -> pa.Table:
    items = venue.sort_by("item_name")
    units, waste_qty = _resample_quantities(items, bootstrap)
    price, cost, unit_profit = (
        items[name].to_numpy()[:, None] for name in _RATE_COLUMNS
    )
    profit = units * unit_profit - waste_qty * cost
    revenue = np.round((units * price).sum(axis=0), 8)
    margin = np.divide(
        profit.sum(axis=0), revenue, out=np.zeros_like(revenue), where=revenue > 0
    )
    uplifts = np.maximum(
        (margin + TARGET_MARGIN_LEAD) * price * np.maximum(units, 1) - profit, 0
    )
    tail_probability = (1 - bootstrap.coverage) / 2
    lower_bound, upper_bound = np.quantile(
        uplifts, [tail_probability, 1 - tail_probability], axis=1, method="inverted_cdf"
    )
    # Margins are fixed by the menu, so only volume can change an item's class.
    is_high_volume = units >= np.sort(units, axis=0)[items["cutoff_place"][0].as_py()]
    same_class_rate = (
        is_high_volume == items["is_high_volume"].to_numpy()[:, None]
    ).mean(axis=1)
    passthrough_columns = {
        name: items[name] for name in (*ITEM_KEY, "uplift", "menu_class")
    }
    return pa.table(
        {
            **passthrough_columns,
            "uplift_from": lower_bound,
            "uplift_to": upper_bound,
            "class_chance": same_class_rate,
        }
    )


def compute_bootstrap_intervals(
    menu: DataFrame,
    sales: DataFrame,
    parsed_waste: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each item's ``uplift`` with a confidence interval, and its ``menu_class`` with the probability of keeping it.

    The interval runs from ``uplift_from`` to ``uplift_to``. The venue's target margin and volume cut-off are
    recomputed for every resample. The order lines are scanned once.
    """
    histogram_df = store(_build_quantity_histogram(sales, parsed_waste), "quantities")
    totals_df = aggregate(
        histogram_df, ITEM_KEY, units_sold="sum(units_sold)", waste_qty="sum(waste_qty)"
    )
    items_df = with_margin_uplift(
        with_benchmarks(
            classify(item_performance(menu, totals_df, totals_df), settings)
        )
    )
    bin_expr = "struct(coalesce(units, 0), coalesce(CAST(wasted AS double), 0), events)"
    item_histograms_df = aggregate(
        histogram_df, ITEM_KEY, histogram=f"sort_array(collect_list({bin_expr}))"
    )
    double_casts = {
        name: f"CAST({name} AS double)" for name in (*_RATE_COLUMNS, "uplift")
    }
    metrics_df = with_columns(
        items_df,
        **double_casts,
        cutoff_place="CAST(ceil(cutoff_quantile * (menu_size - 1)) AS int)",
    )
    input_df = metrics_df.select(
        *ITEM_KEY, *double_casts, "cutoff_place", "is_high_volume", "menu_class"
    )
    return apply_per_venue(
        input_df.join(item_histograms_df, ITEM_KEY, "left"),
        partial(_bootstrap_venue, bootstrap=bootstrap),
        _INTERVAL_SCHEMA,
    )
