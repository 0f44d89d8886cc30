"""Test cross-price elasticities against NumPy least squares, using synthetic sales with a known substitute."""

from datetime import datetime
from itertools import permutations

import numpy as np
import pytest

from menuledger.models import cross_prices
from tests.support import collect_rows


def test_recovers_known_substitute_and_matches_numpy_least_squares(
    cluster, monkeypatch
):
    monkeypatch.setattr(cross_prices, "PAIRS_PER_SLICE", 5)
    rng = np.random.default_rng(3)
    prices = {
        name: np.round(rng.uniform(8, 12, 12), 2)
        for name in ("Burger", "Pizza", "Tart")
    }
    prices |= {
        "Fixed": np.full(12, 4.0),
        "Twin": 2 * prices["Pizza"],
        "Seasonal": rng.uniform(8, 12, 5),
    }
    units = {
        name: rng.poisson(1e6 / item_prices) for name, item_prices in prices.items()
    }
    units["Burger"] = rng.poisson(
        1e6 * prices["Burger"] ** -1.2 * prices["Pizza"] ** 0.5
    )
    sales = [
        (1, name, datetime(2023, month, 1), float(price), int(qty))
        for name in prices
        for month, (price, qty) in enumerate(zip(prices[name], units[name]), 1)
    ]
    schema = "site_id long, item_name string, order_time timestamp_ntz, price double, qty long"
    effects = collect_rows(
        cross_prices.estimate_cross_price_effects(
            cluster.createDataFrame(sales, schema)
        )
    )
    estimates = {
        (row["item_name"], row["other_name"]): tuple(row.values())[4:]
        for row in effects
    }

    assert len(effects) == 20 and estimates["Burger", "Pizza"][:2] == pytest.approx(
        (-1.2, 0.5), abs=0.03
    )
    for item, other in permutations(prices.keys() - {"Seasonal"}, 2):
        if "Fixed" in (item, other) or {item, other} == {"Pizza", "Twin"}:
            assert estimates[item, other] == (None, None, None)
        else:
            design = np.column_stack(
                [np.ones(12), np.log(prices[item]), np.log(prices[other])]
            )
            (_, own_elasticity, cross_elasticity), (rss,), *_ = np.linalg.lstsq(
                design, np.log(units[item])
            )
            std_error = np.sqrt(rss / 9 * np.linalg.inv(design.T @ design)[2, 2])
            assert estimates[item, other] == pytest.approx(
                (own_elasticity, cross_elasticity, std_error)
            )
