"""Test fuzzy name matching against brute-force pairwise comparison. The misspellings are synthetic."""

import random
from collections import Counter

import pytest

from menuledger import Analysis
from menuledger.operators import spelling
from menuledger.operators.components import connected_components
from tests.brute_force import components, group_rows, bounded_edit_distance
from tests.support import (
    make_analysis,
    assert_same_rows,
    collect_by_key,
    menu_row,
    collect_rows,
    sale_row,
)


def random_names(count, lengths, alphabet):
    rng = random.Random(count)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


@pytest.fixture(scope="module", params=["sample", "tricky", "dense"])
def analysis(request, spark, data_root, tricky_folder):
    if request.param != "dense":
        return Analysis.of_folder(
            spark,
            tricky_folder if request.param == "tricky" else str(data_root / "sf0.001"),
        )
    alphabet = "aaaAé🍜"
    return make_analysis(
        spark,
        menu_rows=[
            menu_row(name, site_id=i % 3)
            for i, name in enumerate(random_names(400, range(1, 12), alphabet))
        ],
        order_lines=[
            sale_row(name, site_id=i % 4)
            for i, name in enumerate(random_names(900, range(1, 14), alphabet + "点"))
        ],
    )


def test_suggests_nearest_menu_item_by_edit_distance(analysis):
    menus = group_rows(collect_rows(analysis.menu), "site_id")
    expected = []
    for (site_id, name), lines in group_rows(
        collect_rows(analysis.sales), "site_id", "item_name"
    ).items():
        prices = {item["item_name"]: item["sell_price"] for item in menus[site_id]}
        if not name or name in prices:
            continue
        candidates = [
            (edits, item)
            for item in prices
            if (edits := bounded_edit_distance(name.lower(), item.lower(), 2))
            is not None
        ]
        (distance, best_match), units = min(candidates, default=(None, None)), sum(
            line["qty"] for line in lines
        )
        suggestion = {
            "suggested_item": best_match,
            "distance": distance,
            "recoverable_revenue": best_match and units * prices[best_match],
        }
        expected.append(
            {
                "site_id": site_id,
                "item_name": name,
                "line_count": len(lines),
                "units": units,
                **suggestion,
            }
        )
    assert_same_rows(
        collect_rows(
            spelling.suggest_menu_matches(analysis.tally("name"), analysis.menu)
        ),
        expected,
    )


def test_clusters_are_connected_components_of_single_edit_matches(analysis):
    def is_match(a, b):
        a, b = a.lower(), b.lower()
        return a == b or (
            min(len(a), len(b)) >= 8 and bounded_edit_distance(a, b, 1) == 1
        )

    site_counts = Counter(item["item_name"] for item in collect_rows(analysis.menu))
    expected = [
        {
            "item_name": name,
            "site_count": site_counts[name],
            "canonical_name": min(
                cluster, key=lambda member: (-site_counts[member], member)
            ),
            "cluster_size": len(cluster),
        }
        for cluster in components(list(site_counts), is_match)
        for name in cluster
    ]
    assert_same_rows(collect_rows(spelling.cluster_dish_names(analysis.menu)), expected)


def test_long_path_and_large_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
    ]
    actual = collect_by_key(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        "node",
        "component",
    )
    assert actual == {
        node: 0 if node < 300 else 1000 for edge in edges for node in edge
    }
