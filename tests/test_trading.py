"""Test trading metrics, shortlists, peer rankings and the scorecard on worked examples with ties and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from menuledger.operators import (
    classification,
    daily,
    evaluation,
    menu_history,
    orders,
    peers,
    performance,
)
from tests.support import (
    make_analysis,
    collect_by_key,
    menu_row,
    make_df,
    collect_rows,
    sale_row,
    waste_row,
)

MONDAY = date(2024, 3, 4)


def test_daypart_boundaries_and_peak_tie_breaking(spark):
    times = [
        "04:59:59",
        "05:00",
        "10:59:59",
        "11:00",
        "14:59:59",
        "15:00",
        "16:59:59",
        "17:00",
        "21:59:59",
        "22:00",
    ]
    lines = [
        sale_row("Pie", 1, f"2024-03-0{4 if i % 2 else 8} {time}")
        for i, time in enumerate(times)
    ]
    analysis = make_analysis(
        spark,
        menu_rows=[menu_row("Pie")],
        order_lines=lines,
        waste_log=[waste_row("Pie", 5)],
    )
    # Each pie makes 6 in gross profit and is allocated a tenth of the total waste cost of 20.
    assert collect_by_key(analysis.dayparts, "daypart", "gp_after_waste") == {
        **dict.fromkeys(("Breakfast", "Lunch", "Afternoon", "Dinner"), 8),
        **dict.fromkeys(("Overnight", "Late Night"), 4),
    }
    (peaks,) = collect_rows(analysis.peaks)
    assert list(peaks.values()) == [
        1,
        "Monday",
        "Monday",
        "Afternoon",
        "Late Night",
        0.5,
    ]


def test_total_roster_hours_are_allocated_by_order_line_count(spark):
    lines = [
        sale_row("Pie", 4, staff_id=1),
        *[sale_row("Pie", 1, staff_id=2)] * 3,
        sale_row("Pie", 50),
    ]
    roster = [{"staff_id": staff_id, "staff_name": "Sam"} for staff_id in (1, 2, 3)]
    staff = collect_by_key(
        make_analysis(
            spark, menu_rows=[menu_row("Pie")], order_lines=lines, staff_roster=roster
        ).staff,
        "staff_id",
    )
    assert {
        staff_id: (row["ordinal"], row["orders_handled"])
        for staff_id, row in staff.items()
    } == {1: (1, 1), 2: (2, 3)}
    assert [
        float(staff[staff_id]["gp_per_hour"]) for staff_id in (1, 2)
    ] == pytest.approx([24 / 1440, 18 / 4320])


def test_lost_bookings_are_identified_by_normalized_status(spark):
    statuses = [
        "No-show",
        " no_show",
        "CANCELLED",
        "Canceled",
        "Waitlist",
        None,
        "show",
        "Arrived",
    ]
    bookings = [
        {
            "booking_datetime": datetime(2024, 3, 10, 23, 59),
            "status": status,
            "covers": 2,
        }
        for status in statuses
    ]
    bookings[0]["covers"] = None
    (sunday,) = collect_rows(
        make_analysis(spark, bookings=[*bookings, {"status": "No-show"}]).booking_days
    )
    assert list(sunday.values()) == [1, "Sunday", 7, 8, 14, 3, 1.75, 37.5]


def test_daily_baseline_is_median_of_same_weekday_sales_over_prior_eight_weeks(spark):
    qty_by_days_ago = {63: 100, 56: 1, 14: 4, 8: 100, 0: 3}
    analysis = make_analysis(
        spark,
        menu_rows=[menu_row("Pie")],
        order_lines=[
            sale_row("Pie", qty, str(MONDAY - timedelta(days_ago)))
            for days_ago, qty in qty_by_days_ago.items()
        ],
        waste_log=[
            waste_row("Pie", 0.5, waste_date=MONDAY),
            waste_row("Pie", 2),
            waste_row("Tart", 1, waste_date=date(2024, 1, 2)),
        ],
        bookings=[
            {
                "booking_datetime": datetime(2024, 2, 26),
                "covers": 5,
                "status": "Cancelled",
            },
            {"covers": 2},
        ],
    )
    daily_waste = daily.aggregate_daily_waste(analysis.parsed_waste, analysis.menu)
    summary_by_date = collect_by_key(
        daily.build_daily_summary(
            analysis.tally("dish_day"), analysis.menu, daily_waste, analysis.bookings
        ),
        "business_date",
    )
    assert len(summary_by_date) == 6
    assert list(summary_by_date[MONDAY].values())[2:] == [1, 30, 18, 2, 16, 0, 0, 25]
    assert list(summary_by_date[date(2024, 2, 26)].values())[2:] == [
        0,
        0,
        0,
        0,
        0,
        0,
        5,
        40,
    ]
    assert [
        list(row.values())
        for row in collect_rows(
            daily.summarize_undated_records(daily_waste, analysis.bookings)
        )
    ] == [[1, 8, 1]]


def test_pairings_require_two_orders_and_ignore_quantities(spark):
    items_by_order = {
        1: "Pie Ale Ale",
        2: "Pie Ale Tart",
        3: "Pie",
        4: "Pie pie",
        5: "Tart",
        6: "Unlisted",
        None: "Pie Tart",
    }
    lines = [
        sale_row(name, 3, order_id=order_id)
        for order_id, names in items_by_order.items()
        for name in names.split()
    ]
    analysis = make_analysis(
        spark,
        menu_rows=[menu_row("Pie"), menu_row("Ale"), menu_row("Tart")],
        order_lines=lines,
    )
    pairs = collect_by_key(
        orders.find_dish_pairings(
            orders.build_baskets(analysis.sales, analysis.menu), analysis.classified
        ),
        "item_name",
    )
    assert {name: list(row.values())[2:9] for name, row in pairs.items()} == {
        "Pie": ["Ale", 2, 4, 2, 5, 0.5, 1.25],
        "Ale": ["Pie", 2, 2, 4, 5, 1.0, 1.25],
    }


def test_price_change_effective_timestamp_is_inclusive(spark):
    lines = [
        sale_row("Pie", 1, f"2024-03-04 {time}")
        for time in ("11:59:59", "12:00:00", "12:00:01")
    ]
    analysis = make_analysis(spark, menu_rows=[menu_row("Pie")], order_lines=lines)
    change_rows = [
        menu_row(
            "Pie", price, change_type="upsert", effective_at=datetime(2024, 3, 4, 12)
        )
        for price in (99, "12.25")
    ]
    changes = menu_history.parse_changes(make_df(spark, "menu_changes", change_rows))
    (monthly_totals,) = collect_rows(
        menu_history.compute_revenue_at_historic_prices(
            analysis.sales, analysis.menu, changes
        )
    )
    assert (monthly_totals["revenue"], monthly_totals["snapshot_revenue"]) == (
        Decimal("34.5"),
        30,
    )


def test_dish_can_trigger_multiple_risks_and_small_category_threshold_is_exclusive(
    spark,
):
    analysis = make_analysis(
        spark,
        menu_rows=[
            menu_row("Pie"),
            menu_row("Tart", category="Desserts"),
            menu_row("Ale", category="Drinks"),
        ],
        order_lines=[sale_row("Pie", 85), sale_row("Tart", 8), sale_row("Ale", 7)],
        waste_log=[waste_row("Ale", 1)],
    )
    assert sorted(
        map(
            tuple,
            analysis.risks.select(
                "ordinal", "rule_name", "subject", "metric"
            ).collect(),
        )
    ) == [
        (1, "overpriced", "Ale", 7),
        (2, "true_dog", "Ale", 38),
        (3, "heavy_waste", "Ale", 4),
        (4, "small_category", "Drinks", 70),
    ]


def test_tied_peers_share_rank_and_venues_without_sales_are_excluded(spark):
    cost_by_site = {1: 4, 2: 4, 3: 6, 4: 9, 5: 1}
    analysis = make_analysis(
        spark,
        menu_rows=[
            menu_row("Pie", 10, cost, site_id=site_id)
            for site_id, cost in cost_by_site.items()
        ],
        order_lines=[sale_row("Pie", site_id=site_id) for site_id in (1, 2, 3, 4)],
    )
    ranking = collect_by_key(
        peers.rank_venues(
            performance.compute_site_totals(analysis.performance), analysis.venues
        ),
        "site_id",
    )
    assert {site_id: row["peer_rank"] for site_id, row in ranking.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }
    assert [ranking[site_id]["shortfall"] for site_id in (1, 2, 3, 4)] == pytest.approx(
        [0, 0, 1, 4]
    )


def test_scorecard_thresholds_are_inclusive(spark):
    analysis = make_analysis(
        spark,
        menu_rows=[menu_row(name, 10, 9 - i) for i, name in enumerate("ABCDE", 1)],
        order_lines=[sale_row(name, i) for i, name in enumerate("ABCDE", 1)],
    )
    labels = [
        {"item_name": name, "expected_quadrant": "Star" if name in "BE" else "Dog"}
        for name in "ABCDE"
    ]
    label_flags = evaluation.build_label_flags(make_df(spark, "item_labels", labels))
    (scorecard,) = collect_rows(
        evaluation.build_validation_scorecard(
            label_flags, classification.classify_by_rank(analysis.performance)
        )
    )
    assert list(scorecard.values()) == [
        1,
        0.5,
        pytest.approx(1 / 3),
        None,
        40,
        0,
        4,
        "working",
    ]
