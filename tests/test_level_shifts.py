"""Test change point detection (optimal partitioning) against exhaustive search and on injected outages and shifts."""

import math
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from menuledger.models.level_shifts import (
    find_change_points,
    count_daily_lines,
    detect_trading_periods,
)
from tests.support import make_analysis, collect_by_key, collect_rows, sale_row


def enumerate_segmentations(n_days, min_days):
    yield [0, n_days]
    for last_boundary in range(min_days, n_days - min_days + 1):
        yield from (
            [*boundaries, n_days]
            for boundaries in enumerate_segmentations(last_boundary, min_days)
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 5, 20]), min_size=1, max_size=15),
    st.integers(2, 4),
    st.sampled_from([0, 3]),
)
def test_change_points_match_exhaustive_search(counts, min_days, penalty):
    def score(boundaries):
        segment_totals = [
            (sum(counts[start:end]), 4 * (end - start))
            for start, end in pairwise(boundaries)
        ]
        return sum(
            (observed and observed * math.log(observed / baseline)) - penalty
            for observed, baseline in segment_totals
        )

    best_score = max(map(score, enumerate_segmentations(len(counts), min_days)))
    expected = min(
        boundaries[::-1]
        for boundaries in enumerate_segmentations(len(counts), min_days)
        if score(boundaries) >= best_score - 1e-6
    )[::-1]
    assert (
        find_change_points(
            np.cumsum([0, *counts]), 4.0 * np.arange(len(counts) + 1), min_days, penalty
        )
        == expected
    )


def test_detects_injected_outage_and_level_shift_but_ignores_weekly_seasonality(
    cluster,
):
    rng = np.random.default_rng(4)
    monday = date(2024, 1, 1)
    weekday_rates = [0, 40, 40, 60, 150, 200, 90]
    levels = {
        1: [1] * 58 + [0] * 16 + [1] * 70 + [1.6] * 66,
        2: [1] * 210,
        3: [0, 1, 1],
    }
    rows = [
        (
            site,
            monday + timedelta(day),
            int(rng.poisson(level * weekday_rates[day % 7])),
        )
        for site, daily_levels in levels.items()
        for day, level in enumerate(daily_levels)
    ]
    daily_counts_df = cluster.createDataFrame(
        rows, "site_id long, sale_date date, line_count long"
    ).filter("line_count > 0")
    periods = [
        (
            row["site_id"],
            (row["start_date"] - monday).days,
            (row["end_date"] - monday).days,
            row["is_outage"],
        )
        for row in collect_rows(detect_trading_periods(daily_counts_df))
    ]
    assert sorted(periods) == [
        (1, 1, 57, False),
        (1, 58, 73, True),
        (1, 74, 143, False),
        (1, 144, 209, False),
        (2, 1, 209, False),
        (3, 1, 2, False),
    ]


def test_daily_counts_exclude_dates_from_clock_resets(spark):
    dates = ["2023-03-01", "2023-03-02", "2024-03-02 23:59", "2024-03-03", "2042-01-01"]
    lines = [
        sale_row("Pie", 1, order_time, received_at=datetime(2024, 3, 1))
        for order_time in dates
    ]
    lines.append(sale_row("Pie", 1, "2020-01-01", received_at=None))
    daily_counts_df = count_daily_lines(make_analysis(spark, order_lines=lines).lines)
    assert sorted(collect_by_key(daily_counts_df, "sale_date")) == [
        date(2020, 1, 1),
        date(2023, 3, 2),
        date(2024, 3, 2),
    ]
