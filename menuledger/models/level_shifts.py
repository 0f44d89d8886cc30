"""Detect change points in each venue's sales: closures, feed outages and sustained level shifts.

Daily line counts are modelled as Poisson, with a mean of weekly seasonality times a piecewise-constant level. The
series is segmented by optimal partitioning (Jackson et al., 2005), maximizing log-likelihood with a per-period penalty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from menuledger.functions.sql import literal
from menuledger.functions.times import calendar_date
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.loading import filter_valid_sales
from menuledger.operators.venue_tasks import apply_per_venue

# A sale received later or earlier than this relative to its sale date is assumed to be timestamped by a reset clock.
MAX_DAYS_LATE, MAX_DAYS_EARLY = 365, 1
TIE_TOLERANCE = 1e-6
_PERIOD_SCHEMA = "site_id bigint, start_date date, end_date date, line_count bigint, usual_lines double"


@dataclass(frozen=True)
class ChangePointConfig:
    """Settings for change point detection.

    Each period lasts at least ``min_days`` and costs ``penalty`` times the log of the series length. A period whose
    ratio of observed to expected lines is below ``outage_level`` is flagged as an outage.
    """

    min_days: int = 7
    penalty: float = 4.0
    outage_level: float = 0.1

    def __post_init__(self) -> None:
        if self.min_days < 7:
            raise ValueError("A period must cover every day of the week")


def count_daily_lines(lines: DataFrame) -> DataFrame:
    """Count lines per venue and ``sale_date``, excluding implausible dates. Lines with a null ``received_at`` are kept."""
    sales = with_columns(
        filter_valid_sales(lines), sale_date=calendar_date("order_time")
    )
    days_late_expr = f"coalesce(datediff({calendar_date('received_at')}, sale_date), 0)"
    plausible_sales = sales.filter(
        f"{days_late_expr} BETWEEN -{MAX_DAYS_EARLY} AND {MAX_DAYS_LATE}"
    )
    return aggregate(plausible_sales, ["site_id", "sale_date"], line_count="count(1)")


def find_change_points(
    cum_observed: np.ndarray, cum_expected: np.ndarray, min_days: int, penalty: float
) -> list[int]:
    """Return the optimal period boundaries from cumulative sums starting at 0. On ties, later periods start earliest."""
    n_days = len(cum_observed) - 1
    best_scores = np.full(n_days + 1, -np.inf)
    best_scores[0] = 0

    def score_candidate_starts(end: int) -> np.ndarray:
        starts = slice(max(end - min_days, 0) + 1)
        observed = cum_observed[end] - cum_observed[starts]
        expected = cum_expected[end] - cum_expected[starts]
        return (
            best_scores[starts]
            + observed * np.log(np.maximum(observed, 1) / expected)
            - penalty
        )

    for end in range(min(min_days, n_days), n_days + 1):
        best_scores[end] = score_candidate_starts(end).max()
    boundaries = [n_days]
    remaining_tolerance = TIE_TOLERANCE
    while boundaries[-1]:
        score_gaps = best_scores[boundaries[-1]] - score_candidate_starts(
            boundaries[-1]
        )
        boundaries.append(int(np.argmax(score_gaps <= remaining_tolerance)))
        remaining_tolerance -= score_gaps[boundaries[-1]]
    return boundaries[::-1]


def _segment_venue(days: pa.Table, sensitivity: ChangePointConfig) -> pa.Table:
    dates = days["sale_date"].to_numpy()
    counts = np.bincount(
        (dates - dates.min()).astype(int), days["line_count"].to_numpy()
    )
    weekdays = np.arange(len(counts)) % 7
    expected = (np.bincount(weekdays, counts) / np.bincount(weekdays))[weekdays]
    cum_observed, cum_expected = (
        np.append(0, np.cumsum(series)) for series in (counts, expected)
    )
    penalty = sensitivity.penalty * math.log(len(counts))
    boundaries = np.array(
        find_change_points(cum_observed, cum_expected, sensitivity.min_days, penalty)
    )
    return pa.table(
        {
            "site_id": pa.repeat(days["site_id"][0], len(boundaries) - 1),
            "start_date": dates.min() + boundaries[:-1],
            "end_date": dates.min() + boundaries[1:] - 1,
            "line_count": np.diff(cum_observed[boundaries]).astype(np.int64),
            "usual_lines": np.add.reduceat(expected, boundaries[:-1]),
        }
    )


def detect_trading_periods(
    days: DataFrame, sensitivity: ChangePointConfig = ChangePointConfig()
) -> DataFrame:
    """Segment each venue's :func:`count_daily_lines` output, from first to last date, into constant-level periods.

    Each period spans ``start_date`` to ``end_date`` inclusive. Its ``level`` is ``line_count`` divided by
    ``usual_lines`` (the count expected from the venue's day-of-week means) and determines ``is_outage``.
    """
    periods = apply_per_venue(
        days, partial(_segment_venue, sensitivity=sensitivity), _PERIOD_SCHEMA
    )
    is_outage = f"round(level, 12) < {literal(sensitivity.outage_level)}"
    return with_columns(periods, level="line_count / usual_lines", is_outage=is_outage)
