"""Booking volume, no-show and cancellation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.times import day_name, day_number
from menuledger.operators.frames import aggregate, with_columns

# Booking systems write 'No-show', 'no_show' or 'No Show', so normalize the status to lowercase letters.
IS_LOST = "coalesce(regexp_replace(lower(status), '[^a-z]', '') IN ('noshow', 'cancelled'), FALSE)"


def aggregate_bookings_by_weekday(bookings: DataFrame) -> DataFrame:
    """Count bookings, covers and lost bookings (no-shows and cancellations) per venue and day of the week."""
    dated_df = with_columns(
        bookings.filter("booking_datetime IS NOT NULL"),
        day_no=day_number("booking_datetime"),
    )
    weekday_totals_df = aggregate(
        dated_df,
        ["site_id", "day_no"],
        booking_count="count(1)",
        total_covers="sum(coalesce(covers, 0))",
        no_show_count=f"count_if({IS_LOST})",
    )
    return weekday_totals_df.selectExpr(
        "site_id",
        f"{day_name('day_no')} AS day_of_week",
        "day_no",
        "booking_count",
        "total_covers",
        "no_show_count",
        "total_covers / booking_count AS avg_covers_per_booking",
        "100 * no_show_count / booking_count AS no_show_rate_pct",
    )
