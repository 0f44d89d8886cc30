"""SQL expressions for comparing a row with a quantile of its window partition.

Quantile q of n sorted values is the interpolated value at index q * (n - 1). No value lies strictly between the two
interpolation endpoints, so rank alone determines whether a row reaches or exceeds the quantile. Comparing ranks is
exact, whereas comparing with the interpolated double is subject to floating-point error at ties.
"""

from __future__ import annotations


def rank_counts(measure: str, partition_by: str = "site_id") -> dict[str, str]:
    """Build window columns counting the partition's rows whose measure is below, and at most, the current row's."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {measure})"
    return {
        f"below_in_{measure}": f"rank() {window} - 1",
        f"not_above_in_{measure}": f"count(1) {window}",
    }


def reaches_quantile(measure: str, quantile: str, group_size: str = "menu_size") -> str:
    """Check whether the measure is at least the quantile. Requires the :func:`rank_counts` columns."""
    return f"(not_above_in_{measure} - 1 >= {quantile} * ({group_size} - 1))"


def exceeds_quantile(measure: str, quantile: str, group_size: str = "menu_size") -> str:
    """Check whether the measure is strictly above the quantile. Requires the :func:`rank_counts` columns."""
    return f"(below_in_{measure} > {quantile} * ({group_size} - 1))"


def quantile_weight(measure: str, quantile: str, partition_by: str = "site_id") -> str:
    """Build a window expression for the row's interpolation weight.

    Summing measure * weight over the partition gives the quantile in decimal arithmetic.
    """
    row_index = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {measure}) - 1"
    )
    quantile_index = f"{quantile} * (count(1) OVER (PARTITION BY {partition_by}) - 1)"
    return f"CAST(greatest(1 - abs({row_index} - {quantile_index}), 0) AS decimal(5,4))"


def percentile_rank(measure: str, partition_by: str = "site_id") -> str:
    """Build a window expression for the ascending rank divided by the partition size, averaging tied ranks."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {measure})"
    return f"(rank() {window} + count(1) {window}) / (2 * count(1) OVER (PARTITION BY {partition_by}))"
