"""Data quality checks that determine whether a venue can be analysed and how reliable the results are."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import total
from menuledger.functions.quantiles import quantile_weight
from menuledger.functions.sql import (
    case_when,
    first_matching_label,
    concat_matching_labels,
)
from menuledger.functions.text import contains_any
from menuledger.functions.times import whole_days_between
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    apply_rules,
    with_columns,
    union_all,
    join_site_metrics,
)
from menuledger.settings import DEFAULTS, Settings

_FINDING_COLUMNS = (
    "site_id",
    "check_name",
    "severity",
    "CAST(measure AS bigint) AS measure",
)


def _check_requiring_sales(
    condition: str, severity: str, measure: str = "0"
) -> dict[str, str]:
    return {
        "when": f"item_count > 0 AND line_count > 0 AND {condition}",
        "severity": severity,
        "measure": measure,
    }


# empty_menu suppresses every other finding, and empty_sales suppresses those listed after it.
INPUT_CHECKS = {
    "empty_menu": {"when": "item_count = 0", "severity": "'error'", "measure": "0"},
    "nonpositive_price": {
        "when": "free_items > 0",
        "severity": "'warning'",
        "measure": "free_items",
    },
    "negative_gp": {
        "when": "loss_items > 0",
        "severity": "'warning'",
        "measure": "loss_items",
    },
    "empty_sales": {
        "when": "item_count > 0 AND line_count = 0",
        "severity": "'error'",
        "measure": "0",
    },
    "few_lines": _check_requiring_sales(
        "line_count < 500", "IF(line_count < 100, 'warning', 'info')", "line_count"
    ),
    "short_span": _check_requiring_sales("span_days < 30", "'warning'", "span_days"),
    "orphan_lines": _check_requiring_sales(
        "orphan_lines > 0", "'warning'", "orphan_lines"
    ),
    "no_waste": _check_requiring_sales("waste_records = 0", "'info'"),
    "no_mains": _check_requiring_sales("mains_items = 0", "'warning'"),
}

PROFILE_COUNTS = (
    "item_count",
    "line_count",
    "waste_count",
    "staff_count",
    "booking_count",
    "missing_price_count",
    "nonpositive_price_count",
    "nonpositive_qty_count",
    "high_price_count",
)
PROFILE_NOTES = {
    "no_sales": "line_count = 0",
    "date_gaps": "has_gaps",
    "missing_price": "missing_price_count > 0",
    "nonpositive_price": "nonpositive_price_count > 0",
    "nonpositive_qty": "nonpositive_qty_count > 0",
    "high_price": "high_price_count > 0",
}
# Prices above this multiple of the 99th percentile are flagged as outliers.
SUSPICIOUS_PRICE_FACTOR = 1.5

# Points deducted from a starting reliability score of 100.
RELIABILITY_PENALTIES = {
    "few_lines": case_when(
        [("line_count < 5000", "20"), ("line_count < 20000", "10")], otherwise="0"
    ),
    "few_days": case_when(
        [("days_covered < 90", "20"), ("days_covered < 180", "10")], otherwise="0"
    ),
    "date_gaps": "IF(has_gaps, 10, 0)",
    "no_menu": "IF(item_count = 0, 5, 0)",
    "no_waste": "IF(waste_count = 0, 5, 0)",
    "no_staff": "IF(staff_count = 0, 5, 0)",
    "no_bookings": "IF(booking_count = 0, 5, 0)",
}


def input_summary(
    sites: DataFrame,
    menu: DataFrame,
    name_agg: DataFrame,
    waste_agg: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise the loaded data for each of ``sites``, with the metrics used in validation and a ``valid`` flag."""
    count_exprs = {
        "item_count": "count(sell_price)",
        "free_items": "count_if(sell_price <= 0)",
        "loss_items": "count_if(cost_per_unit > sell_price AND sell_price > 0)",
        "mains_items": f"count_if({contains_any('category', settings.mains_keywords)})",
        "line_count": "sum(line_count)",
        "orphan_lines": "sum(IF(sell_price IS NULL, line_count, 0))",
        "waste_records": "sum(record_count)",
        "total_waste_cost": total("waste_qty * cost_per_unit"),
    }
    metrics = aggregate(
        menu.join(waste_agg, ITEM_KEY, "left").join(name_agg, ITEM_KEY, "full"),
        SITE_KEY,
        mean_price="avg(sell_price)",
        min_price="min(sell_price)",
        max_price="max(sell_price)",
        span_days=whole_days_between("min(first_time)", "max(last_time)"),
        first_time="min(first_time)",
        last_time="max(last_time)",
        categories="sort_array(collect_set(category))",
        **count_exprs,
    )
    site_metrics = join_site_metrics(
        sites.select(SITE_KEY), metrics, zero=list(count_exprs)
    )
    return with_columns(
        site_metrics,
        categories="coalesce(categories, array())",
        valid="item_count > 0 AND line_count > 0",
    )


def input_findings(summary: DataFrame) -> DataFrame:
    """Return the errors that block a venue's analysis, and the warnings and notes that make it less reliable."""
    return apply_rules(summary, INPUT_CHECKS, "check_name").selectExpr(
        *_FINDING_COLUMNS
    )


def with_file_findings(
    findings: DataFrame,
    sites: DataFrame,
    schema_errors: DataFrame | None,
    oversized_records: DataFrame | None,
) -> DataFrame:
    """Add warnings for rejected oversized records. Missing-column errors replace all other findings for their venue."""

    def build_findings(
        df: DataFrame, name_template: str, severity: str, measure: str
    ) -> DataFrame:
        counts = aggregate(df, ["site_id", "source"], measure=measure).join(
            sites, SITE_KEY, "left_semi"
        )
        labelled = with_columns(
            counts,
            check_name=f"format_string('{name_template}', source)",
            severity=f"'{severity}'",
        )
        return labelled.selectExpr(*_FINDING_COLUMNS)

    if oversized_records is not None:
        findings = union_all(
            [
                findings,
                build_findings(
                    oversized_records, "over_long_%s_records", "warning", "count(1)"
                ),
            ]
        )
    if schema_errors is not None:
        missing_columns = with_columns(
            schema_errors, missing="explode(missing_columns)"
        )
        errors = build_findings(
            missing_columns, "missing_%s_columns", "error", "count(DISTINCT missing)"
        )
        findings = union_all([findings.join(errors, SITE_KEY, "left_anti"), errors])
    return findings


def _profile_menu(menu: DataFrame, waste_agg: DataFrame) -> DataFrame:
    partition_by = "site_id, sell_price > 0"
    items = with_columns(
        menu.join(waste_agg, ITEM_KEY, "left"),
        weight=quantile_weight("sell_price", "0.99", partition_by),
    )
    return aggregate(
        with_columns(
            items,
            top_price=f"sum(sell_price * weight) OVER (PARTITION BY {partition_by})",
        ),
        SITE_KEY,
        item_count="count(1)",
        waste_count="sum(record_count)",
        nonpositive_price_count="count_if(sell_price <= 0)",
        high_price_count=f"count_if(sell_price > 0 AND sell_price > {SUSPICIOUS_PRICE_FACTOR} * top_price)",
    )


def quality_profile(
    sites: DataFrame,
    parsed_menu: DataFrame,
    menu: DataFrame,
    day_agg: DataFrame,
    waste_agg: DataFrame,
    roster: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    """Profile data volume, dropped records and suspicious prices for ``sites`` and any venue with a menu."""
    missing_price_counts = aggregate(
        parsed_menu,
        SITE_KEY,
        missing_price_count="count_if(sell_price IS NULL OR cost_per_unit IS NULL)",
    )
    sales_metrics = aggregate(
        day_agg,
        SITE_KEY,
        nonpositive_qty_count="sum(raw_lines - bad_time_lines - line_count)",
        line_count="sum(line_count)",
        days_covered="count(sale_date)",
        missing_days="datediff(max(sale_date), min(sale_date)) + 1 - count(sale_date)",
    )
    site_metrics = join_site_metrics(
        sites.select(SITE_KEY).join(missing_price_counts, SITE_KEY, "full"),
        _profile_menu(menu, waste_agg),
        sales_metrics,
        aggregate(roster, SITE_KEY, staff_count="count(1)"),
        aggregate(bookings, SITE_KEY, booking_count="count(1)"),
        zero=[*PROFILE_COUNTS, "days_covered", "missing_days"],
    )
    profile = with_columns(
        with_columns(site_metrics, has_gaps="missing_days > 0"),
        notes=concat_matching_labels(PROFILE_NOTES),
    )
    return with_columns(profile, notes="IF(notes = '', 'all_clear', notes)")


def reliability_score(profile: DataFrame) -> DataFrame:
    """Return each profiled venue's reliability score (0 to 100), its level, and the reasons for any penalties."""
    level = first_matching_label(
        {"high": "score >= 80", "medium": "score >= 60"}, otherwise="low"
    )
    reasons = concat_matching_labels(
        {reason: f"{penalty} > 0" for reason, penalty in RELIABILITY_PENALTIES.items()}
    )
    return profile.selectExpr(
        "site_id",
        f"100 - {' - '.join(RELIABILITY_PENALTIES.values())} AS score",
        f"{level} AS reliability_level",
        f"{reasons} AS reasons",
    )


def compare_totals(topline: DataFrame, categories: DataFrame) -> DataFrame:
    """Flag venues whose topline and category totals differ by more than the rounding tolerance."""
    sum_exprs = {
        "category_units": "sum(units_sold)",
        "category_revenue": total("total_revenue"),
    }
    topline_totals = topline.selectExpr(
        "site_id",
        "total_units_sold AS topline_units",
        "total_revenue AS topline_revenue",
    )
    revenue_diff = "abs(topline_revenue - category_revenue)"
    return with_columns(
        join_site_metrics(
            topline_totals,
            aggregate(categories, SITE_KEY, **sum_exprs),
            zero=list(sum_exprs),
        ),
        units_mismatch="abs(topline_units - category_units) > 2 OR (topline_units = 0 AND category_units > 0)",
        revenue_mismatch=(
            f"(topline_revenue > 0 AND {revenue_diff} > greatest(1, 0.001 * topline_revenue))"
            " OR (topline_revenue = 0 AND category_revenue > 0)"
        ),
    )


def line_level_totals(name_agg: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each venue's order line totals, plus the unmatched units and unallocated waste needed for reconciliation."""
    return aggregate(
        name_agg.join(rates, ITEM_KEY, "full"),
        SITE_KEY,
        line_units="coalesce(sum(units_sold), 0)",
        unmatched_units="coalesce(sum(IF(sell_price IS NULL, units_sold, 0)), 0)",
        line_revenue=total("units_sold * sell_price"),
        unallocated_waste=total("IF(units_sold > 0, 0, waste_cost)"),
    )
