"""Data quality checks that run on the raw exports before cleaning and assign a penalty to each finding.

Item names are compared without normalization, so that findings reflect the venue's original files.
Each source is aggregated to one row of counters per venue, and all its checks are evaluated against that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import parse_count, parse_exact
from menuledger.functions.sql import first_matching_label, literal
from menuledger.functions.text import is_blank
from menuledger.functions.times import parse_time, whole_days_between
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    Rules,
    aggregate,
    apply_rules,
    with_columns,
    with_columns_no_pushdown,
    union_all,
    join_site_metrics,
)
from menuledger.operators.skew import skew_safe_join, with_row_number
from menuledger.workspace import store

MISSING_COLUMNS_PENALTY = 50
# The only finding that is fixed automatically during loading.
IS_AUTO_FIXABLE = "check_name = 'zero_qty'"
_RAW_NAME = "coalesce(item_name, '')"
_IS_LOSS_MAKING = "cost > price AND price > 0"
_SOURCE_KEY = ["site_id", "source"]
_FINDING_KEY = [*_SOURCE_KEY, "check_name"]
# Aggregates per raw item name. Requires the output of :func:`with_raw_name_and_qty` plus an ``order_time`` column.
RAW_LINE_MEASURES = {
    "raw_lines": "count(1)",
    "bad_time_lines": "count_if(order_time IS NULL)",
    "negative": "count_if(written_qty < 0)",
    "zero": "count_if(written_qty = 0)",
    "earliest": "min(order_time)",
    "latest": "max(order_time)",
}


def _define_check(
    measure: str,
    severity: str,
    penalty: str,
    recommendation: str,
    when: str | None = None,
) -> dict[str, str]:
    return {
        "when": when or f"{measure} > 0",
        "severity": severity,
        "penalty": f"CAST({penalty} AS double)",
        "measure": f"CAST({measure} AS bigint)",
        "recommendation": literal(recommendation),
    }


MENU_CHECKS = {
    "duplicate_names": _define_check(
        "repeated_rows",
        "'critical'",
        "30",
        "List each dish once, or name its sizes apart.",
    ),
    "blank_category": _define_check(
        "blank_categories", "'error'", "20", "Put every dish in a section of the menu."
    ),
    "negative_gp": _define_check(
        "loss_rows",
        "'warning'",
        "10",
        "Check dishes that cost more to make than they sell for.",
    ),
    "nonpositive_price": _define_check(
        "free_rows", "'warning'", "5", "Price or remove dishes listed at zero or less."
    ),
    "extreme_prices": _define_check(
        "extreme_rows",
        "'info'",
        "0",
        "Check very high and very low prices for a slipped point.",
    ),
    "few_prices": _define_check(
        "distinct_prices",
        "'info'",
        "5",
        "Many dishes share a price; make sure these are not placeholders.",
        when="menu_rows > 10 AND distinct_prices < 0.3 * menu_rows",
    ),
    "few_categories": _define_check(
        "distinct_categories",
        "'info'",
        "0",
        "Split the menu into more sections so that like is compared with like.",
        when="menu_rows > 20 AND distinct_categories < 3",
    ),
}

SALES_CHECKS = {
    "bad_dates": _define_check(
        "bad_dates",
        "IF(bad_dates > 0.05 * sales_rows, 'critical', 'warning')",
        "least(30, 200 * bad_dates / sales_rows)",
        "Export order times as yyyy-MM-dd HH:mm:ss.",
    ),
    "unmatched_items": _define_check(
        "unmatched_lines",
        first_matching_label(
            {
                "error": "unmatched_lines > 0.2 * sales_rows",
                "warning": "unmatched_lines > 0.05 * sales_rows",
            },
            "info",
        ),
        "least(25, 100 * unmatched_lines / sales_rows)",
        "Spell dishes on the till as on the menu, and add any that the menu lacks.",
    ),
    "negative_qty": _define_check(
        "negative_lines", "'error'", "15", "Export refunds and voids apart from sales."
    ),
    "zero_qty": _define_check(
        "zero_lines",
        "'warning'",
        "5",
        "Lines without units are dropped on loading; no action is needed.",
    ),
    "low_volume": _define_check(
        "sales_rows",
        "'warning'",
        "10",
        "Export at least a month of sales.",
        when="sales_rows < 100",
    ),
    "short_span": _define_check(
        "span_days",
        "'info'",
        "5",
        "Export at least one full week.",
        when="span_days < 7",
    ),
    "dominant_item": _define_check(
        "commonest_name_lines",
        "'info'",
        "0",
        "One name holds most lines; check that the till has no catch-all button.",
        when="commonest_name_lines > 0.5 * sales_rows",
    ),
    "unsold_items": _define_check(
        "unsold_names",
        "'info'",
        "0",
        "Much of the menu never sold; check that menu and sales cover the same period.",
        when="unsold_names > 0.3 * listed_rows",
    ),
}

WASTE_CHECKS = {
    "unmatched_items": _define_check(
        "unknown_waste_names",
        "IF(unknown_waste_names > 0.1 * waste_rows, 'warning', 'info')",
        "least(20, 100 * unknown_waste_names / waste_rows)",
        "Record waste under the menu's names so that it can be costed.",
    ),
    "negative_qty": _define_check(
        "negative_waste_rows",
        "'warning'",
        "15",
        "Correct waste records with a negative quantity.",
    ),
    "high_qty": _define_check(
        "high_waste_rows",
        "'info'",
        "0",
        "Check that waste is recorded in portions, not grams.",
    ),
}
SOURCE_CHECKS = {"menu": MENU_CHECKS, "sales": SALES_CHECKS, "waste": WASTE_CHECKS}

# Checks for unusable input files. A file-level finding replaces all other findings for that source.
FILE_CHECKS = {
    "unreadable_input": {
        **_define_check("1", "'critical'", "100", "", when="unreadable"),
        "recommendation": "concat('Supply a readable export in the place of ', file, '.')",
    },
    "missing_columns": {
        **_define_check(
            "size(missing)",
            "'critical'",
            str(MISSING_COLUMNS_PENALTY),
            "",
            when="NOT unreadable",
        ),
        "recommendation": "concat('Add or rename these columns in ', file, ': ', array_join(missing, ', '), '.')",
    },
}
# Checks for malformed CSV records. The penalty matches that for unparseable timestamps, as both lose the whole row.
RECORD_CHECKS = {
    "over_long_records": {
        **_define_check(
            "lost",
            "IF(lost > 0.05 * records, 'critical', 'warning')",
            "least(30, 200 * lost / records)",
            "",
        ),
        "recommendation": "concat('Put quotes around values that hold commas, as in ', file, '.')",
    },
}


def findings(counters_df: DataFrame, checks: Rules, *extra_cols: str) -> DataFrame:
    """Return one row per venue and triggered check, including any ``extra_cols``."""
    triggered_df = apply_rules(counters_df, checks, "check_name")
    return triggered_df.selectExpr(
        "site_id",
        "check_name",
        "severity",
        "penalty",
        "measure",
        "recommendation",
        *extra_cols,
    )


def run_source_checks(counters_df: DataFrame) -> DataFrame:
    """Run the menu, sales and waste checks on the combined counters and tag each finding with its ``source``."""
    # Check names are not unique across sources, so prefix them with the source to apply all checks in one pass.
    checks = {
        f"{source}.{name}": {**check, "source": literal(source)}
        for source, source_checks in SOURCE_CHECKS.items()
        for name, check in source_checks.items()
    }
    return with_columns(
        findings(counters_df, checks, "source"),
        check_name="substring_index(check_name, '.', -1)",
    )


def _unpivot_row_counts(counters_df: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{source}', {source}_rows" for source in SOURCE_CHECKS)
    return counters_df.selectExpr(
        "site_id", f"stack({len(SOURCE_CHECKS)}, {stack_args}) AS (source, source_rows)"
    )


def add_dropped_record_findings(
    findings_df: DataFrame, counters_df: DataFrame, malformed_df: DataFrame
) -> DataFrame:
    """Append a finding for each venue and source that has dropped records in ``malformed_df``."""
    dropped_counts_df = aggregate(
        malformed_df, _SOURCE_KEY, lost="count(1)", file="min(file)"
    ).join(_unpivot_row_counts(counters_df), _SOURCE_KEY)
    return union_all(
        [
            findings_df,
            findings(
                with_columns(dropped_counts_df, records="lost + source_rows"),
                RECORD_CHECKS,
                "source",
            ),
        ]
    )


def apply_file_error_findings(
    findings_df: DataFrame, file_errors_df: DataFrame
) -> DataFrame:
    """Replace a venue's findings for a source with a file-level finding if that source has an unusable file.

    If the menu has no ``item_name`` column, names cannot be matched, so the name-matching findings are dropped too.
    """
    rejected_sources_df = aggregate(
        file_errors_df,
        _SOURCE_KEY,
        unreadable="bool_or(unreadable)",
        file="min_by(file, struct(NOT unreadable, file))",
        missing="sort_array(array_distinct(flatten(collect_set(missing_columns))))",
    )
    missing_name_col_df = rejected_sources_df.filter(
        "source = 'menu' AND array_contains(missing, 'item_name')"
    )
    is_name_check = "check_name IN ('unmatched_items', 'unsold_items')"
    applicable_df = union_all(
        [
            findings_df.filter(f"NOT {is_name_check}"),
            findings_df.filter(is_name_check).join(
                missing_name_col_df, SITE_KEY, "left_anti"
            ),
        ]
    )
    return union_all(
        [
            applicable_df.join(rejected_sources_df, _SOURCE_KEY, "left_anti"),
            findings(rejected_sources_df, FILE_CHECKS, "source"),
        ]
    )


def _aggregate_site_counters(
    sites_df: DataFrame, df: DataFrame, **counter_exprs: str
) -> DataFrame:
    return join_site_metrics(
        sites_df.select(SITE_KEY),
        aggregate(df, SITE_KEY, **counter_exprs),
        zero=list(counter_exprs),
    )


def _count_menu_listings(raw_menu_df: DataFrame) -> DataFrame:
    return aggregate(
        with_columns(raw_menu_df, item_name=_RAW_NAME), ITEM_KEY, listings="count(1)"
    )


def _parse_price_and_cost(raw_menu_df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        raw_menu_df, price=parse_exact("sell_price"), cost=parse_exact("cost_per_unit")
    )


def compute_menu_counters(sites_df: DataFrame, raw_menu_df: DataFrame) -> DataFrame:
    """Compute the counters used by :data:`MENU_CHECKS` for each venue in ``sites_df``."""
    return _aggregate_site_counters(
        sites_df,
        _parse_price_and_cost(raw_menu_df),
        menu_rows="count(1)",
        repeated_rows=f"count(1) - count(DISTINCT {_RAW_NAME})",
        blank_categories=f"count_if({is_blank('category')})",
        loss_rows=f"count_if({_IS_LOSS_MAKING})",
        free_rows="count_if(price <= 0)",
        extreme_rows="count_if(price > 100 OR (price > 0 AND price < 1))",
        distinct_prices="count(DISTINCT nullif(sell_price, ''))",
        distinct_categories="count(DISTINCT nullif(category, ''))",
    )


def with_raw_name_and_qty(order_lines: DataFrame) -> DataFrame:
    """Add ``written_name`` (not cleaned) and ``written_qty`` (not truncated to whole units) to each order line."""
    return with_columns(
        order_lines, written_name=_RAW_NAME, written_qty=parse_count("qty")
    )


def profile_sales_names(
    raw_menu_df: DataFrame,
    order_lines: DataFrame,
    day_first: bool = False,
    written: DataFrame | None = None,
) -> DataFrame:
    """Count raw order ``lines`` and menu ``listings`` per venue and name. A count is null if that source lacks the name.

    Pass ``written`` (precomputed :data:`RAW_LINE_MEASURES` per venue and ``written_name``) to avoid another scan of
    the order lines.
    """
    if written is None:
        lines_df = with_columns_no_pushdown(
            with_raw_name_and_qty(order_lines),
            order_time=parse_time("order_datetime", day_first),
        )
        written = aggregate(lines_df, ["site_id", "written_name"], **RAW_LINE_MEASURES)
    sales_names_df = written.selectExpr(
        "site_id",
        "written_name AS item_name",
        "raw_lines AS lines",
        "bad_time_lines AS untimed",
        "negative",
        "zero",
        "earliest",
        "latest",
    )
    return sales_names_df.join(_count_menu_listings(raw_menu_df), ITEM_KEY, "full")


def compute_sales_counters(
    sites_df: DataFrame, sales_profile_df: DataFrame
) -> DataFrame:
    """Compute the counters used by :data:`SALES_CHECKS` from the output of :func:`profile_sales_names`.

    ``span_days`` is null if the venue has no valid timestamps.
    """
    counter_exprs = {
        "sales_rows": "sum(lines)",
        "bad_dates": "sum(untimed)",
        "unmatched_lines": "sum(IF(listings IS NULL, lines, 0))",
        "negative_lines": "sum(negative)",
        "zero_lines": "sum(zero)",
        "commonest_name_lines": "max(IF(item_name <> '', lines, 0))",
        "unsold_names": "count_if(lines IS NULL)",
        "listed_rows": "sum(listings)",
    }
    metrics_df = aggregate(
        sales_profile_df,
        SITE_KEY,
        span_days=whole_days_between("min(earliest)", "max(latest)"),
        **counter_exprs,
    )
    return join_site_metrics(
        sites_df.select(SITE_KEY), metrics_df, zero=list(counter_exprs)
    )


def profile_waste_names(raw_menu_df: DataFrame, raw_waste_df: DataFrame) -> DataFrame:
    """Count raw waste ``records`` per venue and name, along with menu ``listings`` (null if not on the menu)."""
    waste_names_df = aggregate(
        with_columns(
            raw_waste_df, item_name=_RAW_NAME, portions=parse_count("waste_qty")
        ),
        ITEM_KEY,
        records="count(1)",
        negative="count_if(portions < 0)",
        high="count_if(portions > 100)",
    )
    return waste_names_df.join(_count_menu_listings(raw_menu_df), ITEM_KEY, "left")


def compute_waste_counters(
    sites_df: DataFrame, waste_profile_df: DataFrame
) -> DataFrame:
    """Compute the counters used by :data:`WASTE_CHECKS` from the output of :func:`profile_waste_names`."""
    return _aggregate_site_counters(
        sites_df,
        waste_profile_df,
        waste_rows="sum(records)",
        unknown_waste_names="count_if(listings IS NULL)",
        negative_waste_rows="sum(negative)",
        high_waste_rows="sum(high)",
    )


def finding_items(
    findings_df: DataFrame,
    counters_df: DataFrame,
    raw_menu_df: DataFrame,
    sales_profile_df: DataFrame,
    waste_profile_df: DataFrame,
) -> DataFrame:
    """Return the item names that caused duplicate, loss-making, unmatched and dominant item findings.

    ``findings_df``, ``sales_profile_df`` and ``waste_profile_df`` come from :func:`run_source_checks`,
    :func:`profile_sales_names` and :func:`profile_waste_names` respectively.
    """

    def select_candidates(
        profile_df: DataFrame, source: str, row_count_expr: str, **conditions: str
    ) -> DataFrame:
        rules = {check: {"when": condition} for check, condition in conditions.items()}
        matched_df = apply_rules(profile_df, rules, "check_name")
        return matched_df.selectExpr(
            *ITEM_KEY,
            f"'{source}' AS source",
            "check_name",
            f"{row_count_expr} AS name_rows",
        )

    menu_profile_df = aggregate(
        with_columns(_parse_price_and_cost(raw_menu_df), item_name=_RAW_NAME),
        ITEM_KEY,
        listings="count(1)",
        losses=f"count_if({_IS_LOSS_MAKING})",
    )
    menu_count_expr = "IF(check_name = 'negative_gp', losses, listings)"
    candidate_dfs = [
        select_candidates(
            menu_profile_df,
            "menu",
            menu_count_expr,
            duplicate_names="listings > 1",
            negative_gp="losses > 0",
        ),
        select_candidates(
            sales_profile_df,
            "sales",
            "lines",
            unmatched_items="listings IS NULL",
            dominant_item="item_name <> ''",
        ),
        select_candidates(
            waste_profile_df, "waste", "records", unmatched_items="listings IS NULL"
        ),
    ]
    reported_df = store(
        findings_df.select(*_FINDING_KEY, "severity").join(
            _unpivot_row_counts(counters_df), _SOURCE_KEY
        ),
        "findings",
    )
    joined_df = skew_safe_join(
        union_all(candidate_dfs), reported_df, _FINDING_KEY, "inner"
    )
    return joined_df.filter(
        "check_name <> 'dominant_item' OR 2 * name_rows > source_rows"
    ).selectExpr(
        *_FINDING_KEY,
        "item_name",
        "severity",
        "name_rows AS row_count",
        "name_rows / source_rows AS row_share",
    )


def rank_finding_items(items_df: DataFrame) -> DataFrame:
    """Rank :func:`finding_items` within each finding by descending row count, without shuffling them to a single task."""
    return with_row_number(
        store(items_df, "finding-items"),
        _FINDING_KEY,
        ["-row_count", "item_name"],
        "ordinal",
    )
