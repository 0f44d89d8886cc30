"""Parse the menu change log and compute revenue at point-in-time prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import total
from menuledger.functions.sql import first_matching_label
from menuledger.functions.times import month_label, month_start
from menuledger.operators.frames import ITEM_KEY, aggregate, with_columns, union_all
from menuledger.operators.loading import parse_dishes
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store

CHANGE_VALIDATION_RULES = {
    "no_effective_time": "effective_at IS NULL",
    "blank_name": "item_name = ''",
    "unknown_change_type": "change_type IS NULL OR change_type NOT IN ('upsert', 'delete')",
    "unreadable_price": "change_type = 'upsert' AND exact_price IS NULL",
    "unreadable_cost": "change_type = 'upsert' AND exact_cost IS NULL",
}


def parse_changes(menu_changes: DataFrame) -> DataFrame:
    """Parse and validate changes as menu rows. ``raw`` holds the original values; ``fault`` is null for valid rows."""
    parsed = parse_dishes(with_columns(menu_changes, raw="struct(*)"))
    return with_columns(
        parsed,
        gp_per_unit="bround(exact_price - exact_cost, 2)",
        fault=first_matching_label(CHANGE_VALIDATION_RULES),
    )


def _build_price_events(changes: DataFrame) -> DataFrame:
    """Return the latest price and unit profit for each item and effective timestamp. Deletes have a null price."""
    price_fields = ", ".join(
        f"'{name}', IF(change_type = 'upsert', {name}, NULL)"
        for name in ("sell_price", "gp_per_unit")
    )
    valid_changes = with_columns(changes.filter("fault IS NULL"), moment="effective_at")
    return aggregate(
        valid_changes,
        [*ITEM_KEY, "moment"],
        terms=f"max_by(named_struct({price_fields}), change_id)",
    )


def _build_sale_events(sales: DataFrame, price_events: DataFrame) -> DataFrame:
    """Pre-aggregate sales into constant-price intervals, each timestamped with its first sale.

    An interval is a run of days within a month with no change to the item, or one second of a day with a change.
    Each month's change days are encoded as a bitmask, so a sales line joins to at most one row.
    """
    change_bitmasks = aggregate(
        with_columns(price_events, month=month_start("moment")),
        [*ITEM_KEY, "month"],
        edited_days="bit_or(shiftleft(1L, day(moment)))",
    )
    sales_lines = sales.selectExpr(
        *ITEM_KEY, "order_time", "qty", f"{month_start('order_time')} AS month"
    )
    with_intervals = with_columns(
        skew_safe_join(sales_lines, change_bitmasks, [*ITEM_KEY, "month"]),
        earlier_edits="edited_days & (shiftleft(1L, day(order_time)) - 1)",
        second="IF(getbit(edited_days, day(order_time)) = 1, order_time, NULL)",
    )
    group_keys = [*ITEM_KEY, "month", "earlier_edits", "second"]
    interval_totals = aggregate(
        with_intervals,
        group_keys,
        moment="min(order_time)",
        lines="count(1)",
        units="sum(qty)",
    )
    return interval_totals.select(*ITEM_KEY, "moment", "lines", "units")


def compute_revenue_at_historic_prices(
    sales: DataFrame, menu: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute monthly revenue at the prices in effect at the time of sale, and at the menu snapshot's prices.

    The as-of join is sort-based, which avoids pairing every sale with every change. Prices are forward-filled within
    each item and month, which bounds the window partition by the seconds in a month, and then across months.
    """
    price_events = store(_build_price_events(changes), "price-events")
    events = with_columns(
        union_all([price_events, _build_sale_events(sales, price_events)]),
        month=month_start("moment"),
    )
    month_window = "PARTITION BY site_id, item_name, month ORDER BY moment, lines NULLS FIRST ROWS UNBOUNDED PRECEDING"
    monthly_totals = aggregate(
        with_columns(events, in_force=f"last(terms, TRUE) OVER ({month_window})"),
        [*ITEM_KEY, "month"],
        all_lines="sum(lines)",
        all_units="sum(units)",
        opening_lines="sum(IF(in_force IS NULL, lines, 0))",
        opening_units="sum(IF(in_force IS NULL, units, 0))",
        edited_priced_lines="sum(IF(in_force.sell_price IS NULL, 0, coalesce(lines, 0)))",
        edited_revenue=total("units * in_force.sell_price"),
        edited_profit=total("units * in_force.gp_per_unit"),
        closing="max_by(terms, IF(lines IS NULL, moment, NULL))",
    )
    prior_months_window = "PARTITION BY site_id, item_name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_opening_prices = with_columns(
        monthly_totals.join(
            menu.select(*ITEM_KEY, "sell_price", "gp_per_unit"), ITEM_KEY, "left"
        ),
        opening=f"coalesce(last(closing, TRUE) OVER ({prior_months_window}), struct(sell_price, gp_per_unit))",
        year_month=month_label("month"),
    )
    return aggregate(
        with_opening_prices.filter("all_lines > 0"),
        ["site_id", "year_month"],
        line_count="sum(all_lines)",
        unpriced_lines="sum(all_lines - edited_priced_lines - IF(opening.sell_price IS NULL, 0, opening_lines))",
        revenue=f"{total('edited_revenue')} + {total('opening_units * opening.sell_price')}",
        gross_profit=f"{total('edited_profit')} + {total('opening_units * opening.gp_per_unit')}",
        snapshot_revenue=total("all_units * sell_price"),
    )
