"""Stored tables that are updated incrementally, one batch at a time, instead of being recomputed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.numbers import AMOUNT, MONEY, cast_money
from menuledger.functions.times import month_label
from menuledger.operators import loading, tallies
from menuledger.operators.frames import ITEM_KEY, with_columns
from menuledger.operators.menu_history import parse_changes
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.stored_table import Batch, StoredTable, sums, venue_buckets
from menuledger.sources.schemas import SCHEMAS
from menuledger.workspace import run_concurrently


def split_by_arrival(
    df: DataFrame, num_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a table into ``num_batches`` named backfill batches covering equal ``received_at`` intervals.

    The split is deterministic, so an interrupted backfill can be rerun safely.
    """
    min_ts, max_ts = df.selectExpr("min(received_at)", "max(received_at)").first()
    if min_ts is None:
        return
    boundaries = [
        min_ts + (max_ts - min_ts) * i / num_batches for i in range(num_batches)
    ]
    for batch_number, (start, end) in enumerate(
        zip(boundaries, [*boundaries[1:], max_ts]), 1
    ):
        end_operator = "<=" if batch_number == num_batches else "<"
        batch_df = df.filter(
            f"received_at >= TIMESTAMP_NTZ '{start}' AND received_at {end_operator} TIMESTAMP_NTZ '{end}'"
        )
        yield f"backfill {batch_number} of {num_batches}, {start} to {end}", batch_df


class MenuStore:
    """Maintain each venue's current menu under ``folder``, handling late, out-of-order and duplicate changes.

    Each row tracks its latest change, and a deleted item is kept as a tombstone with a null price. An older change
    therefore never overwrites a newer one, regardless of arrival order.
    """

    delivered = "menu_changes"
    _VALUES = (
        "category",
        "sell_price",
        "cost_per_unit",
        "gp_per_unit",
        "last_change_id",
        "effective_at",
    )

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark = spark
        schema = (
            f"site_id bigint, item_name string, category string, sell_price {AMOUNT}, cost_per_unit {AMOUNT},"
            " gp_per_unit decimal(12,2), last_change_id bigint, effective_at timestamp_ntz"
        )
        latest_value_exprs = {
            name: f"max_by({name}, struct(effective_at, last_change_id))"
            for name in self._VALUES
        }
        self.table = StoredTable(
            spark,
            f"{folder}/menu",
            schema,
            venue_buckets(settings),
            fold=latest_value_exprs,
        )
        self.invalid_changes = StoredTable(
            spark,
            f"{folder}/invalid_changes",
            f"{SCHEMAS['menu_changes']}, reason string",
            "year(received_at)",
        )

    def start_from(self, menu: DataFrame) -> None:
        """Store the initial menu snapshot that changes are applied to. Subsequent calls are no-ops."""
        self.table.append(
            Batch("starting menu"),
            with_columns(menu, last_change_id="NULL", effective_at="NULL"),
        )

    def apply(self, batch_name: str, menu_changes: DataFrame) -> None:
        """Merge a batch of raw changes and quarantine the invalid ones. Idempotent per ``batch_name``."""
        parsed = parse_changes(menu_changes)
        valid = with_columns(
            parsed.filter("fault IS NULL"),
            sell_price="IF(change_type = 'upsert', sell_price, NULL)",
            last_change_id="change_id",
        )
        invalid = (
            parsed.filter("fault IS NOT NULL")
            .selectExpr("raw.*", "fault AS reason")
            .distinct()
        )
        writes = [
            partial(self.table.append, Batch(batch_name), valid),
            partial(self.invalid_changes.append, Batch(batch_name), invalid),
        ]
        run_concurrently(self._spark, writes)

    def current(self) -> DataFrame:
        """Return the current menu items, each with the ID of its latest change, if any."""
        return self.table.read().filter("sell_price IS NOT NULL").drop("effective_at")


class MonthlyItemTotals:
    """Maintain line count, units, revenue and profit per venue, month and item at ``location``.

    Each batch adds its own aggregates, priced from the menu supplied at the time. Earlier batches are never reprocessed.
    """

    delivered = "order_lines"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        menu: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        schema = (
            "site_id bigint, year_month string, item_name string, line_count bigint, units_sold bigint,"
            f" revenue {MONEY}, gross_profit {MONEY}"
        )
        measures = sums("line_count", "units_sold", "revenue", "gross_profit")
        self.table = StoredTable(spark, location, schema, "year_month", fold=measures)
        self._prices = menu.select(*ITEM_KEY, "sell_price", "gp_per_unit")
        self._settings = settings

    def apply(self, batch_name: str, order_lines: DataFrame) -> None:
        """Add a batch of raw order lines to the totals. Idempotent per ``batch_name``."""
        lines = loading.parse_lines(order_lines, self._settings.day_first)
        monthly_sales = tallies.tally(lines, "month").filter("line_count > 0")
        batch_totals = with_columns(
            monthly_sales.join(self._prices, ITEM_KEY, "left"),
            year_month=month_label("month"),
            revenue=cast_money("coalesce(units_sold * sell_price, 0)"),
            gross_profit=cast_money("coalesce(units_sold * gp_per_unit, 0)"),
        )
        self.table.append(Batch(batch_name), batch_totals)

    def current(self) -> DataFrame:
        """Return the totals across all batches applied so far."""
        return self.table.read()
