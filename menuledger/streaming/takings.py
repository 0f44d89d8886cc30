"""Streaming revenue totals per venue, date and daypart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.numbers import MONEY, total
from menuledger.functions.times import calendar_date, daypart, month_label
from menuledger.operators.frames import ITEM_KEY, aggregate, with_columns
from menuledger.operators.loading import parse_lines, filter_valid_sales
from menuledger.operators.skew import skew_safe_join
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.stored_table import Batch, StoredTable, sums
from menuledger.streaming.ingest import ARRIVAL_MONTH, unseen_lines

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
_GROUPING_KEYS = ("site_id", "sale_date", "daypart")


class DaypartRevenue:
    """Maintains ``totals``, counting each line exactly once by event time (order time), however late it arrives."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        menu: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        schema = (
            "site_id bigint, sale_date date, daypart string, line_count bigint, units bigint,"
            f" revenue {MONEY}, gross_profit {MONEY}, late_lines bigint"
        )
        self.folder = folder
        measures = sums("line_count", "units", "revenue", "gross_profit", "late_lines")
        self.totals = StoredTable(
            spark, f"{folder}/totals", schema, month_label("sale_date"), fold=measures
        )
        self.counted = StoredTable(
            spark,
            f"{folder}/counted_lines",
            "line_id bigint, received_at date",
            ARRIVAL_MONTH,
        )
        self._prices = menu.select(*ITEM_KEY, "sell_price", "gp_per_unit")
        self._settings = settings

    def prepare(self, order_lines: DataFrame) -> DataFrame:
        """Parse the order lines and keep only valid sales."""
        sales_df = filter_valid_sales(
            parse_lines(order_lines, self._settings.day_first)
        )
        return sales_df.select("line_id", *ITEM_KEY, "order_time", "qty", "received_at")

    def process(self, lines: DataFrame, batch: Batch) -> None:
        """Add the batch's new sales to the totals.

        Lines are marked as counted last. If the job stops between the two writes, the retry still treats them as new,
        and the totals table skips the batch it has already applied.
        """
        with unseen_lines(lines, self.counted) as new_lines_df:
            revenue_df = self._takings(
                new_lines_df, aggregate(lines, ITEM_KEY, row_count="count(1)")
            )
            self.totals.append(batch, revenue_df)
            self.counted.append(batch, lines)

    def current(self) -> DataFrame:
        """Return the current totals."""
        return self.totals.read()

    def _takings(self, sales_df: DataFrame, line_counts_df: DataFrame) -> DataFrame:
        priced_df = skew_safe_join(
            sales_df, self._prices, ITEM_KEY, row_counts=line_counts_df
        )
        return aggregate(
            with_columns(
                priced_df,
                sale_date=calendar_date("order_time"),
                daypart=daypart("order_time"),
            ),
            _GROUPING_KEYS,
            line_count="count(1)",
            units="sum(qty)",
            revenue=total("qty * sell_price"),
            gross_profit=total("qty * gp_per_unit"),
            late_lines=f"count_if(received_at > order_time + {LATENESS_THRESHOLD})",
        )
