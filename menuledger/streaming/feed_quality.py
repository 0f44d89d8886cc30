"""Monitor each venue's feed for days that exceed the data quality thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.times import calendar_date, month_label
from menuledger.operators.frames import ITEM_KEY, aggregate, with_columns
from menuledger.operators.gates import MAX_BAD_DATE_SHARE, MAX_UNMATCHED_SHARE
from menuledger.operators.loading import IS_SALE, parse_lines
from menuledger.operators.matching import with_menu_flag
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.stored_table import Batch, StoredTable, sums

_GROUPING_KEYS = ("site_id", "arrival_date")
_DAILY_AGGREGATES = {
    **sums("raw_lines", "bad_time_lines", "loaded_lines", "unmatched_lines"),
    "date_alert": f"sum(bad_time_lines) > {MAX_BAD_DATE_SHARE} * sum(raw_lines)",
    "menu_alert": f"sum(unmatched_lines) > {MAX_UNMATCHED_SHARE} * sum(loaded_lines)",
}


class FeedQuality:
    """Maintains ``days``: line counts and alerts per venue and arrival date. Later lines can set or clear an alert."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        menu: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        schema = (
            "site_id bigint, arrival_date date, raw_lines bigint, bad_time_lines bigint, loaded_lines bigint,"
            " unmatched_lines bigint, date_alert boolean, menu_alert boolean"
        )
        self.folder = folder
        self.days = StoredTable(
            spark,
            f"{folder}/days",
            schema,
            month_label("arrival_date"),
            fold=_DAILY_AGGREGATES,
        )
        self._menu = menu
        self._settings = settings

    def prepare(self, order_lines: DataFrame) -> DataFrame:
        """Parse all order lines and add their arrival date."""
        parsed_df = parse_lines(order_lines, self._settings.day_first)
        return parsed_df.selectExpr(
            *ITEM_KEY,
            "order_time",
            "qty",
            f"{calendar_date('received_at')} AS arrival_date",
        )

    def process(self, lines: DataFrame, batch: Batch) -> None:
        """Append the batch's counts. Alerts are recomputed on read from each day's total counts."""
        item_counts_df = aggregate(
            lines,
            [*ITEM_KEY, "arrival_date"],
            raw_lines="count(1)",
            bad_time_lines="count_if(order_time IS NULL)",
            loaded_lines=f"count_if({IS_SALE})",
        )
        flagged_df = with_columns(
            with_menu_flag(item_counts_df, self._menu),
            unmatched_lines="IF(on_menu, 0, loaded_lines)",
        )
        self.days.append(
            batch, aggregate(flagged_df, _GROUPING_KEYS, **_DAILY_AGGREGATES)
        )

    def current(self) -> DataFrame:
        """Return the daily metrics for every venue, including days without an alert."""
        return self.days.read()
