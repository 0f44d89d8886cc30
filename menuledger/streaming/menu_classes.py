"""Incrementally update each menu item's menu-engineering class as sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.numbers import AMOUNT, cast_money
from menuledger.operators.classification import classify
from menuledger.operators.frames import ITEM_KEY, SITE_KEY, aggregate, with_columns
from menuledger.operators.loading import parse_lines, filter_valid_sales
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.stored_table import Batch, StoredTable, venue_buckets
from menuledger.workspace import stored


class MenuClasses:
    """Maintains ``classes``: the menu as of the first run, with cumulative units sold and the resulting class."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        menu: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        schema = (
            f"site_id bigint, item_name string, sell_price {AMOUNT}, gp_per_unit decimal(12,2), gp_pct double,"
            " units_sold bigint, volume_cutoff double, menu_class string"
        )
        self.folder = folder
        self.classes = StoredTable(
            spark, f"{folder}/classes", schema, venue_buckets(settings)
        )
        self._settings = settings
        self.classes.replace_venues(
            menu,
            classify(with_columns(menu, units_sold="0L"), settings),
            Batch("starting menu"),
        )

    def prepare(self, order_lines: DataFrame) -> DataFrame:
        """Return the item key and quantity of each valid sale."""
        return filter_valid_sales(
            parse_lines(order_lines, self._settings.day_first)
        ).select(*ITEM_KEY, "qty")

    def process(self, lines: DataFrame, batch: Batch) -> None:
        """Add the batch's units and reclassify affected venues, since any item's sales shift its venue's cutoff."""
        if self.classes.has_applied(batch):
            return
        with stored(
            aggregate(lines, ITEM_KEY, new_units="sum(qty)"), "new-units"
        ) as new_units_df:
            affected_sites_df = new_units_df.select(SITE_KEY).distinct()
            existing_df = self.classes.read_venues(affected_sites_df).drop(
                "volume_cutoff", "menu_class"
            )
            updated_df = with_columns(
                existing_df.join(new_units_df, ITEM_KEY, "left"),
                units_sold="units_sold + coalesce(new_units, 0)",
            )
            self.classes.replace_venues(
                affected_sites_df, classify(updated_df, self._settings), batch
            )

    def current(self) -> DataFrame:
        """Return every menu item with its cumulative sales and current class."""
        return self.classes.read().selectExpr(
            *ITEM_KEY,
            "units_sold",
            f"{cast_money('units_sold * sell_price')} AS revenue",
            f"{cast_money('units_sold * gp_per_unit')} AS gross_profit",
            "volume_cutoff",
            "menu_class",
        )
