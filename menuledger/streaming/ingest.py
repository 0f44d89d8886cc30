"""Ingest the POS feed into a cleaned, deduplicated sales table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.sql import first_matching_label
from menuledger.functions.times import calendar_date, month_label
from menuledger.operators import bloom
from menuledger.operators.frames import ITEM_KEY, aggregate, with_columns, union_all
from menuledger.operators.loading import IS_SALE, SALES_DROP_REASONS, parse_lines
from menuledger.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    is_broadcastable,
    skew_safe_join,
)
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.stored_table import Batch, StoredTable
from menuledger.sources.schemas import SCHEMAS
from menuledger.workspace import cached, run_concurrently

ARRIVAL_MONTH = month_label(calendar_date("received_at"))
_RAW_TEXT_COLUMNS = ("order_datetime", "item_name", "qty")


@contextmanager
def unseen_lines(lines: DataFrame, *tables: StoredTable) -> Iterator[DataFrame]:
    """Yield the deduplicated lines not already in ``tables``, which must be partitioned by :data:`ARRIVAL_MONTH`.

    A duplicate matches its original in every column, however late it is delivered. Only the batch's arrival-month
    partitions and ID range therefore need to be scanned, so the cost does not grow with history.
    Duplicates are detected from IDs alone, so full rows are shuffled only for the few IDs that have duplicates.
    """
    with cached(lines):
        bounds_df = lines.selectExpr(
            f"collect_set({ARRIVAL_MONTH})", "min(line_id)", "max(line_id)"
        )
        months, min_id, max_id = bounds_df.first()
        existing_df = union_all(
            table.read(months).selectExpr("line_id", "TRUE AS seen") for table in tables
        )
        ids_df = union_all(
            [
                lines.select("line_id"),
                existing_df.filter(existing_df["line_id"].between(min_id, max_id)),
            ]
        )
        id_counts_df = aggregate(
            ids_df,
            ["line_id"],
            row_count="count_if(seen IS NULL)",
            seen="count(seen) > 0",
        )
        with cached(
            id_counts_df.filter("row_count > 1 OR (row_count = 1 AND seen)")
        ) as duplicate_counts_df:
            # Materialize the cache now so the planner has accurate size statistics for the duplicates.
            if duplicate_counts_df.count() == 0:
                yield lines
                return
            duplicate_ids_df = duplicate_counts_df.drop("row_count")
            # If the duplicate IDs are too large to broadcast, join only the lines that pass a Bloom filter on them.
            *unique_dfs, candidates_df = (
                [lines]
                if is_broadcastable(duplicate_ids_df)
                else bloom.split_by_possible_match(lines, duplicate_ids_df, "line_id")
            )
            flagged_df = skew_safe_join(
                candidates_df,
                duplicate_ids_df,
                ["line_id"],
                row_counts=duplicate_counts_df,
            )
            yield union_all(
                [
                    *unique_dfs,
                    flagged_df.filter("seen IS NULL"),
                    flagged_df.filter("NOT seen").distinct(),
                ]
            ).drop("seen")


class SalesIngest:
    """Maintains typed ``sales`` and a ``quarantine`` of invalid lines with their raw values and rejection reason."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        menu: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        schema = (
            "line_id bigint, site_id bigint, order_id bigint, order_time timestamp_ntz, item_name string, qty bigint,"
            " staff_id bigint, received_at timestamp_ntz, outcome string"
        )
        self.folder = folder
        self.sales = StoredTable(spark, f"{folder}/sales", schema, ARRIVAL_MONTH)
        self.quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['order_lines']}, outcome string",
            ARRIVAL_MONTH,
        )
        self._spark = spark
        self._listed = menu.selectExpr(*ITEM_KEY, "TRUE AS on_menu")
        self._settings = settings

    def prepare(self, order_lines: DataFrame) -> DataFrame:
        """Parse the order lines, preserving the raw values of invalid ones."""
        parsed_df = parse_lines(
            with_columns(
                order_lines, **{f"raw_{name}": name for name in _RAW_TEXT_COLUMNS}
            ),
            self._settings.day_first,
        )
        raw_value_exprs = {
            f"raw_{name}": f"IF({IS_SALE}, NULL, raw_{name})"
            for name in _RAW_TEXT_COLUMNS
        }
        return with_columns(parsed_df, **raw_value_exprs).drop("order_datetime")

    def process(self, lines: DataFrame, batch: Batch) -> None:
        """Append the batch's new lines to the sales and quarantine tables."""
        hot_keys_df = aggregate(lines, ITEM_KEY, row_count="count(1)").filter(
            f"row_count > {ROWS_PER_SALT_BUCKET}"
        )
        # Cache the few hot keys: both sides of the salted join need them, and each would otherwise recount the batch.
        with unseen_lines(lines, self.sales, self.quarantine) as new_lines_df, cached(
            hot_keys_df
        ):
            sales_df = skew_safe_join(
                new_lines_df.filter(IS_SALE),
                self._listed,
                ITEM_KEY,
                row_counts=hot_keys_df,
            )
            raw_value_exprs = {name: f"raw_{name}" for name in _RAW_TEXT_COLUMNS}
            invalid_df = with_columns(
                new_lines_df.filter(f"NOT {IS_SALE}"),
                outcome=first_matching_label(SALES_DROP_REASONS),
                **raw_value_exprs,
            )
            append_actions = [
                partial(
                    self.sales.append,
                    batch,
                    with_columns(
                        sales_df, outcome="IF(on_menu, 'matched', 'unknown_item')"
                    ),
                ),
                partial(self.quarantine.append, batch, invalid_df),
            ]
            run_concurrently(self._spark, append_actions)

    def current(self) -> DataFrame:
        """Summarize the sales and quarantine tables by venue and outcome."""
        lines_df = union_all(
            [self.sales.read(), self.quarantine.read().select("site_id", "outcome")]
        )
        return aggregate(
            lines_df,
            ["site_id", "outcome"],
            line_count="count(1)",
            units="sum(qty)",
            last_order_time="max(order_time)",
        )
