"""Queries over incremental and streaming tables, built by replaying a data folder's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.operators.frames import ITEM_KEY, format_report
from menuledger.plans.analysis import Analysis
from menuledger.plans.incremental import MonthlyItemTotals, MenuStore, split_by_arrival
from menuledger.sources.tables import read_table, table_location
from menuledger.streaming.feed import replay
from menuledger.streaming.feed_quality import FeedQuality
from menuledger.streaming.ingest import SalesIngest
from menuledger.streaming.menu_classes import MenuClasses
from menuledger.streaming.takings import DaypartRevenue
from menuledger.workspace import new_shared_path, store

NUM_DELIVERIES = 3


def _load_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the menu prices once so they are not reloaded for every batch."""
    return store(
        Analysis.of_folder(spark, folder).menu.select(
            *ITEM_KEY, "sell_price", "gp_per_unit", "gp_pct"
        ),
        "prices",
    )


def _run_replay(
    spark: SparkSession, folder: str, job_type: type, output: str | None
) -> DataFrame:
    job = job_type(
        spark,
        output or new_shared_path(spark, "feed-job"),
        _load_price_list(spark, folder),
    )
    replay(spark, table_location(folder, "order_lines"), job)
    return format_report(job.current())


def menu_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge price changes, new items and deletions into the stored menu in arrival order and return the result."""
    menu_store = MenuStore(spark, output or new_shared_path(spark, "stored-menu"))
    menu_store.start_from(Analysis.of_folder(spark, folder).menu)
    for batch_name, changes_df in split_by_arrival(
        read_table(spark, folder, "menu_changes"), NUM_DELIVERIES
    ):
        menu_store.apply(batch_name, changes_df)
    return format_report(menu_store.current())


def incremental_item_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge each batch of sales into the stored monthly item totals and return the result."""
    monthly_totals = MonthlyItemTotals(
        spark,
        output or new_shared_path(spark, "item-totals"),
        _load_price_list(spark, folder),
    )
    for batch_name, lines_df in split_by_arrival(
        read_table(spark, folder, "order_lines"), NUM_DELIVERIES
    ):
        monthly_totals.apply(batch_name, lines_df)
    return format_report(monthly_totals.current())


def stream_sales_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Summarise the distinct stored and quarantined lines of the sales stream by venue and outcome."""
    return _run_replay(spark, folder, SalesIngest, output)


def stream_daypart_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate revenue from the sales stream by venue, day and daypart, including late-arriving lines."""
    return _run_replay(spark, folder, DaypartRevenue, output)


def stream_menu_classes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each item's units sold and menu class, updated from the sales stream."""
    return _run_replay(spark, folder, MenuClasses, output)


def stream_feed_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return feed quality metrics by venue and arrival date, with alerts where load thresholds were breached."""
    return _run_replay(spark, folder, FeedQuality, output)
