"""Convert a raw till export into sales and menu files, and classify the derived menu."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.numbers import ratio
from menuledger.functions.text import clean_name
from menuledger.operators import (
    classification,
    loading,
    performance,
    tallies,
    till_exports,
)
from menuledger.operators.derived_menus import DERIVED_PRICE, menu_from_median_price
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    format_report,
    union_all,
)
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.runs import Run
from menuledger.sources.exports import TOO_MANY_FIELDS, read_export
from menuledger.workspace import store

SALES_FILE_SCHEMA = {
    "order_datetime": "timestamp_ntz",
    "item_name": "string",
    "category": "string",
    "qty": "bigint",
    "price": "double",
}
MENU_FILE_SCHEMA = {
    "item_name": "string",
    "category": "string",
    "sell_price": DERIVED_PRICE,
    "cost_per_unit": "decimal(20,2)",
    "gp_per_unit": "decimal(20,2)",
}
RESULT_COLUMNS = (
    *ITEM_KEY,
    "category",
    "sell_price",
    "cost_per_unit",
    "units_sold",
    "revenue",
    "gross_profit",
    "is_high_volume",
    "menu_class",
)


def _write_prepared_files(
    spark: SparkSession, location: str, run: Run, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Write the sales and menu files. Returns the parsed export (including records with too many fields) and the menu."""
    export = read_export(spark, location, "pos_export", settings)
    run.write("input_files", export.files, "json")
    parsed = store(
        till_exports.parse_export(export.rows, settings.day_first), "till-lines"
    )
    sales = till_exports.complete_sales(parsed).withColumnRenamed(
        "order_time", "order_datetime"
    )
    run.write_per_venue(
        "sales", sales, "csv", ["order_datetime", "pos_row_id"], list(SALES_FILE_SCHEMA)
    )
    menu = store(menu_from_median_price(sales), "till-menu")
    run.write_per_venue(
        "menu", menu, "csv", ["item_name", "category"], list(MENU_FILE_SCHEMA)
    )
    if export.problems is not None:
        run.write("rejected_records", export.problems, "json")
        malformed = export.problems.filter(
            f"problem = '{TOO_MANY_FIELDS}' AND site_id IS NOT NULL"
        )
        parsed = union_all(
            [parsed, malformed.selectExpr("site_id", "FALSE AS is_complete")]
        )
    return parsed, menu


def prepare_till_export(
    spark: SparkSession, location: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each venue's cleaned ``sales``, sorted by time, and derived ``menu`` as CSV to a run under ``output``.

    Returns one row per venue summarising the retained data. Malformed CSV records count as raw rows and are written
    to ``rejected_records``. Fails if there is no export at ``location``.
    """
    with Run(spark, output, settings) as run:
        parsed, menu = _write_prepared_files(spark, location, run, settings)
        run.write(
            "items_per_category",
            aggregate(menu, ["site_id", "category"], item_count="count(1)"),
            "csv",
        )
        return format_report(till_exports.preparation_report(parsed, menu))


def _read_prepared(run: Run, name: str, column_types: dict[str, str]) -> DataFrame:
    schema = ", ".join(
        f"{column} {data_type}"
        for column, data_type in {**column_types, "site_id": "bigint"}.items()
    )
    return with_columns(
        run.read(name, schema, "csv"), item_name=clean_name("item_name")
    )


def analyse_till_export(
    spark: SparkSession, location: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Prepare a till export as :func:`prepare_till_export` does, then classify the items from the written files.

    Venues with duplicate item names cannot be analysed and are listed in ``rejected_venues``. The remaining venues'
    items are returned, and written to ``item_results`` with a flag marking their costs as estimated.
    """
    with Run(spark, output, settings) as run:
        _write_prepared_files(spark, location, run, settings)
        menu = loading.normalize_categories(
            _read_prepared(run, "menu", MENU_FILE_SCHEMA)
        )
        menu = store(
            with_columns(menu, gp_pct=ratio("gp_per_unit", "sell_price")),
            "prepared-menu",
        )
        duplicates = aggregate(menu, ITEM_KEY, listings="count(1)").filter(
            "listings > 1"
        )
        rejected_venues = aggregate(
            duplicates,
            SITE_KEY,
            reason="'duplicate_names'",
            names="count(1)",
            example="min(item_name)",
        )
        run.write("rejected_venues", rejected_venues, "csv")

        sales = _read_prepared(run, "sales", SALES_FILE_SCHEMA).withColumnRenamed(
            "order_datetime", "order_time"
        )
        items = performance.item_performance(
            menu.join(rejected_venues, SITE_KEY, "left_anti"),
            tallies.tally(sales, "name"),
        )
        # Use double: a median of derived prices can have more decimal places than high-precision decimal multiplication keeps.
        with_revenue = with_columns(
            items, revenue="units_sold * CAST(sell_price AS double)"
        )
        results = format_report(
            classification.classify(with_revenue, settings),
            *RESULT_COLUMNS,
            "TRUE AS costs_estimated",
        )
        run.write("item_results", results, "csv")
        return run.read("item_results", results.schema, "csv").select(*RESULT_COLUMNS)
