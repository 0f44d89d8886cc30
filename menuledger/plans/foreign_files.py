"""Convert third-party sales exports into standard sales and menu files. Every run lists its ``input_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.operators import derived_menus, foreign_sales, sales_layouts
from menuledger.operators.frames import aggregate
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.runs import Run
from menuledger.sources.csv_records import decode_files, split_records
from menuledger.sources.uploads import input_files, read_uploads
from menuledger.workspace import store

_SALES_FILE_COLUMNS = (
    "order_time AS order_datetime",
    "item_name",
    "category",
    "qty",
    "price",
)


def read_foreign_files(spark: SparkSession, location: str) -> DataFrame:
    """Read and decode the CSV files of kind 'foreign' at ``location``. In a plain folder, all files have that kind."""
    return decode_files(
        read_uploads(spark, location, default_kind="foreign"), "foreign"
    )


def _write_sales(run: Run, sales: DataFrame) -> None:
    run.write_per_venue(
        "sales", sales, "csv", ["file_id", "record_no"], _SALES_FILE_COLUMNS
    )


def prepare_strictly(
    spark: SparkSession, location: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return standardized sales from the files that have time, item and price columns.

    The run under ``output`` contains each venue's ``sales``, a ``menu`` of its price points, and the ``refused_files``.
    """
    files = read_foreign_files(spark, location)
    with Run(spark, output, settings) as run:
        run.write("input_files", input_files(location, files), "json")
        sales = foreign_sales.strict_sales(files, settings)
        _write_sales(run, sales)
        menu = derived_menus.menu_from_price_points(sales)
        run.write_per_venue("menu", menu, "csv", ["item_name", "category", "price_no"])
        run.write(
            "refused_files", foreign_sales.refused_files(files, sales, settings), "json"
        )
        return sales


def prepare_leniently(
    spark: SparkSession, location: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return standardized sales for every record with a valid timestamp, filling other missing fields with defaults.

    The run under ``output`` contains each venue's ``sales``, a ``menu`` of its mean prices, a ``file_report`` of the
    column mappings and defaults used, and a ``venue_report``.
    """
    files = read_foreign_files(spark, location)
    with Run(spark, output, settings) as run:
        run.write("input_files", input_files(location, files), "json")
        sales = store(foreign_sales.lenient_sales(files, settings), "foreign-sales")
        _write_sales(run, sales)
        run.write_per_venue(
            "menu", derived_menus.menu_from_mean_price(sales), "csv", ["ordinal"]
        )
        run.write(
            "file_report", foreign_sales.lenient_file_report(files, settings), "json"
        )
        run.write("venue_report", foreign_sales.sales_overview(sales), "json")
        return sales


def prepare_by_values(
    spark: SparkSession, location: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each file's column mapping from its values, and return the mapping with the file's ``line_count``.

    The run under ``output`` contains each venue's ``sales`` with standard column names, the inferred ``layouts``, and
    the ``refused_files`` that lack a time, item or price column, with their headers.
    """
    records = store(
        split_records(read_foreign_files(spark, location)), "foreign-records"
    )
    layouts = store(sales_layouts.detect_layouts(records, settings), "layouts")
    sales = store(
        sales_layouts.standardize_records(records, layouts, settings), "foreign-sales"
    )
    role_columns = [f"{role}_column" for role in foreign_sales.ROLES]
    layouts_with_counts = layouts.join(
        aggregate(sales, ["file_id"], lines="count(1)"), "file_id", "left"
    )
    overview = layouts_with_counts.selectExpr(
        "file_id",
        "site_id",
        "file_name",
        *role_columns,
        "coalesce(lines, 0) AS line_count",
    )
    rejected_files = layouts.filter("missing_roles <> ''").select(
        "file_id", "site_id", "file_name", "missing_roles", "header"
    )
    with Run(spark, output, settings) as run:
        run.write_per_venue(
            "sales",
            sales,
            "csv",
            ["file_id", "record_no"],
            [*sales_layouts.STANDARD_NAMES.values()],
        )
        run.write(
            "input_files", input_files(location, records.filter("place = 0")), "json"
        )
        run.write_all({"layouts": overview, "refused_files": rejected_files}, "json")
    return overview.drop("file_name")
