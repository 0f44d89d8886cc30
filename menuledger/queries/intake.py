"""Queries that ingest uploaded files, POS exports and third-party sales data into standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.operators import derived_menus, foreign_sales, till_exports
from menuledger.operators.frames import format_report
from menuledger.plans import foreign_files, till_export, upload_audit, uploaded_files
from menuledger.sources import csv_records
from menuledger.sources.tables import read_table, table_location
from menuledger.sources.uploads import read_uploads, uploads_location
from menuledger.workspace import new_shared_path


def _read_decoded_uploads(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    return csv_records.decode_files(
        read_uploads(spark, uploads_location(spark, folder)), *kinds
    )


def _read_till_sales(spark: SparkSession, folder: str) -> DataFrame:
    return till_exports.prepared_sales(read_table(spark, folder, "pos_export"))


def csv_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Return each uploaded CSV file's encoding, headers and counts of accepted, rejected and padded records."""
    return uploaded_files.scan_uploads(
        spark, uploads_location(spark, folder), output or new_shared_path(spark, "scan")
    )


def rejected_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploaded records rejected for having more fields than their header, as JSON arrays."""
    rejected_df = csv_records.rejected_records(
        csv_records.split_records(_read_decoded_uploads(spark, folder))
    )
    return rejected_df.selectExpr(
        "file_id",
        "site_id",
        "file_name",
        "size(fields) AS field_count",
        "to_json(fields) AS fields",
    )


def conform_headers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Map each required column to its source header for every menu, sales and waste upload."""
    output = output or new_shared_path(spark, "conformed")
    return uploaded_files.conform_uploads(
        spark, uploads_location(spark, folder), output
    )


def uploaded_files_analysis(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Analyse each venue's latest uploads directly and return its status and totals."""
    output = output or new_shared_path(spark, "uploads")
    return uploaded_files.analyse_uploads(
        spark, uploads_location(spark, folder), output
    )


def upload_audit_trail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the outcome of each menu, sales and waste upload, with counts of loaded and skipped records."""
    return upload_audit.audit_uploads(
        spark,
        uploads_location(spark, folder),
        output or new_shared_path(spark, "audit"),
    )


def pos_landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all uploaded POS exports into one table of nine string columns."""
    return uploaded_files.read_till_uploads(spark, uploads_location(spark, folder))


def repair_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the POS export lines, deriving a missing price, quantity or total from the other two."""
    repaired_df = till_exports.repair_line_amounts(
        read_table(spark, folder, "pos_export")
    )
    return format_report(
        repaired_df,
        "pos_row_id",
        "site_id",
        "price",
        "quantity",
        "order_total",
        "repaired",
    )


def prepare_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete, typed sales lines from the POS export."""
    return format_report(
        _read_till_sales(spark, folder).drop("exact_price", "repaired")
    )


def menu_from_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a menu with median prices and estimated costs from the POS export."""
    return format_report(
        derived_menus.menu_from_median_price(_read_till_sales(spark, folder))
    )


def prepare_pos_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert each venue's POS export into sales and menu files and summarise the retained data."""
    output = output or new_shared_path(spark, "till")
    return till_export.prepare_till_export(
        spark, table_location(folder, "pos_export"), output
    )


def pos_export_analysis(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return a classified menu, using estimated costs, for each venue that supplied only a POS export."""
    output = output or new_shared_path(spark, "till")
    return till_export.analyse_till_export(
        spark, table_location(folder, "pos_export"), output
    )


def guess_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the time, item, category, quantity and price columns of each third-party sales file from its headers."""
    return foreign_sales.guess_column_roles(
        _read_decoded_uploads(spark, folder, "foreign")
    )


def detect_sales_layout(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Infer the time, item, category, quantity and price columns of each third-party sales file from its values."""
    output = output or new_shared_path(spark, "foreign")
    return foreign_files.prepare_by_values(
        spark, uploads_location(spark, folder), output
    )


def prepare_foreign_strict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert third-party files that have a time, an item and a price to the standard sales schema."""
    output = output or new_shared_path(spark, "foreign")
    return format_report(
        foreign_files.prepare_strictly(spark, uploads_location(spark, folder), output)
    )


def prepare_foreign_lenient(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert all third-party files to the standard sales schema, defaulting any missing field except the time."""
    output = output or new_shared_path(spark, "foreign")
    return format_report(
        foreign_files.prepare_leniently(spark, uploads_location(spark, folder), output)
    )


def menu_from_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a menu with estimated costs from third-party files, with one row per item and distinct price."""
    return format_report(
        derived_menus.menu_from_price_points(
            foreign_sales.strict_sales(_read_decoded_uploads(spark, folder, "foreign"))
        )
    )


def menu_from_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a menu with mean prices and estimated costs from third-party files, most ordered items first."""
    return format_report(
        derived_menus.menu_from_mean_price(
            foreign_sales.lenient_sales(_read_decoded_uploads(spark, folder, "foreign"))
        )
    )
