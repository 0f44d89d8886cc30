"""Map the headers in venues' files to standard column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from menuledger.functions.sql import case_when, label_array, literal, literals
from menuledger.functions.text import strip
from menuledger.operators.frames import (
    aggregate,
    apply_rules,
    with_columns,
    with_columns_no_pushdown,
)
from menuledger.sources.csv_records import field, header_position, kept_records

Aliases = Mapping[str, Mapping[str, str]]

# Required columns and their default header aliases for each file kind. Matching is case- and whitespace-sensitive.
REQUIRED_COLUMNS = {
    "menu": {
        "item_name": ("Item", "Item Name", "Menu Item"),
        "category": ("Category", "Menu Category"),
        "sell_price": ("Sell Price", "Price"),
        "cost_per_unit": ("Cost", "Recipe Cost"),
    },
    "sales": {
        "order_datetime": ("Order Date", "Date", "DateTime"),
        "item_name": ("Item", "Item Name"),
        "qty": ("Quantity", "Qty"),
    },
    "waste": {
        "item_name": ("Item", "Item Name", "Menu Item"),
        "waste_qty": ("Waste Qty", "Waste Quantity", "Qty"),
    },
}
STANDARD_COLUMNS = tuple(
    dict.fromkeys(column for columns in REQUIRED_COLUMNS.values() for column in columns)
)

# The nine columns of a till (POS) export and their headers, matched ignoring case and surrounding whitespace.
TILL_HEADERS = {
    "order_ref": "order id",
    "customer_ref": "customer id",
    "category": "category",
    "item": "item",
    "price": "price",
    "quantity": "quantity",
    "order_total": "order total",
    "order_date": "order date",
    "payment_method": "payment method",
}


def build_header_mapping(kind: str, aliases: Aliases | None = None) -> dict[str, str]:
    """Map headers to standard columns for a file kind. Entries in ``aliases[kind]`` override the defaults."""
    default_mapping = {
        header: column
        for column, column_aliases in REQUIRED_COLUMNS.get(kind, {}).items()
        for header in (column, *column_aliases)
    }
    return {**default_mapping, **(aliases or {}).get(kind, {})}


def _kinds_requiring(column: str) -> list[str]:
    return [kind for kind, columns in REQUIRED_COLUMNS.items() if column in columns]


def _is_required(column: str) -> str:
    return f"file_kind IN ({literals(_kinds_requiring(column))})"


def _column_value(column: str) -> str:
    return field(f"{column}_position")


def resolve_headers(files_df: DataFrame, aliases: Aliases | None = None) -> DataFrame:
    """Add ``<column>_position`` (the leftmost matching header, or null) and ``missing_columns`` to decoded files."""

    def build_position_expr(kind: str, column: str) -> str:
        headers = [
            header
            for header, target in build_header_mapping(kind, aliases).items()
            if target == column
        ]
        return header_position(f"name IN ({literals(headers) or 'NULL'})")

    position_exprs = {
        f"{column}_position": case_when(
            (f"file_kind = {literal(kind)}", build_position_expr(kind, column))
            for kind in _kinds_requiring(column)
        )
        for column in STANDARD_COLUMNS
    }
    missing_conditions = {
        column: f"{_is_required(column)} AND {column}_position IS NULL"
        for column in STANDARD_COLUMNS
    }
    return with_columns(
        with_columns_no_pushdown(files_df, **position_exprs),
        missing_columns=f"array_compact({label_array(missing_conditions)})",
    )


def header_report(records_df: DataFrame) -> DataFrame:
    """Report the source header and non-null value count for each file and required column in the split records."""
    non_null_count_exprs = {
        f"{column}_filled": f"count_if(kept AND {_column_value(column)} IS NOT NULL)"
        for column in STANDARD_COLUMNS
    }
    column_rules = {
        column: {
            "when": _is_required(column),
            "source_ordinal": f"{column}_position",
            "filled": f"{column}_filled",
        }
        for column in STANDARD_COLUMNS
    }
    files_df = records_df.filter("place = 0").join(
        aggregate(records_df, ["file_id"], **non_null_count_exprs), "file_id"
    )
    return apply_rules(files_df, column_rules, "required_column").selectExpr(
        "file_id",
        "required_column",
        "get(header, source_ordinal - 1) AS source_header",
        "source_ordinal",
        "IF(source_ordinal IS NULL, NULL, filled) AS filled_values",
        "size(missing_columns) = 0 AS file_usable",
    )


def conform_records(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the kept records of files that have all required columns, as strings under the standard column names."""
    value_exprs = [
        f"{_column_value(column)} AS {column}" for column in STANDARD_COLUMNS
    ]
    valid_df = records_df.filter("kept AND size(missing_columns) = 0")
    return valid_df.selectExpr(
        "file_id", "site_id", "file_kind", "record_no", *value_exprs, *extra_columns
    )


def find_unusable_files(records_df: DataFrame) -> DataFrame:
    """Return the files in the split records that lack required columns, with their missing and available columns."""
    return records_df.filter("place = 0 AND size(missing_columns) > 0").selectExpr(
        "file_id",
        "site_id",
        "file_kind",
        "file_name",
        "missing_columns",
        "header AS available_columns",
    )


def parse_till_records(files_df: DataFrame) -> DataFrame:
    """Parse decoded till exports into records with nine string columns. Columns missing from a file are null."""
    position_exprs = {
        f"{column}_position": header_position(
            f"lower({strip('name')}) = {literal(header)}"
        )
        for column, header in TILL_HEADERS.items()
    }
    return kept_records(
        with_columns_no_pushdown(files_df, **position_exprs)
    ).selectExpr(
        "file_id",
        "record_no",
        "site_id",
        *[f"{_column_value(column)} AS {column}" for column in TILL_HEADERS],
    )
