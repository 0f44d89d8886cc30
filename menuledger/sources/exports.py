"""Read a raw table from Parquet or CSV, map its headers to standard columns and conform it to its schema.

No data is dropped silently, and a bad file does not affect the venues in other files.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from menuledger import storage
from menuledger.functions.sql import (
    case_when,
    first_matching_label,
    concat_matching_labels,
    literal,
    literals,
)
from menuledger.functions.text import strip
from menuledger.functions.times import parse_time
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.settings import DEFAULTS, Settings
from menuledger.sources import csv_folders
from menuledger.sources.csv_records import field, header_position
from menuledger.sources.discovery import FileListing
from menuledger.sources.errors import InputError, parse_unreadable_file_path
from menuledger.sources.headers import (
    REQUIRED_COLUMNS,
    TILL_HEADERS,
    build_header_mapping,
)
from menuledger.sources.schemas import DEFAULT_SITE_ID, SCHEMAS
from menuledger.workspace import HIGH_COMPRESSION_CODEC, store

# The file kind each table is exported as, which determines its required columns and header aliases.
FILE_KIND_BY_TABLE = {
    "menu_rows": "menu",
    "order_lines": "sales",
    "waste_log": "waste",
    "pos_export": "pos",
    "staff_roster": "staff",
}
# Header aliases that are matched ignoring case and surrounding whitespace.
EXTRA_HEADER_ALIASES = {
    "pos": {header: column for column, header in TILL_HEADERS.items()},
    "staff": {"role": "staff_role"},
    "bookings": {"source": "booking_source"},
}
TOO_MANY_FIELDS = "too many fields"
DECOMPRESSION_FAILED = "cannot be unpacked"
_SITE_IN_PATH = "nullif(regexp_extract(file, '.*/site_id=([^/]+)/'), '')"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """A raw table conformed to its standard schema, with its data quality reports. Columns a file lacks are null.

    ``problems`` lists records that were rejected or had a value fail to cast: ``source``, ``site_id``, ``file``,
    ``problem``, whether the record was ``loaded`` and its ``fields``. ``faults`` lists each venue's files that lack
    required columns: ``source``, ``site_id``, ``file``, ``missing_columns``, ``available_columns`` and whether the
    whole file is ``unreadable`` (e.g. an empty file, a saved error page or a corrupt archive). Each is None if empty.

    ``files`` lists every ``file`` at the location, with its ``source``, its ``file_size``, whether it was ``read``, and
    the ``reason`` if not.
    """

    rows: DataFrame
    problems: DataFrame | None = None
    faults: DataFrame | None = None
    files: DataFrame | None = None


@dataclass(frozen=True)
class _TableSpec:
    """Header mapping and type casting rules for a raw table."""

    name: str
    settings: Settings

    @property
    def kind(self) -> str:
        return FILE_KIND_BY_TABLE.get(self.name, self.name)

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in SCHEMAS[self.name].split(","))

    @property
    def row_id(self) -> str:
        return next(iter(self.types))

    @property
    def required(self) -> list[str]:
        return list(REQUIRED_COLUMNS.get(self.kind, ()))

    def column_of(self, header: str) -> str:
        header_mapping = build_header_mapping(self.kind, self.settings.header_aliases)
        return header_mapping.get(header) or EXTRA_HEADER_ALIASES.get(
            self.kind, {}
        ).get(header.strip().lower(), header)

    def column_formula(self, header: str) -> str:
        """Return the SQL expression equivalent of :meth:`column_of`."""

        def build_map_lookup(mapping: Mapping[str, str], key: str) -> str:
            entries = literals(text for entry in mapping.items() for text in entry)
            return f"try_element_at(map({entries}), {key})" if mapping else "NULL"

        exact_match_expr = build_map_lookup(
            build_header_mapping(self.kind, self.settings.header_aliases), header
        )
        return f"coalesce({exact_match_expr}, {build_map_lookup(EXTRA_HEADER_ALIASES.get(self.kind, {}), f'lower({strip(header)})')}, {header})"

    def typed(self, column: str, text: str) -> str:
        cast_expr = f"try_cast({text} AS {self.types[column]})"
        if self.types[column] == "timestamp_ntz":
            return f"coalesce({parse_time(text, self.settings.day_first)}, {cast_expr})"
        return (
            f"split({text}, ' *, *')"
            if self.types[column].startswith("array")
            else cast_expr
        )


def _failed_cast_columns(raw_columns: Mapping[str, str]) -> str:
    """Return a SQL expression listing the columns whose raw value failed to cast, or null if there are none."""
    failed_expr = concat_matching_labels(
        {
            column: f"{value} IS NOT NULL AND {column} IS NULL"
            for column, value in raw_columns.items()
        },
        ", ",
    )
    return f"concat('unreadable ', nullif({failed_expr}, ''))"


def _warn_and_tag_source(
    df: DataFrame, table: _TableSpec, description: str
) -> DataFrame | None:
    """Add a ``source`` column and log a warning with the row count. Return None if there are no rows."""
    tagged_df = store(df.selectExpr(f"'{table.kind}' AS source", "*"), "input-problems")
    if count := tagged_df.count():
        _log.warning("The %s input has %d %s", table.kind, count, description)
    return tagged_df if count else None


def _report_bad_records(records_df: DataFrame, table: _TableSpec) -> DataFrame | None:
    report_df = records_df.filter("problem IS NOT NULL").select(
        "site_id", "file", "problem", "loaded", "fields"
    )
    return _warn_and_tag_source(
        report_df, table, "record(s) that were set aside or hold unreadable values"
    )


def _report_missing_columns(files_df: DataFrame, table: _TableSpec) -> DataFrame | None:
    report_df = files_df.selectExpr(
        "site_id",
        "file",
        "missing_columns",
        "header AS available_columns",
        "unreadable",
    )
    return _warn_and_tag_source(
        report_df, table, "case(s) of a venue's file lacking required columns"
    )


def _read_parquet(spark: SparkSession, location: str, table: _TableSpec) -> Export:
    source_df = spark.read.parquet(location)
    column_indices = {
        table.column_of(header): index
        for index, header in reversed(list(enumerate(source_df.columns)))
    }
    default_exprs = {
        table.row_id: "monotonically_increasing_id() + 1",
        "site_id": str(DEFAULT_SITE_ID),
    }
    cast_exprs, parsed_columns = {}, {}
    for column, target_type in table.types.items():
        source_expr = (
            f"column_{column_indices[column]}"
            if column in column_indices
            else default_exprs.get(column, "NULL")
        )
        cast_exprs[column] = f"try_cast({source_expr} AS {target_type})"
        if (
            column in column_indices
            and target_type != source_df.dtypes[column_indices[column]][1] == "string"
        ):
            cast_exprs[column], parsed_columns[column] = (
                table.typed(column, source_expr),
                source_expr,
            )
    positional_names = [f"column_{index}" for index in range(len(source_df.columns))]
    typed_df = with_columns(
        source_df.toDF(*positional_names), **cast_exprs, file=literal(location)
    )

    problems_df = faults_df = None
    if parsed_columns:
        fields_expr = f"array({', '.join(f'CAST({name} AS string)' for name in positional_names)})"
        problems_df = _report_bad_records(
            with_columns(
                typed_df,
                problem=_failed_cast_columns(parsed_columns),
                loaded="TRUE",
                fields=fields_expr,
            ),
            table,
        )
    if missing := [column for column in table.required if column not in column_indices]:
        sites_df = (
            spark.sql(f"SELECT {DEFAULT_SITE_ID}L AS site_id")
            if typed_df.isEmpty()
            else typed_df.select("site_id")
        )
        fault_exprs = {
            "missing_columns": f"array({literals(missing)})",
            "header": f"array({literals(source_df.columns)})",
        }
        faults_df = _report_missing_columns(
            with_columns(
                sites_df.distinct(),
                file=literal(location),
                unreadable="FALSE",
                **fault_exprs,
            ),
            table,
        )
    return Export(typed_df.select(*table.types), problems_df, faults_df)


def _resolve_csv_columns(
    spark: SparkSession, location: str, table: _TableSpec
) -> DataFrame:
    """Return each file with a ``<column>_position`` per column and a ``home_site`` for records without a site ID.

    ``home_site`` is the site in the file's path, falling back to the default site. In a multi-venue directory, a file
    with no recognised headers does not get the default.
    """
    resolved_df = with_columns(
        csv_folders.describe_files(spark, location),
        columns=f"transform(header, name -> {table.column_formula('name')})",
        **{
            f"{column}_position": header_position(f"name = '{column}'", "columns")
            for column in table.types
        },
        recognised=f"arrays_overlap(columns, array({literals(table.types)}))",
        unreadable="NOT recognised AND size(header) <= 1",
        missing_columns=f"array_except(array({literals(table.required)}), columns)",
    )
    files_df = store(resolved_df, "csv-files")
    is_single_venue = files_df.filter(
        f"site_id_position IS NOT NULL OR {_SITE_IN_PATH} IS NOT NULL"
    ).isEmpty()
    default_site_expr = f"IF(site_id_position IS NULL AND (recognised OR {literal(is_single_venue)}), '{DEFAULT_SITE_ID}', NULL)"
    return with_columns(
        files_df, home_site=f"coalesce({_SITE_IN_PATH}, {default_site_expr})"
    )


def _parse_csv_records(
    spark: SparkSession, location: str, table: _TableSpec, files_df: DataFrame
) -> DataFrame:
    """Return typed records with their ``file``, a ``loaded`` flag and, for bad records, ``problem`` and ``fields``."""
    raw_exprs = {column: field(f"{column}_position") for column in table.types}
    raw_exprs[table.row_id] = (
        f"IF({table.row_id}_position IS NULL, CAST(row_no AS string), {raw_exprs[table.row_id]})"
    )
    raw_exprs["site_id"] = f"coalesce({field('site_id_position')}, home_site)"
    raw_columns = {column: f"{column}_text" for column in table.types}
    raw_df = with_columns(
        csv_folders.read_records(spark, location, files_df),
        **{raw_columns[name]: raw_exprs[name] for name in raw_columns},
    )
    rejection_rules = [
        ("unreadable", "'not a CSV export'"),
        ("size(fields) > size(header)", literal(TOO_MANY_FIELDS)),
    ]
    parsed_columns = {
        column: raw_column
        for column, raw_column in raw_columns.items()
        if table.types[column] != "string"
    }
    typed_df = with_columns(
        raw_df,
        **{
            column: table.typed(column, raw_column)
            for column, raw_column in raw_columns.items()
        },
    )
    return typed_df.selectExpr(
        "file",
        *table.types,
        f"{case_when(rejection_rules)} IS NULL AND (site_id IS NOT NULL OR site_id_text IS NULL) AS loaded",
        f"{case_when(rejection_rules, otherwise=_failed_cast_columns(parsed_columns))} AS problem",
        "IF(problem IS NULL, NULL, fields) AS fields",
    )


def _report_corrupt_files(files_df: DataFrame, table: _TableSpec) -> DataFrame | None:
    """The files that cannot be unpacked, if there are any. Each becomes a fault of the venue in its path.

    Any other could hold rows of every venue, or would fail none, so that to go on would understate the results.
    """
    corrupt_df = files_df.filter("damaged")
    if corrupt_df.isEmpty():
        return None
    if (
        unattributed_file := corrupt_df.filter(
            f"{_SITE_IN_PATH} IS NULL OR size(missing_columns) = 0"
        )
        .orderBy("file")
        .first()
    ):
        raise InputError(f"{unattributed_file.file} cannot be read")
    return corrupt_df.select("file", "damaged")


def _read_csv(
    spark: SparkSession, location: str, table: _TableSpec, files_df: DataFrame
) -> Export:
    """Read a CSV export. Records are parsed once and materialised for reuse by all later steps."""
    records_df = store(
        _parse_csv_records(spark, location, table, files_df),
        "csv-records",
        codec=HIGH_COMPRESSION_CODEC,
    )
    sites_df = (
        records_df.filter("loaded AND site_id IS NOT NULL")
        .select("file", "site_id")
        .distinct()
    )
    bad_records_df = records_df.filter("problem IS NOT NULL")
    incomplete_files_df = files_df.filter("size(missing_columns) > 0")

    problems_df = faults_df = None
    if not bad_records_df.isEmpty():
        # A record with too many fields may be misaligned, so prefer a single-venue file's site over its own site_id.
        with_owner_df = skew_safe_join(
            bad_records_df,
            aggregate(sites_df, ["file"], owner="IF(count(1) = 1, min(site_id), NULL)"),
            ["file"],
        )
        site_expr = (
            f"IF(problem = '{TOO_MANY_FIELDS}', coalesce(owner, site_id), site_id)"
        )
        problems_df = _report_bad_records(
            with_columns(with_owner_df, site_id=site_expr), table
        )
    if not incomplete_files_df.isEmpty():
        site_expr = "coalesce(site_id, try_cast(home_site AS bigint))"
        faults_df = _report_missing_columns(
            with_columns(
                incomplete_files_df.join(sites_df, "file", "left"), site_id=site_expr
            ),
            table,
        )
    return Export(
        records_df.filter("loaded").select(*table.types), problems_df, faults_df
    )


def _build_file_inventory(
    files_df: DataFrame,
    table: _TableSpec,
    n_ignored: int = 0,
    corrupt_df: DataFrame | None = None,
) -> DataFrame:
    """List every input file with its read status, and log a warning if any were ignored for their extension."""
    is_csv = "TRUE"
    if n_ignored:
        _log.warning(
            "The %s input has %d file(s) that are not named as CSV and were ignored",
            table.kind,
            n_ignored,
        )
        is_csv = " OR ".join(
            f"endswith(lower(file), '{extension}')"
            for extension in csv_folders.CSV_EXTENSIONS
        )
    flagged_df = (
        files_df.join(corrupt_df, "file", "left")
        if corrupt_df
        else with_columns(files_df, damaged="FALSE")
    )
    inventory_df = with_columns(
        flagged_df,
        reason=first_matching_label(
            {DECOMPRESSION_FAILED: "damaged", "not named as CSV": f"NOT ({is_csv})"}
        ),
    )
    return inventory_df.selectExpr(
        f"'{table.kind}' AS source",
        "file",
        "file_size",
        "reason IS NULL AS read",
        "reason",
    )


def read_export(
    spark: SparkSession, location: str, table: str, settings: Settings = DEFAULTS
) -> Export:
    """Read a Parquet or CSV file or directory as one of the tables in :data:`SCHEMAS`.

    CSV files end in .csv or .txt (case-insensitive), may be compressed, and each have their own encoding and header.
    Headers are mapped with the default and caller-supplied aliases; if several map to one column, the leftmost is used.
    The venue comes from a ``site_id`` column or a partition directory such as ``site_id=7``. Single-venue exports need
    neither, and do not need row IDs.
    """
    if not storage.exists(spark, location):
        raise InputError(f"There is nothing at {location}")
    listing = FileListing(spark, location)
    n_csv = FileListing(
        spark, location, csv_folders.csv_glob_pattern(spark, location)
    ).count
    has_parquet = (
        n_csv < listing.count and FileListing(spark, location, "*.parquet").count > 0
    )
    if bool(n_csv) == has_parquet:
        raise InputError(
            f"There is {'both CSV and Parquet' if n_csv else 'no CSV or Parquet file'} at {location}"
        )
    try:
        spec = _TableSpec(table, settings)
        if has_parquet:
            return replace(
                _read_parquet(spark, location, spec),
                files=_build_file_inventory(listing.files(), spec),
            )
        files_df = _resolve_csv_columns(spark, location, spec)
        inventory_df = _build_file_inventory(
            listing.files(),
            spec,
            listing.count - n_csv,
            _report_corrupt_files(files_df, spec),
        )
        return replace(_read_csv(spark, location, spec, files_df), files=inventory_df)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            f"{parse_unreadable_file_path(error) or location} cannot be read"
        ) from error


def require_columns(faults_df: DataFrame | None) -> None:
    """Raise :class:`InputError` if any file lacks a required column."""
    if fault := faults_df and faults_df.orderBy("file").first():
        missing = ", ".join(fault.missing_columns)
        available = ", ".join(fault.available_columns)
        raise InputError(
            f"{fault.file} lacks the columns {missing}; it has {available or 'none'}"
        )


def read_complete_export(
    spark: SparkSession, location: str, table: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows of :func:`read_export`, raising :class:`InputError` if any file lacks a required column."""
    export = read_export(spark, location, table, settings)
    require_columns(export.faults)
    return export.rows
