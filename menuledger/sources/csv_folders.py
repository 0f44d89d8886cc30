"""Read a folder of large CSV files, detecting the encoding and header of each file.

Files are read as splittable text and profiled in a single pass. Only files with a newline inside a quoted field need
an extra step to assemble their lines into multiline records.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from menuledger import storage
from menuledger.operators.bloom import prune_files
from menuledger.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    union_all,
)
from menuledger.operators.skew import skew_safe_join
from menuledger.sources import discovery, packed_files, quoted_lines
from menuledger.sources.csv_records import split_fields
from menuledger.sources.errors import parse_unreadable_file_path
from menuledger.workspace import store

CSV_EXTENSIONS = tuple(
    f"{extension}{compression}"
    for extension in (".csv", ".txt")
    for compression in ("", ".gz", ".bz2")
)
# A path to a single file is read as CSV unless it has one of these extensions.
NON_CSV_EXTENSIONS = (".parquet", ".xls", ".xlsx")
_FILE_COLUMN = "_metadata.file_path AS file"
_SPLIT_OFFSET = "_metadata.file_block_start"


def csv_glob_pattern(spark: SparkSession, location: str) -> str:
    """Return a glob pattern matching the files at ``location`` that are treated as CSV."""
    is_single_csv = storage.is_file(spark, location) and not location.lower().endswith(
        NON_CSV_EXTENSIONS
    )
    return "*" if is_single_csv else discovery.extensions_glob(CSV_EXTENSIONS)


def _read_text(
    spark: SparkSession, location: str, line_sep: str | None = None
) -> DataFrame:
    pattern = csv_glob_pattern(spark, location)
    return spark.read.text(
        location, lineSep=line_sep, pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _decode_line(line_expr: str) -> str:
    return (
        f"IF(is_utf8, {line_expr}, decode(CAST({line_expr} AS binary), 'ISO-8859-1'))"
    )


def _read_multiline_records(
    spark: SparkSession, location: str, files_df: DataFrame, corrupt_files_df: DataFrame
) -> DataFrame:
    readable_df = discovery.exclude_files(
        _read_text(spark, location, "\n"), corrupt_files_df
    )
    lines_df = prune_files(readable_df, files_df).selectExpr(
        _FILE_COLUMN, f"{_SPLIT_OFFSET} AS split", "value"
    )
    return skew_safe_join(
        quoted_lines.assemble_records(quoted_lines.with_line_numbers(lines_df)),
        files_df,
        ["file"],
        "inner",
        files_df,
    )


def _with_multiline_headers(
    spark: SparkSession, location: str, files_df: DataFrame
) -> DataFrame:
    """Complete ``header_line`` where a quoted column name contains a newline, as in wrapped spreadsheet headers."""
    truncated_df = files_df.filter(
        f"spans_lines AND header_line RLIKE {quoted_lines.OPENS_FIELD_PATTERN}"
    )
    if truncated_df.isEmpty():
        return files_df
    records_df = _read_multiline_records(
        spark, location, truncated_df, files_df.filter("damaged")
    ).filter("value <> ''")
    headers_df = aggregate(
        records_df, ["file"], whole=f"min_by({_decode_line('value')}, line_no)"
    )
    return store(
        with_columns(
            files_df.join(headers_df, "file", "left"),
            header_line="coalesce(whole, header_line)",
        ),
        "csv-files",
    )


def _profile_files(text_df: DataFrame, listed_files_df: DataFrame) -> DataFrame:
    """Profile the text in a single pass and return one row per listed file, including empty files."""
    position_expr = f"IF(value = '', NULL, struct({_SPLIT_OFFSET}, monotonically_increasing_id())) AS place"
    file_stats_df = aggregate(
        text_df.selectExpr(
            _FILE_COLUMN,
            "value",
            position_expr,
            """contains(value, '"') AS has_quote""",
        ),
        ["file"],
        is_utf8="NOT array_contains(collect_set(is_valid_utf8(value)), FALSE)",
        spans_lines=(
            f"bool_or(has_quote AND value RLIKE {quoted_lines.OPENS_FIELD_PATTERN})"
            f" AND bool_or(has_quote AND value RLIKE {quoted_lines.CLOSES_FIELD_PATTERN})"
        ),
        header_line="min_by(CAST(value AS binary), place)",
        row_count="count(1)",
    )
    profiles_df = file_stats_df.join(listed_files_df, "file", "full")
    return store(
        with_columns(
            profiles_df, header_line=_decode_line("CAST(header_line AS string)")
        ),
        "csv-files",
    )


def describe_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per CSV ``file`` at ``location``, with its ``header`` and ``is_utf8`` and ``spans_lines`` flags.

    Files that fail to decompress are flagged ``damaged`` and have no header. They are only searched for after a read fails.
    """
    listing = discovery.FileListing(spark, location, csv_glob_pattern(spark, location))
    text_df = _read_text(spark, location)
    listed_files_df = listing.files().select("file")
    try:
        profiles_df = _profile_files(
            text_df, with_columns(listed_files_df, damaged="FALSE")
        )
    except (PySparkException, Py4JJavaError) as error:
        if not parse_unreadable_file_path(error):
            raise
        corrupt_files_df = store(
            packed_files.find_corrupt_files(listing), "damaged-files"
        )
        profiles_df = _profile_files(
            discovery.exclude_files(text_df, corrupt_files_df),
            listed_files_df.join(corrupt_files_df, "file", "left").fillna(False),
        )
    header_expr = f"coalesce({split_fields('header_line')}, array())"
    return with_columns(
        _with_multiline_headers(spark, location, profiles_df).drop("whole"),
        header=header_expr,
    )


def read_records(spark: SparkSession, location: str, files_df: DataFrame) -> DataFrame:
    """Return each record's ``fields`` and a ``row_no`` that increases within its file, joined to ``files_df``.

    ``files_df`` is the materialised output of :func:`describe_files` and may have additional columns. Empty lines,
    repeated header lines and corrupt files are skipped.
    """
    single_line_files_df, multiline_files_df, corrupt_files_df = map(
        files_df.where, ("NOT spans_lines", "spans_lines", "damaged")
    )
    text_df = discovery.exclude_files(_read_text(spark, location), corrupt_files_df)
    record_dfs = (
        []
        if multiline_files_df.isEmpty()
        else [
            _read_multiline_records(
                spark, location, multiline_files_df, corrupt_files_df
            )
        ]
    )
    pruned_df = prune_files(text_df, single_line_files_df) if record_dfs else text_df
    lines_df = pruned_df.selectExpr(
        _FILE_COLUMN, "monotonically_increasing_id() AS line_no", "value"
    )
    record_dfs.append(
        skew_safe_join(lines_df, single_line_files_df, ["file"], "inner", files_df)
    )
    numbered_df = union_all(
        with_columns(df, row_no=f"line_no * {len(record_dfs)} + {offset}")
        for offset, df in enumerate(record_dfs, 1)
    )
    records_df = with_columns(numbered_df, value=_decode_line("value")).filter(
        "value NOT IN ('', header_line)"
    )
    return with_columns_no_pushdown(records_df, fields=split_fields("value")).drop(
        "value"
    )
