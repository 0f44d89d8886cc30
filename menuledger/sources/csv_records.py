"""Parse uploaded CSV files into records, using each file's own encoding and header.

Spark's CSV reader applies one encoding and one schema to a whole directory and cannot distinguish records with too
few fields from those with too many. Uploads vary in all of these, so they are parsed on the executors with built-in
SQL expressions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)

# A field is an optional quoted section followed by anything up to a comma or line ending. The quantifiers are
# possessive, so matching runs in linear time, and an unclosed quote is treated as a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_SEPARATOR_PATTERN = r"(?:\r?\n)*+(?!\z)"
_RECORD_PATTERN = (
    rf"r'\G{_RECORD_SEPARATOR_PATTERN}({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)'"
)

# Files above this size are split into blocks of BLOCK_RECORDS records and repartitioned across the cluster.
LARGE_FILE_BYTES = 4 * 1024 * 1024
BLOCK_RECORDS = 20_000

# A valid record's fields, padded to the header width. Empty and missing fields are null.
PADDED_FIELDS = (
    "transform(sequence(0, width - 1), index -> nullif(get(fields, index), ''))"
)

_IS_UTF8 = "is_valid_utf8(CAST(file_bytes AS string))"
_WITHOUT_BOM = (
    "IF(startswith(file_bytes, X'EFBBBF'), substr(file_bytes, 4), file_bytes)"
)


def split_fields(record: str) -> str:
    """Return a SQL expression that splits a record's text into an array of unquoted fields."""
    unquote_expr = (
        """IF(startswith(f, '"') AND endswith(f, '"') AND f <> '"',"""
        """ replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    quoted_split_expr = f"transform(regexp_extract_all(concat(',', {record}), r',({_FIELD_PATTERN})', 1), f -> {unquote_expr})"
    return f"""IF(contains({record}, '"'), {quoted_split_expr}, split({record}, ','))"""


def field(position: str) -> str:
    """Return a SQL expression for the value at a 1-based position in ``fields``, or null if empty or out of range."""
    return f"nullif(get(fields, {position} - 1), '')"


def header_position(condition: str, names: str = "header") -> str:
    """Return a SQL expression for the 1-based position of the first header ``name`` matching the condition, or null."""
    return f"nullif(CAST(array_position(transform({names}, name -> {condition}), TRUE) AS int), 0)"


def decode_files(uploads_df: DataFrame, *kinds: str) -> DataFrame:
    """Apply :func:`decode_uploads` to the ``*.csv`` uploads, optionally filtered to the given file kinds."""
    files = uploads_df.filter("endswith(file_name, '.csv')")
    return decode_uploads(
        files.filter(files["file_kind"].isin(*kinds)) if kinds else files
    )


def decode_uploads(files: DataFrame) -> DataFrame:
    """Replace each file's bytes with its ``encoding``, ``text`` and ``header`` array.

    A file that is entirely valid UTF-8 is decoded as UTF-8 with its BOM removed. All others fall back to Latin-1.
    """
    if "file_size" not in files.columns:
        files = with_columns(files, file_size="octet_length(file_bytes)")
    decoded_df = with_columns(
        files,
        encoding=f"IF({_IS_UTF8}, 'utf-8', 'latin-1')",
        text=f"IF(encoding = 'utf-8', CAST({_WITHOUT_BOM} AS string), decode(file_bytes, 'ISO-8859-1'))",
        first_record=f"regexp_extract(text, {_RECORD_PATTERN}, 1)",
    )
    header_expr = f"IF(first_record = '', array(), {split_fields('first_record')})"
    return with_columns_no_pushdown(decoded_df, header=header_expr).drop(
        "file_bytes", "first_record"
    )


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split files into blocks at record boundaries, each with the count of preceding records that fit the header."""
    block_pattern = rf"r'\G(?:{_RECORD_SEPARATOR_PATTERN}{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+){{1,{BLOCK_RECORDS}}}+'"
    # Matches one record, and captures a comma if it has more fields than the header.
    extra_fields_pattern = (
        rf"concat(r'\G{_RECORD_SEPARATOR_PATTERN}{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,', greatest(size(header) - 1, 0),"
        rf" r'}}+(?=(,?))(?:,{_FIELD_PATTERN})*+')"
    )
    split_df = with_columns_no_pushdown(
        files,
        blocks=f"IF(size(header) = 0, array(''), regexp_extract_all(text, {block_pattern}, 0))",
    )
    valid_count_expr = (
        f"size(array_remove(regexp_extract_all(block, {extra_fields_pattern}, 1), ','))"
    )
    counts_df = with_columns_no_pushdown(
        split_df, fitting=f"transform(blocks, block -> {valid_count_expr})"
    )
    blocks_df = counts_df.selectExpr(
        "* EXCEPT (text, blocks)", "posexplode_outer(blocks) AS (block_no, text)"
    )
    record_offset_expr = (
        "aggregate(slice(fitting, 1, block_no), 0L, (so_far, more) -> so_far + more)"
    )
    return with_columns(blocks_df, fitting_before=record_offset_expr).drop("fitting")


def _blocks(files: DataFrame) -> DataFrame:
    """Return one or more blocks of complete records per decoded file. Only the blocks of large files are shuffled."""
    is_large = f"file_size > {LARGE_FILE_BYTES}"
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = _split_into_blocks(files.filter(is_large)).repartition(
        num_partitions, "file_id", "block_no"
    )
    return with_columns(
        files.filter(f"NOT {is_large}"), block_no="0", fitting_before="0L"
    ).unionByName(repartitioned_df)


def split_records(files: DataFrame) -> DataFrame:
    """Explode decoded files into one row per record, with the file's columns and the record's ``place`` and ``fields``.

    A record is marked ``kept`` and gets a 1-based ``record_no`` unless it has more fields than the header's ``width``.
    Every file, even an empty one, also has a header row at place 0. Only that row has ``header`` populated, and its
    ``kept`` is null.
    """
    record_expr = f"named_struct('place', block_no * {BLOCK_RECORDS}L + no, 'fields', {split_fields('record')})"
    raw_records_expr = f"regexp_extract_all(text, {_RECORD_PATTERN}, 1)"
    parsed_df = with_columns_no_pushdown(
        _blocks(files),
        width="size(header)",
        records=f"transform({raw_records_expr}, (record, no) -> {record_expr})",
    )
    classified_df = with_columns_no_pushdown(
        parsed_df.drop("text"),
        fitting="filter(records, record -> size(record.fields) <= width)",
        too_long="filter(records, record -> size(record.fields) > width)",
    )
    exploded_df = with_columns(classified_df, n_fitting="size(fitting)").selectExpr(
        "* EXCEPT (records, fitting, too_long)",
        "posexplode_outer(concat(fitting, too_long)) AS (no, record)",
    )
    return exploded_df.selectExpr(
        "* EXCEPT (header, block_no, fitting_before, n_fitting, no, record)",
        "coalesce(record.place, 0) AS place",
        "IF(place = 0, header, NULL) AS header",
        "IF(place > 0, no < n_fitting, NULL) AS kept",
        "IF(kept, fitting_before + no, NULL) AS record_no",
        "record.fields",
    )


def kept_records(files: DataFrame) -> DataFrame:
    """Return only the ``kept`` rows of :func:`split_records`, for jobs that need no header or rejected rows."""
    return split_records(files).filter("kept")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rows of :func:`split_records` that have more fields than their file's header."""
    return records.filter("NOT kept").select(
        "file_id", "site_id", "file_name", "place", "fields"
    )


def scan_report(records: DataFrame) -> DataFrame:
    """Count the kept, rejected and padded rows of :func:`split_records` per file.

    Padded records are kept records that have fewer fields than the header.
    """
    keys = ["file_id", "site_id", "file_kind", "encoding"]
    counts_df = aggregate(
        records,
        keys,
        kept_records="count_if(kept)",
        rejected_records="count_if(NOT kept)",
        padded_records="count_if(kept AND size(fields) < width)",
    )
    return (
        records.filter("place = 0")
        .selectExpr(*keys, "array_join(header, '|') AS headers")
        .join(counts_df, keys)
    )
