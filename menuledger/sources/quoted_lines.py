"""Reassemble multiline CSV records (quoted fields with line breaks), regardless of how a file is split across tasks.

Whether a line starts inside a quoted field depends on all preceding lines. However, a line can only preserve, flip or
set that quote state, and the same holds for any sequence of lines. Each file split is therefore reduced to a single
state transition, a prefix scan over a file's few transitions gives the initial state of every split, and the splits
are then processed independently.

Once a line has set the state, the rest of its split is independent of earlier input. The task that reads the split
assembles those records locally, so only the few records at split and batch boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from menuledger.functions.sql import collect_ordered_list
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join, with_group_position
from menuledger.workspace import HIGH_COMPRESSION_CODEC, ship_library, store

# A longer record is assumed to come from a stray quote pairing with a much later one. Its lines are read individually.
MAX_RECORD_BYTES = 16 << 20

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# A quote only opens a quoted field at the start of the field, so the one in 12" Pizza is a literal character.
_OPEN_FIELD_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}'
)
OPENS_FIELD_PATTERN = rf"r'\A{_OPEN_FIELD_PATTERN}\z'"
CLOSES_FIELD_PATTERN = rf"""r'\A{_QUOTED_CONTENT_PATTERN}"(?:,|\z)'"""
_STAYS_OPEN_PATTERN = (
    rf"""r'\A{_QUOTED_CONTENT_PATTERN}(?:"[^,]*+,{_OPEN_FIELD_PATTERN})?\z'"""
)
_SPLIT_KEYS = ["file", "split"]
_SCAN_SCHEMA = "file string, split bigint, line_no bigint, value string, earlier_sets int, earlier_flips int, sets int, flips int"
_UNSET = -1


def with_line_numbers(text: DataFrame) -> DataFrame:
    """Convert an LF-delimited text scan (``file``, ``split`` offset, ``value``) into lines with a ``line_no``.

    Lines keep their endings, so that line breaks inside fields are restored exactly, and are decoded as ISO-8859-1
    (one character per byte).
    """
    split_lines_expr = r"IF(contains(line, '\r'), regexp_extract_all(line, r'[^\r]*+\r\n?|[^\r]++', 0), array(line))"
    terminated_df = with_columns(
        text, line=r"concat(decode(CAST(value AS binary), 'ISO-8859-1'), '\n')"
    )
    return with_columns(
        terminated_df.selectExpr(*_SPLIT_KEYS, f"explode({split_lines_expr}) AS value"),
        line_no="monotonically_increasing_id()",
    )


def _compose_transitions(steps: DataFrame, partition_col: str, order: str) -> DataFrame:
    """Replace each state transition with the composition of all transitions up to and including it in its partition.

    A transition first ``sets`` the state to 0 or 1, unless that is null, and then adds its ``flips``, modulo 2.
    """
    cumulative_window = (
        f"OVER (PARTITION BY {partition_col} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    )
    cumulative_df = with_columns(steps, all_flips=f"sum(flips) {cumulative_window}")
    last_set_expr = (
        f"last((sets + all_flips - flips) % 2) IGNORE NULLS {cumulative_window}"
    )
    return with_columns(cumulative_df, sets=last_set_expr, flips="all_flips % 2").drop(
        "all_flips"
    )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches at split boundaries, so that each slice holds rows from a single split."""
    for batch in batches:
        split_changed = pc.or_(
            *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _SPLIT_KEYS)
        )
        boundaries = [
            0,
            *(pc.indices_nonzero(split_changed).to_numpy() + 1).tolist(),
            len(batch),
        ]
        yield from (
            batch[start:end] for start, end in pairwise(boundaries) if end > start
        )


def _cumulative_transitions(
    lines: pa.RecordBatch, sets: int, flips: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative transition before each line and after the last, starting from the given transition.

    This is the NumPy counterpart of :func:`_compose_transitions`.
    """
    if_closed, if_open = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("if_closed", "if_open")
    )
    cumulative_flips = np.cumsum(np.r_[flips, if_closed & ~if_open]) % 2
    last_set_indices = np.maximum.accumulate(
        np.r_[0, np.where(if_closed == if_open, np.arange(1, len(lines) + 1), 0)]
    )
    return np.r_[sets, (if_open + cumulative_flips[1:]) % 2][last_set_indices].astype(
        np.int32
    ), cumulative_flips.astype(np.int32)


def _find_row_boundaries(
    values: pa.Array, is_closed: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Return output row offsets, merging the lines between consecutive positions known to be outside quotes.

    Segments longer than ``max_bytes`` are left as individual lines.
    """
    segment_ids = np.cumsum(is_closed)
    segment_sizes = np.bincount(
        segment_ids, np.r_[pc.utf8_length(values).to_numpy(), 0]
    )
    is_complete = (
        (segment_ids > 0)
        & (segment_ids < segment_ids[-1])
        & (segment_sizes[segment_ids] <= max_bytes)
    )
    return np.flatnonzero(is_closed | ~is_complete).astype(np.int32)


def _scan_splits(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield complete records where their boundaries are known, and individual lines otherwise.

    Each row carries its split's cumulative transition before and after it.
    """
    current_split, transition = None, None
    for lines in _slice_batches_by_split(batches):
        if (
            batch_split := [lines[key][0].as_py() for key in _SPLIT_KEYS]
        ) != current_split:
            current_split = batch_split
            transition = (_UNSET, 0)
        sets, flips = _cumulative_transitions(lines, *transition)
        transition = sets[-1], flips[-1]
        boundaries = _find_row_boundaries(lines["value"], sets == flips, max_bytes)
        columns = {
            name: lines[name].take(boundaries[:-1])
            for name in (*_SPLIT_KEYS, "line_no")
        }
        line_groups = pa.ListArray.from_arrays(boundaries, lines["value"])
        columns["value"] = pc.binary_join(
            line_groups, pa.scalar("", line_groups.type.value_type)
        )
        for prefix, indices in (("earlier_", boundaries[:-1]), ("", boundaries[1:])):
            columns[f"{prefix}sets"] = pa.array(
                sets[indices], mask=sets[indices] == _UNSET
            )
            columns[f"{prefix}flips"] = flips[indices]
        yield pa.record_batch(columns)


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add ``starts_open`` and ``ends_open``: whether each line or assembled record starts or ends in a quoted field."""
    has_quote = """contains(value, '"')"""
    line_transitions_df = with_columns(
        lines,
        if_closed=f"{has_quote} AND value RLIKE {OPENS_FIELD_PATTERN}",
        if_open=f"NOT {has_quote} OR value RLIKE {_STAYS_OPEN_PATTERN}",
    )
    ship_library(lines.sparkSession)
    mapped_df = line_transitions_df.mapInArrow(
        partial(_scan_splits, max_bytes=MAX_RECORD_BYTES), _SCAN_SCHEMA
    )
    scanned_df = store(mapped_df, "csv-lines", codec=HIGH_COMPRESSION_CODEC)

    split_transitions_df = aggregate(
        scanned_df,
        _SPLIT_KEYS,
        sets="max_by(sets, line_no)",
        flips="max_by(flips, line_no)",
    )
    initial_state_expr = "lag((coalesce(sets, 0) + flips) % 2, 1, 0) OVER (PARTITION BY file ORDER BY split) AS entry"
    initial_states_df = store(
        _compose_transitions(split_transitions_df, "file", "split").selectExpr(
            *_SPLIT_KEYS, initial_state_expr
        ),
        "csv-splits",
    )
    return skew_safe_join(
        scanned_df, initial_states_df, _SPLIT_KEYS, "inner"
    ).selectExpr(
        *lines.columns,
        "(coalesce(earlier_sets, entry) + earlier_flips) % 2 = 1 AS starts_open",
        "(coalesce(sets, entry) + flips) % 2 = 1 AS ends_open",
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble :func:`with_line_numbers` output into records: ``file``, first ``line_no`` and raw bytes as ``value``.

    The lines must be in scan order, unshuffled. An unclosed quote is treated as a literal character.
    """
    states_df = _with_quote_states(lines)
    record_keys = ["file", "weight_before"]
    columns = ["file", "line_no", "value"]
    is_fragment = "(starts_open OR ends_open)"
    # Fragments of the same record are preceded by the same number of closing lines, so that count is the grouping key.
    fragments_df = with_group_position(
        states_df.filter(is_fragment),
        ["file"],
        ["split", "line_no"],
        weight="IF(ends_open, 0, 1)",
    )
    fragments_df = store(
        fragments_df.select(*record_keys, "split", "line_no", "value", "ends_open"),
        "csv-record-parts",
    )
    is_valid = f"NOT bool_and(ends_open) AND sum(length(value)) <= {MAX_RECORD_BYTES}"
    malformed_df = store(
        aggregate(
            fragments_df, record_keys, sound=is_valid, row_count="count(1)"
        ).filter("NOT sound"),
        "stray-quotes",
    )
    flagged_df = skew_safe_join(
        fragments_df, malformed_df, record_keys, "left", malformed_df
    )

    concat_expr = (
        f"array_join({collect_ordered_list('value', 'struct(split, line_no)')}, '')"
    )
    assembled_df = aggregate(
        flagged_df.filter("sound IS NULL"),
        record_keys,
        line_no="min_by(line_no, (split, line_no))",
        value=concat_expr,
    )
    standalone_df = (
        states_df.filter(f"NOT {is_fragment}")
        .select(columns)
        .union(flagged_df.filter("NOT sound").select(columns))
    )
    raw_value_expr = r"CAST(encode(btrim(value, '\r\n'), 'ISO-8859-1') AS string)"
    return with_columns(
        standalone_df.union(assembled_df.select(columns)), value=raw_value_expr
    )
