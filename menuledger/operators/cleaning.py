"""Standard cleaning rules for raw menu, sales and waste rows.

Each ``annotate_`` function returns one row per distinct raw row, containing the cleaned values as strings under the raw
column names, the ``raw`` values as JSON if there is a change to log, the number of ``copies``, the ``removal`` reason
if the row is rejected, and the ``new_name`` if it is renamed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from menuledger.functions.numbers import parse_exact, format_plain_decimal
from menuledger.functions.sql import first_matching_label
from menuledger.functions.text import clean_name
from menuledger.operators import bloom, loading
from menuledger.operators.frames import (
    ITEM_KEY,
    aggregate,
    apply_rules,
    with_columns,
    union_all,
)
from menuledger.operators.skew import is_broadcastable, skew_safe_join
from menuledger.workspace import store

_DECISION_COLUMNS = ("raw", "copies", "removal", "new_name")
_CHANGE_RULES = {
    "removed": {
        "when": "removal IS NOT NULL",
        "reason": "removal",
        "row_count": "copies",
    },
    "copies_removed": {
        "when": "removal IS NULL AND copies > 1",
        "reason": "'repeated_row'",
        "row_count": "copies - 1",
    },
    "renamed": {
        "when": "new_name IS NOT NULL",
        "reason": "'misspelt_name'",
        "row_count": "1L",
    },
}


def _distinct(rows: DataFrame) -> DataFrame:
    return with_columns(
        aggregate(rows, rows.columns, copies="count(1)"),
        raw=f"struct({', '.join(rows.columns)})",
    )


def _mark_single_copy(rows: DataFrame) -> DataFrame:
    return with_columns(rows, copies="1L", raw=f"struct({', '.join(rows.columns)})")


def _with_name_key(rows: DataFrame, name: str = "item_name") -> DataFrame:
    return with_columns(rows, name_key=f"xxhash64(site_id, {name})")


def _flag_possible_duplicates(order_lines: DataFrame) -> DataFrame:
    """Add a ``may_repeat`` flag marking possible duplicates, based on ``line_id`` only."""
    duplicate_ids_df = aggregate(order_lines, ["line_id"], copies="count(1)").filter(
        "copies > 1"
    )
    return bloom.flagged(
        order_lines, store(duplicate_ids_df, "repeated-ids"), "line_id", "may_repeat"
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate like :func:`_distinct`, but shuffle only the lines flagged ``may_repeat``."""
    unique_df, candidates_df = (
        lines.filter(condition).drop("may_repeat")
        for condition in ("NOT may_repeat", "may_repeat")
    )
    return _mark_single_copy(unique_df).unionByName(_distinct(candidates_df))


def _split_lines_for_shuffle(lines: DataFrame, names: DataFrame) -> list[DataFrame]:
    """Split off the lines that are definitely unique and not in ``names``, and materialize the rest for later steps."""
    flagged_df = bloom.flagged(
        _with_name_key(lines, clean_name("item_name")),
        _with_name_key(names),
        "name_key",
        "may_be_misspelt",
    )
    needs_shuffle = "(may_repeat OR may_be_misspelt)"
    passthrough_df, candidates_df = (
        flagged_df.filter(condition).select(*lines.columns)
        for condition in (f"NOT {needs_shuffle}", needs_shuffle)
    )
    return [
        _mark_single_copy(passthrough_df.drop("may_repeat")),
        store(candidates_df, "doubtful-lines"),
    ]


def _with_suggestions(
    lines: DataFrame, names: DataFrame, line_counts: DataFrame | None
) -> DataFrame:
    """Add each line's ``suggested_item``, if any. Only possible matches are shuffled."""
    if is_broadcastable(names):
        return skew_safe_join(lines, names, ITEM_KEY)
    unmatched_df, candidates_df = bloom.split_by_possible_match(
        _with_name_key(lines), _with_name_key(names), "name_key"
    )
    return union_all(
        [
            unmatched_df,
            skew_safe_join(candidates_df, names, ITEM_KEY, row_counts=line_counts),
        ]
    ).drop("name_key")


def _apply_cleaning_decisions(
    rows: DataFrame,
    raw_rows: DataFrame,
    removal: str,
    new_name: str = "NULL",
    **cleaned_columns: str,
) -> DataFrame:
    decisions_df = with_columns(
        rows,
        removal=removal,
        new_name=f"CAST(IF(removal IS NULL, {new_name}, NULL) AS string)",
    )
    raw_json_expr = (
        "IF(coalesce(removal, new_name) IS NOT NULL OR copies > 1, to_json(raw), NULL)"
    )
    return with_columns(decisions_df, raw=raw_json_expr, **cleaned_columns).select(
        *raw_rows.columns, *_DECISION_COLUMNS
    )


def deduplicate_menu_rows(menu_rows: DataFrame) -> DataFrame:
    """Deduplicate and parse menu rows, keeping each row's ``raw`` values and number of ``copies``."""
    return loading.parse_menu(_distinct(menu_rows))


def annotate_menu(
    menu_rows: DataFrame, deduplicated_df: DataFrame | None = None
) -> DataFrame:
    """Mark invalid rows and later duplicates of a name for removal. Blank categories are left for the venue to fill in.

    Pass ``deduplicated_df`` (from :func:`deduplicate_menu_rows`), if available, to avoid parsing the rows again.
    """
    return _apply_cleaning_decisions(
        loading.flag_duplicate_names(
            deduplicate_menu_rows(menu_rows)
            if deduplicated_df is None
            else deduplicated_df
        ),
        menu_rows,
        removal="drop_reason",
        category="IF(match_type = 'blank', NULL, category)",
        sell_price=format_plain_decimal("exact_price"),
        cost_per_unit=format_plain_decimal("exact_cost"),
    )


def annotate_sales(
    order_lines: DataFrame,
    suggestions: DataFrame,
    day_first: bool = False,
    line_counts: DataFrame | None = None,
) -> DataFrame:
    """Mark lines without a timestamp or a whole unit for removal, and replace misspelt names with their ``suggested_item``.

    Pass ``line_counts`` (the ``row_count`` per venue and cleaned name) to skip the scan that detects hot keys.
    """
    parse = partial(loading.parse_lines, day_first=day_first)
    lines = _flag_possible_duplicates(order_lines)
    names = suggestions.select(*ITEM_KEY, "suggested_item")
    *passthrough_dfs, candidates_df = (
        [lines] if is_broadcastable(names) else _split_lines_for_shuffle(lines, names)
    )
    return _apply_cleaning_decisions(
        union_all(
            [
                *map(parse, passthrough_dfs),
                _with_suggestions(
                    parse(_deduplicate_lines(candidates_df)), names, line_counts
                ),
            ]
        ),
        order_lines,
        removal=first_matching_label(loading.SALES_DROP_REASONS),
        new_name="suggested_item",
        item_name="coalesce(suggested_item, item_name)",
        order_datetime="CAST(order_time AS string)",
        qty="CAST(qty AS string)",
    )


def annotate_waste(waste_log: DataFrame, menu: DataFrame) -> DataFrame:
    """Mark waste records for removal if the item is not on the menu or the quantity is missing or not positive."""
    parsed_df = with_columns(
        _distinct(waste_log),
        item_name=clean_name("item_name"),
        portions=parse_exact("waste_qty"),
    )
    return _apply_cleaning_decisions(
        skew_safe_join(
            parsed_df,
            menu.select(*ITEM_KEY, "item_id"),
            ITEM_KEY,
            row_counts=loading.count_lines_by_name(waste_log),
        ),
        waste_log,
        removal=first_matching_label(
            {
                "not_on_menu": "item_id IS NULL",
                "bad_qty": "coalesce(portions, 0BD) <= 0BD",
            }
        ),
        waste_qty=format_plain_decimal("portions"),
    )


def select_clean_rows(annotated_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows not marked for removal, with the raw table's columns."""
    return annotated_df.filter("removal IS NULL").drop(*_DECISION_COLUMNS)


def to_raw_name_counts(name_counts: DataFrame) -> DataFrame:
    """Convert the per-name counts of cleaned order lines to the raw name count schema that the health check expects.

    Lines from :func:`select_clean_rows` have a cleaned name and at least one whole unit, so the counts are equivalent.
    """
    return name_counts.selectExpr(
        "site_id",
        "item_name AS written_name",
        "raw_lines",
        "bad_time_lines",
        "0L AS negative",
        "0L AS zero",
        "first_time AS earliest",
        "last_time AS latest",
    )


def change_log(annotated_df: DataFrame, source: str) -> DataFrame:
    """Return one row per ``change`` to a raw row, with its ``reason``, affected ``row_count`` and ``raw`` values."""
    changes_df = apply_rules(
        annotated_df.filter("raw IS NOT NULL"), _CHANGE_RULES, "change"
    )
    return changes_df.selectExpr(
        "site_id",
        f"'{source}' AS source",
        "change",
        "reason",
        "row_count",
        "new_name",
        "raw",
    )
