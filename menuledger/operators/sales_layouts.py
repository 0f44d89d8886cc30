"""Infer the time, item, category, quantity and price columns of a sales file with an unknown schema.

Headers alone are unreliable: "Order No" is not a timestamp, and "Amount" may be a quantity or a price. Every value in
every column is therefore profiled, and roles are assigned jointly to maximize the total match score.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.functions.numbers import parse_amount
from menuledger.functions.sql import concat_matching_labels
from menuledger.functions.text import clean_name
from menuledger.functions.times import parse_time
from menuledger.operators.foreign_sales import (
    CHOSEN_COLUMNS,
    ROLE_KEYWORDS,
    ROLES,
    SNAKE_CASE_HEADER,
    STRICT_REQUIRED_ROLES,
)
from menuledger.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from menuledger.operators.skew import skew_safe_join
from menuledger.settings import DEFAULTS, Settings
from menuledger.sources.csv_records import field
from menuledger.workspace import ship_library

# Value predicate for each role. Any text matches item and category, so those roles also require a header keyword.
ROLE_VALUE_CONDITIONS = {
    "time": "time IS NOT NULL",
    "item": "time IS NULL AND number IS NULL",
    "category": "time IS NULL AND number IS NULL",
    "qty": "number = floor(number)",
    "price": "number IS NOT NULL",
}
KEYWORD_REQUIRED_ROLES = ("item", "category")
STANDARD_NAMES = {
    "time": "order_datetime",
    "item": "item_name",
    "category": "category",
    "qty": "qty",
    "price": "price",
}
_UNASSIGNED_POSITION = 2**31 - 1


def profile_columns(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute ``n_values``, ``n_distinct`` and the ``n_<role>`` match counts per file and column ``position``.

    Values are deduplicated before parsing, so each distinct value in a column is parsed once.
    """
    cells = records.filter("kept").selectExpr(
        "file_id", "posexplode(fields) AS (place, raw)"
    )
    values = cells.selectExpr(
        "file_id", "place + 1 AS position", f"{clean_name('raw')} AS value"
    ).filter("value <> ''")
    value_counts = aggregate(values, values.columns, repeats="count(1)")
    parsed = with_columns_no_pushdown(
        value_counts,
        time=parse_time("value", settings.day_first),
        number=parse_amount("value"),
    )
    match_count_exprs = {
        f"n_{role}": f"sum(IF({condition}, repeats, 0))"
        for role, condition in ROLE_VALUE_CONDITIONS.items()
    }
    return aggregate(
        parsed,
        ["file_id", "position"],
        n_values="sum(repeats)",
        n_distinct="count(1)",
        **match_count_exprs,
    )


def _role_score_expr(role: str) -> str:
    """Return a SQL expression for a column's role score multiplied by ``n_values``, or null if it is ineligible."""
    keyword_pattern = "|".join(
        keyword
        for keywords_by_role in ROLE_KEYWORDS.values()
        for keyword in keywords_by_role[role]
    )
    header_bonus = f"IF(name RLIKE '{keyword_pattern}', n_values, {'NULL' if role in KEYWORD_REQUIRED_ROLES else 0})"
    # Item columns have higher cardinality than category columns.
    cardinality_bonus = "n_distinct" if role == "item" else "0"
    return f"IF(2 * n_{role} > n_values, n_{role} + {header_bonus} + {cardinality_bonus}, NULL)"


def best_assignment(columns: Sequence[Mapping]) -> list[int | None]:
    """Return the column position for each role that maximizes the exact total score.

    Uses dynamic programming over the columns, keeping the best assignment for each subset of roles.
    Ties go to the leftmost column, in role order.
    """
    best_by_roles = {frozenset(): (Fraction(0), (_UNASSIGNED_POSITION,) * len(ROLES))}
    for column in columns:
        for assigned_roles, (cost, positions) in list(best_by_roles.items()):
            for role, score in enumerate(column["points"]):
                if score and role not in assigned_roles:
                    new_positions = (
                        *positions[:role],
                        column["position"],
                        *positions[role + 1 :],
                    )
                    candidate = (
                        cost - Fraction(score, column["n_values"]),
                        new_positions,
                    )
                    best_by_roles[assigned_roles | {role}] = min(
                        candidate, best_by_roles.get(assigned_roles | {role}, candidate)
                    )
    return [
        None if position == _UNASSIGNED_POSITION else position
        for position in min(best_by_roles.values())[1]
    ]


def detect_layouts(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Infer each file's ``<role>_position``, ``<role>_column`` and ``missing_roles`` from its tokenized records."""
    files = records.filter("place = 0").selectExpr(
        "file_id",
        "site_id",
        "file_name",
        "header",
        f"{SNAKE_CASE_HEADER} AS header_names",
    )
    column_names = files.selectExpr(
        "file_id", "posexplode(header_names) AS (place, name)"
    ).filter("NOT endswith(name, '_id')")
    columns = with_columns(column_names, position="place + 1").join(
        profile_columns(records, settings), ["file_id", "position"]
    )
    scored = with_columns(
        columns, points=f"array({', '.join(map(_role_score_expr, ROLES))})"
    )
    candidates = aggregate(
        scored, ["file_id"], columns="collect_list(struct(position, n_values, points))"
    )

    ship_library(records.sparkSession)
    assignments = candidates.select(
        "file_id",
        F.udf(best_assignment, "array<int>", useArrow=True)("columns").alias("best"),
    )
    position_exprs = {f"{role}_position": f"best[{i}]" for i, role in enumerate(ROLES)}
    missing_roles_expr = concat_matching_labels(
        {role: f"{role}_position IS NULL" for role in STRICT_REQUIRED_ROLES}
    )
    with_positions = with_columns(
        files.join(assignments, "file_id", "left"), **position_exprs
    )
    return with_positions.selectExpr(
        "* EXCEPT (header_names, best)",
        *CHOSEN_COLUMNS,
        f"{missing_roles_expr} AS missing_roles",
    )


def standardize_records(
    records: DataFrame, layouts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map raw fields to the standard column names, dropping files with missing roles and rows with invalid times."""
    valid_layouts = layouts.filter("missing_roles = ''").select(
        "file_id", *[f"{role}_position" for role in ROLES]
    )
    field_exprs = [
        f"{field(f'{role}_position')} AS {name}"
        for role, name in STANDARD_NAMES.items()
    ]
    with_positions = skew_safe_join(
        records.filter("kept"), valid_layouts, ["file_id"], "inner"
    )
    standardized = with_positions.selectExpr(
        "file_id", "record_no", "site_id", *field_exprs
    )
    with_order_time = with_columns_no_pushdown(
        standardized, order_time=parse_time("order_datetime", settings.day_first)
    )
    return with_order_time.filter("order_time IS NOT NULL").drop("order_time")
