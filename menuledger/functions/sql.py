"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal


def literal(value: str | float | Decimal | bool | None) -> str:
    """Render a Python value as a SQL literal. Numbers become exact decimals; strings are escaped."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Escape ${...} to prevent Spark's variable substitution from the session config.
        return "'" + escaped.replace("${", "$\\u007B") + "'"
    return format(Decimal(str(value)), "f")


def literals(values: Iterable[str | float]) -> str:
    """Render values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    return case_when(
        ((condition, literal(label)) for label, condition in conditions.items()),
        literal(otherwise),
    )


def label_array(conditions: Mapping[str, str]) -> str:
    """Build an array with one element per label: the label if its condition is true, otherwise null."""
    elements = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array({elements})"


def concat_matching_labels(conditions: Mapping[str, str], separator: str = ",") -> str:
    """Concatenate, in order, all labels whose condition is true. The result is an empty string if none match."""
    return f"array_join({label_array(conditions)}, {literal(separator)})"


def collect_ordered_list(value: str, order_by: str, where: str = "TRUE") -> str:
    """Build an aggregate that collects values from rows matching ``where`` into an array sorted by ``order_by``."""
    entry = f"named_struct('position', {order_by}, 'value', {value})"
    return f"sort_array(collect_list(IF({where}, {entry}, NULL))).value"
