"""Row-by-row reference implementations in exact arithmetic, used to verify the Spark operators."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from fractions import Fraction
from typing import Any

_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def trim(text: str | None) -> str:
    return (text or "").strip(_WHITESPACE)


def number(text: str | None) -> Fraction | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trim(text), re.ASCII):
        return None
    value = Fraction(trim(text))
    return value if abs(value) < 10**9 else None


def parse_timestamp(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?:[ T](\d\d):(\d\d)(?::(\d\d))?)?",
        trim(text),
        re.ASCII,
    )
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y") if match else ():
        try:
            hour, minute, second = (int(part or 0) for part in match.groups()[1:])
            return datetime.strptime(match[1], date_format).replace(
                hour=hour, minute=minute, second=second
            )
        except ValueError:
            continue
    return None


def ratio(numerator: Fraction, denominator: Fraction) -> Fraction:
    return Fraction(numerator) / denominator if denominator > 0 else Fraction(0)


def quantile(values: Iterable[Fraction], q: str) -> Fraction:
    sorted_values = sorted(values)
    position = Fraction(q) * (len(sorted_values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (position % 1) * (high - low)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def bounded_edit_distance(a: str, b: str, max_distance: int) -> int | None:
    """Return the edit distance, or None if it exceeds ``max_distance``.

    The common prefix and suffix do not affect the distance, so they are stripped first.
    """
    if abs(len(a) - len(b)) > max_distance:
        return None
    for _ in range(2):
        prefix_length = next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_length:][::-1], b[prefix_length:][::-1]
    distance = edit_distance(a, b)
    return distance if distance <= max_distance else None


def group_rows(rows: Iterable[dict], *keys: str) -> dict[Any, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def components(nodes: Sequence[Any], has_edge: Callable[[Any, Any], bool]) -> list[set]:
    groups: list[set] = []
    for node in nodes:
        adjacent_groups = [
            group for group in groups if any(has_edge(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {node}.union(*adjacent_groups)
        ]
    return groups


def to_exact_items(performance_rows: Iterable[dict]) -> list[dict]:
    """Convert the decimals in item performance rows to fractions and recompute the margins exactly."""
    decimal_columns = (
        "sell_price",
        "cost_per_unit",
        "gp_per_unit",
        "waste_qty",
        "waste_cost",
        "revenue",
        "gross_profit",
        "gp_after_waste",
    )
    items = [
        {**row, **{name: Fraction(row[name]) for name in decimal_columns}}
        for row in performance_rows
    ]
    for item in items:
        item["gp_pct"] = ratio(item["gp_per_unit"], item["sell_price"])
        item["gp_pct_after_waste"] = ratio(item["gp_after_waste"], item["revenue"])
    return items


def aggregate_margin(items: Sequence[dict]) -> Fraction:
    return ratio(
        sum(item["gp_after_waste"] for item in items),
        sum(item["revenue"] for item in items),
    )
