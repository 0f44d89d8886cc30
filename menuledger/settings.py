"""Configuration settings for an analysis run."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Business assumptions. Changes are expressed as fractions: 0.08 is an 8% increase."""

    # Quantile thresholds for "high" volume and margin on large menus. Small menus use fixed, stricter quantiles.
    volume_quantile: float = 0.5
    margin_quantile: float = 0.5

    # Price elasticity of demand. At -1, a 1% price increase reduces units sold by about 1%.
    elasticity: float = -1.0

    # Parameters for the four standard scenarios.
    premium_price_change: float = 0.08
    puzzle_price_change: float = -0.10
    mains_price_change: float = 0.05
    cost_inflation: float = 0.05

    # A category is a main course if its name contains one of these keywords (case-insensitive).
    mains_keywords: tuple[str, ...] = ("main",)

    # Assumed hours worked per employee over the period covered by the data.
    hours_per_employee: float = 1920

    # Parse 03/09/2024 as 3 September rather than 9 March.
    day_first: bool = False

    # Additional CSV header aliases by file type, such as {"menu": {"Dish": "item_name"}}.
    header_aliases: dict[str, dict[str, str]] = field(default_factory=dict)

    # Partition the output by venue. Convenient for a few venues; for millions, unpartitioned output is far cheaper.
    folder_per_venue: bool = False

    # Number of venue bucket partitions in a newly created table. Reading one venue scans a single bucket.
    venue_buckets: int = 8

    # Reporting period shown in briefs. Defaults to the sales date range.
    period_label: str | None = None
    default_currency: str = "GBP"

    def __post_init__(self) -> None:
        for name in ("volume_quantile", "margin_quantile"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must be between 0 and 1")
        for name in (
            "premium_price_change",
            "puzzle_price_change",
            "mains_price_change",
            "cost_inflation",
        ):
            if getattr(self, name) <= -1:
                raise ValueError(f"{name} must be above -1")
        for name in ("hours_per_employee", "venue_buckets"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if isinstance(self.mains_keywords, str):
            raise ValueError("mains_keywords must be a list of words")

    @classmethod
    def from_json(cls, path: str) -> Settings:
        """Load settings from a local JSON file. Missing keys use their defaults; unknown keys raise ``ValueError``."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = sorted(set(config) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )


DEFAULTS = Settings()
