"""Human-readable data quality caveats to accompany each venue's results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.sql import concat_matching_labels, literals
from menuledger.operators.frames import SITE_KEY, join_site_metrics
from menuledger.plans.analysis import Analysis

# The message for each reliability penalty, quality profile note and reconciliation failure.
NOTES = {
    "few_lines": "There are few sales, so figures for single dishes are noisy.",
    "few_days": "Less than half a year is covered, so the season may colour the results.",
    "date_gaps": "Some days between the first and the last sale have no sales.",
    "no_menu": "No usable menu was supplied.",
    "no_waste": "No waste could be costed, so profit after waste is overstated.",
    "no_staff": "No staff roster was supplied.",
    "no_bookings": "No bookings were supplied.",
    "no_sales": "No till line could be loaded.",
    "missing_price": "Menu rows without a readable price or cost were left out.",
    "nonpositive_price": "Some dishes are priced at zero or less.",
    "nonpositive_qty": "Till lines without a positive quantity, such as returns, were left out.",
    "high_price": "Some prices are far above the rest of the menu and may be slips.",
    "units_mismatch": "The headline units differ from the sum of the menu sections.",
    "revenue_mismatch": "The headline revenue differs from the sum of the menu sections.",
}


def build_data_notes(analysis: Analysis) -> DataFrame:
    """Return one row per venue and applicable ``note``, with ``position`` giving the display order."""
    venues = join_site_metrics(
        analysis.venues.select(SITE_KEY),
        analysis.reliability,
        analysis.quality_profile.select("site_id", "notes"),
        analysis.reconciliation,
    )
    mismatches = concat_matching_labels(
        {name: name for name in ("units_mismatch", "revenue_mismatch")}
    )
    applicable_codes = f"array_intersect(array({literals(NOTES)}), split(concat_ws(',', reasons, notes, {mismatches}), ','))"
    message_map = f"map({literals(text for entry in NOTES.items() for text in entry)})"
    reasons = venues.selectExpr(
        "site_id", f"posexplode({applicable_codes}) AS (position, reason)"
    )
    return reasons.selectExpr("site_id", "position", f"{message_map}[reason] AS note")
