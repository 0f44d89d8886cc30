"""Fuzzy matching of misspelled dish names without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.operators.components import connected_components
from menuledger.operators.frames import ITEM_KEY, aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store

MAX_EDIT_DISTANCE = 2
# Shorter names that differ by one letter, such as 'Beer' and 'Beef', are different dishes.
MIN_FUZZY_LENGTH = 8


def _segment_key(
    name_col: str, menu_name_length: str, num_segments: int, shift: str = "0"
) -> str:
    """Build the join key for a ``segment`` of a menu name of the given length, read from ``name_col`` at offset ``shift``."""
    start, end = (
        f"(({menu_name_length}) * ({index}) DIV {num_segments})"
        for index in ("segment", "segment + 1")
    )
    substring = f"substr({name_col}, CAST({start} + {shift} + 1 AS int), CAST({end} - {start} AS int))"
    return f"xxhash64({menu_name_length}, segment, {substring})"


def _segment_probes(max_edits: int) -> str:
    """Enumerate the possible alignments of an unedited menu name segment in a name ``extra`` characters longer."""
    offsets = range(-max_edits, max_edits + 1)
    probes = [
        f"named_struct('extra', {length_diff}, 'segment', {segment}, 'shift', {shift})"
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(shift - length_diff) <= max_edits - segment
    ]
    return f"inline(array({', '.join(probes)}))"


def suggest_menu_matches(
    name_agg: DataFrame, menu: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the venue's closest dish within ``max_edits`` for each sold name not on the menu, ignoring case.

    Each menu name is split into ``max_edits + 1`` segments, at least one of which must be unedited (Li et al.,
    "Pass-Join", 2011). Joining on segments therefore finds every match, and edit distance is computed only for
    those candidates.
    """
    num_segments = max_edits + 1
    unmatched = name_agg.filter("line_count > 0 AND item_name <> ''").join(
        menu, ITEM_KEY, "left_anti"
    )
    normalized = unmatched.selectExpr(
        *ITEM_KEY, "line_count", "units_sold AS units", "lower(item_name) AS typed"
    )
    probes = with_columns(
        normalized.selectExpr("*", _segment_probes(max_edits)),
        piece=_segment_key("typed", "length(typed) - extra", num_segments, "shift"),
    )
    dishes = menu.selectExpr(
        "site_id", "item_name AS dish", "lower(item_name) AS listed", "sell_price"
    )
    menu_segments = with_columns(
        with_columns(dishes, segment=f"explode(sequence(0, {max_edits}))"),
        piece=_segment_key("listed", "length(listed)", num_segments),
    )
    candidates = probes.join(menu_segments, ["site_id", "piece"], "left")
    best_matches = aggregate(
        with_columns(candidates, distance=f"levenshtein(typed, listed, {max_edits})"),
        [*ITEM_KEY, "line_count", "units"],
        best="min(IF(distance >= 0, struct(distance, dish, sell_price), NULL))",
    )
    return best_matches.selectExpr(
        *ITEM_KEY,
        "line_count",
        "units",
        "best.dish AS suggested_item",
        "best.distance AS distance",
        "units * best.sell_price AS recoverable_revenue",
    )


def _single_edit_edges(spellings: DataFrame, min_length: int) -> DataFrame:
    """Return enough edges (``a``, ``b``) between node IDs to connect all spellings that are one edit apart.

    Each spelling generates a wildcard pattern for every substitution and insertion position. Spellings that
    share a pattern are all within one edit, so linking each to the smallest node ID among them is sufficient.
    """
    edit_positions = spellings.filter(f"length(spelling) >= {min_length}").selectExpr(
        "node", "spelling", "explode(sequence(0, 2 * length(spelling))) AS slot"
    )
    prefix = "substr(spelling, 1, shiftright(slot, 1))"
    suffix = "substr(spelling, shiftright(slot + 1, 1) + 1)"
    # Two hashes form a 128-bit fingerprint, so no text is shuffled regardless of name length.
    patterns = edit_positions.selectExpr(
        "node",
        f"xxhash64({prefix}, {suffix}) AS pattern",
        f"xxhash64(1, {suffix}, {prefix}) AS pattern_check",
    )
    keys = ["pattern", "pattern_check"]
    shared_patterns = store(
        aggregate(patterns, keys, row_count="count(1)").filter("row_count > 1"),
        "shared-patterns",
    )
    # At most one spelling per Unicode character shares a pattern, which bounds the window partition size.
    return patterns.join(shared_patterns, keys, "left_semi").selectExpr(
        "node AS a", f"min(node) OVER (PARTITION BY {', '.join(keys)}) AS b"
    )


def cluster_dish_names(
    menu: DataFrame, min_length: int = MIN_FUZZY_LENGTH
) -> DataFrame:
    """Cluster names across all menus that are transitively connected by case changes and single edits.

    Each cluster's canonical name is the one used by the most venues.
    """
    name_counts = aggregate(menu, ["item_name"], site_count="count(1)")
    names = store(
        with_columns(
            name_counts, spelling="lower(item_name)", node="unhex(md5(spelling))"
        ),
        "names",
    )
    components = connected_components(
        _single_edit_edges(names.select("node", "spelling").distinct(), min_length)
    )
    clustered = with_columns(
        names.join(components, "node", "left"), component="coalesce(component, node)"
    )
    clusters = aggregate(
        clustered,
        ["component"],
        canonical_name="min_by(item_name, struct(-site_count, item_name))",
        row_count="count(1)",
    )
    canonicalized = skew_safe_join(
        clustered, clusters, ["component"], "inner", clusters
    )
    return canonicalized.selectExpr(
        "item_name", "site_count", "canonical_name", "row_count AS cluster_size"
    )
