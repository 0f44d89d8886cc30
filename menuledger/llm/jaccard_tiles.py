"""Partition a set-similarity self-join into tiles of bounded size and join each tile using a prefix tree.

Candidates come from prefix filtering: under a global element order, similar sets share an element in their prefixes.
An element's *leader* is the lowest-numbered set containing it, and a set is assigned to the *group* of each leader in
its prefix. Near-duplicates mostly share leaders, so a set is replicated a few times rather than once per prefix
element. A pair is compared only in its lowest common group, so each link (similar pair) is found exactly once.

Large groups are split into slices, and each pair of slices is a tile. For each set, a tile emits a link count and one
edge to its local component root; the pairs themselves are never shuffled.

Counting every link in a large group requires all of its tiles. Computing only the components requires far fewer: the
group is first joined against a single slice, and members connected by that pass need not be compared with each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.llm.prefix_tree import OrderedSets
from menuledger.llm.tasks import Batches, map_batches, sizes_to_offsets
from menuledger.operators.components import connected_components
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store, stored

# Target number of elements per slice. Each set counts as its own elements plus a fixed overhead of 1/256 of a slice.
SLICE_ELEMENTS = 1 << 20
_SETS_PER_SLICE = 256
_TILE_KEYS = ["leader", "stored_slice", "probing_slice"]
_LINK_SCHEMA = "set_no long, root long, linked_docs long"
_ROWS_PER_BATCH = 10_000


class _TileMember(NamedTuple):
    leader: int
    stored_slice: int
    probing_slice: int
    slice: int
    set_no: int
    n_shingles: int
    copies: int
    leaders: np.ndarray
    elements: np.ndarray
    frequencies: np.ndarray


def _assign_candidate_groups(
    sets: DataFrame, threshold: Fraction, slice_elements: int
) -> DataFrame:
    """Assign each set to every ``leader`` group in which it has enough shared elements to link with the smallest set.

    A ``party`` is a subgroup whose members need not be compared with each other. Initially, it consists of the sets
    that have the same lowest group, where they are compared instead.
    """
    members = sets.selectExpr(
        "set_no",
        "n_shingles",
        "n_elements",
        "commonness",
        f"n_elements + {slice_elements // _SETS_PER_SLICE} AS weight",
        "array_min(leaders) AS first_group",
        "explode(leaders) AS leader",
    )
    groups = aggregate(
        members, ["leader"], smallest="min(n_shingles)", row_count="count(1)"
    ).filter("row_count > 1")
    min_union_size = "(n_shingles + smallest - n_elements)"
    can_reach_threshold = f"n_elements * {threshold.denominator}L >= {min_union_size} * {threshold.numerator}"
    candidates = skew_safe_join(members, groups, ["leader"], "inner", groups).filter(
        can_reach_threshold
    )
    return candidates.selectExpr(
        "set_no",
        "leader",
        "weight",
        "commonness",
        "nullif(first_group, leader) AS party",
    )


def _assign_slices(members: DataFrame, slice_elements: int) -> DataFrame:
    """Assign each member to a ``slice`` of its group by hash.

    The largest ``party`` (``visitors``) takes the last slices, after the ``resident_slices`` of all other members.
    The hub, which has the most common shingles and is therefore the likeliest match for near-duplicates, is placed
    in the first slice of its range.
    """
    subgroups = aggregate(
        members,
        ["leader", "party"],
        weight="sum(weight)",
        hub="max(struct(commonness, set_no))",
        row_count="count(1)",
    )
    max_subgroup_weight = "max(IF(party IS NULL, 0, weight))"
    groups = aggregate(
        subgroups,
        ["leader"],
        visitors="max_by(party, IF(party IS NULL, NULL, struct(weight, party)))",
        resident_slices=f"ceil((sum(weight) - {max_subgroup_weight}) / {slice_elements})",
        visitor_slices=f"ceil({max_subgroup_weight} / {slice_elements})",
        hub_no="max(hub).set_no",
        row_count="sum(row_count)",
    ).filter("row_count > 1 AND resident_slices > 0")
    slice_hash = "xxhash64(set_no) ^ xxhash64(hub_no)"
    return with_columns(
        skew_safe_join(members, groups, ["leader"], "inner"),
        slice=f"IF(party = visitors, resident_slices + pmod({slice_hash}, visitor_slices), pmod({slice_hash}, resident_slices))",
    )


def _iter_members(batches: Batches) -> Iterator[_TileMember]:
    for batch in batches:
        columns = []
        for column in map(batch.column, _TileMember._fields):
            if pa.types.is_list(column.type):
                columns.append(
                    np.split(
                        column.flatten().to_numpy(),
                        np.cumsum(column.value_lengths())[:-1],
                    )
                )
            else:
                columns.append(column.to_pylist())
        yield from map(_TileMember._make, zip(*columns))


def _paths(tile: list[_TileMember]) -> list[np.ndarray]:
    """Return each member's elements that occur at least twice in the tile, as dense ranks in the global order."""
    elements = np.concatenate([member.elements for member in tile])
    _, first_indices, inverse, counts = np.unique(
        elements, return_index=True, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(counts > 1)
    frequencies = np.concatenate([member.frequencies for member in tile])[
        first_indices[shared_indices]
    ]
    ranks = np.full(len(counts), -1)
    ranks[shared_indices[np.argsort(frequencies, kind="stable")]] = np.arange(
        len(shared_indices)
    )
    paths = np.split(
        ranks[inverse],
        sizes_to_offsets([len(member.elements) for member in tile])[1:-1],
    )
    return [path[path >= 0] for path in paths]


def _find_similar_pairs(
    tile: list[_TileMember], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield this tile's links as (member index, neighbour indices). Members of ``stored_slice`` come first."""
    sets = OrderedSets(
        _paths(tile), np.array([member.n_shingles for member in tile]), threshold
    )
    probe_mask = np.array([member.slice == member.probing_slice for member in tile])
    indices_by_group = defaultdict(list)
    stored_by_lower_groups = defaultdict(list)
    for idx, member in enumerate(tile):
        lower_groups = frozenset(
            member.leaders[member.leaders < member.leader].tolist()
        )
        for group in lower_groups:
            indices_by_group[group].append(idx)
        if member.slice == member.stored_slice:
            stored_by_lower_groups[lower_groups].append(idx)
    for lower_groups, stored_indices in stored_by_lower_groups.items():
        candidate_mask = probe_mask.copy()
        for group in lower_groups:
            candidate_mask[indices_by_group[group]] = False
        yield from sets.links(np.array(stored_indices), np.flatnonzero(candidate_mask))


def _join_tile(tile: list[_TileMember], threshold: Fraction) -> np.ndarray:
    """Return rows of (set number, component root, linked document count), all computed within this tile."""
    set_nos, copies = np.array([(member.set_no, member.copies) for member in tile]).T
    roots = np.arange(len(tile))
    linked_docs = np.zeros(len(tile), np.int64)
    for idx, neighbours in _find_similar_pairs(tile, threshold):
        linked_docs[idx] += copies[neighbours].sum()
        linked_docs[neighbours] += copies[idx]
        if (roots[neighbours] != roots[idx]).any():
            roots_to_merge = np.append(roots[neighbours], roots[idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.column_stack([set_nos, set_nos[roots], linked_docs])[linked_docs > 0]


def _join_tiles(batches: Batches, threshold: Fraction) -> Batches:
    buffer, buffer_size = [], 0
    for _, members in groupby(
        _iter_members(batches), lambda member: member[: len(_TILE_KEYS)]
    ):
        buffer.append(_join_tile(list(members), threshold))
        buffer_size += len(buffer[-1]) + 1
        if buffer_size >= _ROWS_PER_BATCH:
            yield _to_link_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _to_link_batch(buffer)


def _to_link_batch(tile_results: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.concatenate(tile_results).T), ["set_no", "root", "linked_docs"]
    )


def _join_slices(
    sets: DataFrame, sliced: DataFrame, num_slices_expr: str, threshold: Fraction
) -> DataFrame:
    """Join each member's slice with the first N slices of its group, where N is given by ``num_slices_expr``."""
    assignment_expr = "struct(leader, least(slice, partner) AS stored_slice, greatest(slice, partner) AS probing_slice, slice)"
    slice_pairs = with_columns(
        sliced, partner=f"explode(sequence(0, {num_slices_expr} - 1))"
    )
    with stored(
        aggregate(slice_pairs, ["set_no"], seats=f"collect_list({assignment_expr})"),
        "tile-seats",
    ) as tile_assignments:
        members = (
            sets.join(tile_assignments, "set_no")
            .selectExpr("* EXCEPT (seats)", "inline(seats)")
            .select(*_TileMember._fields)
        )
        num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Range partitioning on a hash balances whole tiles better than hash partitioning, and spreads out a group's tiles.
        partitioned = members.repartitionByRange(
            num_partitions, F.xxhash64(*_TILE_KEYS)
        ).sortWithinPartitions(*_TILE_KEYS, "slice", "set_no")
        return store(
            map_batches(
                partitioned, partial(_join_tiles, threshold=threshold), _LINK_SCHEMA
            ),
            "links",
        )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``set_no`` in the output of :func:`link_sets`."""
    return connected_components(links.selectExpr("set_no AS a", "root AS b")).toDF(
        "set_no", "component"
    )


def link_sets(
    sets: DataFrame,
    threshold: Fraction,
    slice_elements: int = SLICE_ELEMENTS,
    every_link: bool = True,
) -> DataFrame:
    """Return ``set_no``, a connected ``root`` and the ``linked_docs`` count for each set and tile in which it has links.

    ``sets`` has one row per ``set_no`` with ``n_shingles``, ``copies``, the ``leaders`` of its prefix, its
    ``n_elements`` shared ``elements`` and their ``frequencies`` (sorted by frequency, then by element), and
    ``commonness``. If ``every_link`` is false, the components are the same but the counts are not meaningful.
    """
    all_slices = "resident_slices + visitor_slices"
    required_slices = f"IF(slice < resident_slices, {all_slices}, resident_slices)"
    with stored(
        _assign_candidate_groups(sets, threshold, slice_elements), "memberships"
    ) as members:
        sliced = _assign_slices(members, slice_elements)
        large_group_members = sliced.filter("resident_slices > 1")
        if every_link or large_group_members.isEmpty():
            return _join_slices(sets, sliced, required_slices, threshold)
        hub_links = _join_slices(
            sets, large_group_members, f"IF(slice = 0, {all_slices}, 1)", threshold
        )
        # Sets that are already connected share a `party`. Negative ids avoid collisions with the existing ones.
        with_components = members.join(
            find_connected_components(hub_links), "set_no", "left"
        )
        resliced = _assign_slices(
            with_columns(with_components, party="coalesce(-1 - component, party)"),
            slice_elements,
        )
        return hub_links.union(_join_slices(sets, resliced, required_slices, threshold))
