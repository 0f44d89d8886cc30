"""Pack documents into fixed-length training sequences.

Documents are tokenised once and split into pieces: full windows and a remainder. The planner receives only the
histogram of piece sizes. Each piece's sequence is then derived from its rank among pieces of the same size, and
only pieces that share a sequence are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.functions.sql import collect_ordered_list
from menuledger.llm.corpus import select_texts, low_footprint_settings
from menuledger.llm.packing_plan import PlacementRun, plan_runs
from menuledger.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from menuledger.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, ids_to_binary_array
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, size long, task long, rank_in_task long"
PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Lengths are rounded up to multiples of ``unit`` tokens, which adds half a unit of padding per piece on average.
    The least-squares fit combines up to ``depth`` pieces per sequence. A document shorter than the window is split
    only if its sequence's padding fraction would otherwise exceed ``max_padding``; a value of 1 disables this.
    """

    window: int = 2048
    unit: int = 8
    depth: int = 3
    max_padding: float = 0.02

    def __post_init__(self) -> None:
        if min(self.window, self.unit, self.depth) < 1 or self.window % self.unit:
            raise ValueError(
                "The window must be a positive multiple of the unit, and the depth at least 1"
            )

    @property
    def capacity(self) -> int:
        """The window length in units."""
        return self.window // self.unit


def _split_into_pieces(
    batches: Batches, vocabulary: Vocabulary, packing: PackingConfig
) -> Batches:
    counts_by_size = [0] * (packing.capacity + 1)
    for batch in slice_text_batches(batches):
        ids, offsets = vocabulary.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        n_pieces = -(-doc_tokens // packing.window)
        doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
        starts = (
            np.arange(len(doc_indices)) - sizes_to_offsets(n_pieces)[doc_indices]
        ) * packing.window
        bounds = np.append(offsets[doc_indices] + starts, len(ids))
        sizes = -(-np.diff(bounds) // packing.unit)
        ranks = []
        for size in sizes.tolist():
            ranks.append(counts_by_size[size])
            counts_by_size[size] += 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(bounds),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": ids_to_binary_array(ids, bounds),
                "size": sizes,
                "task": np.full(len(doc_indices), TaskContext.get().partitionId()),
                "rank_in_task": ranks,
            }
        )


def _count_pieces_per_task(pieces: DataFrame) -> DataFrame:
    """Count pieces per size and task, with the cumulative count for that size over all preceding tasks."""
    counts = aggregate(pieces, ["size", "task"], row_count="count(1)")
    return with_columns(
        counts,
        earlier="sum(row_count) OVER (PARTITION BY size ORDER BY task) - row_count",
    )


def _build_plan_table(counts: DataFrame, packing: PackingConfig) -> DataFrame:
    """Return the packing plan as a DataFrame. Its row count is bounded by capacity squared for any corpus size."""
    histogram = np.zeros(packing.capacity + 1, np.int64)
    for size, n_pieces in aggregate(
        counts, ["size"], n_pieces="sum(row_count)"
    ).collect():
        histogram[size] = n_pieces
    runs = np.array(
        plan_runs(histogram, packing.depth, packing.max_padding), np.int64
    ).reshape(-1, len(PlacementRun._fields))
    return counts.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, runs.T)))
    )


def _split_at_sequence_boundaries(
    placed_pieces: DataFrame, packing: PackingConfig
) -> DataFrame:
    """Split each piece that crosses a sequence boundary into two rows."""
    with_head_length = with_columns(
        placed_pieces,
        head=f"least(length, ({packing.capacity} - position % {packing.capacity}) * {packing.unit})",
    )
    parts = with_head_length.selectExpr(
        "*", "stack(2, 0, 0L, head, 1, head, length - head) AS (part, skipped, taken)"
    )
    return parts.filter("taken > 0").selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        f"substr(ids, CAST(skipped * {TOKEN_ID_DTYPE.itemsize} + 1 AS int), CAST(taken * {TOKEN_ID_DTYPE.itemsize} AS int)) AS ids",
        "doc_tokens",
        "sequence_id + part AS sequence_id",
        "position",
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece with its position in a sequence. Every token is in exactly one piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. They are stored in
    ``ids`` as little-endian 32-bit integers and placed at ``offset`` in ``sequence_id``. Sequences are numbered
    from 0 and filled without gaps. Null or empty text produces only the end token, and duplicate rows are each
    packed. Pieces of equal size are placed in input order.
    """
    split_fn = partial(_split_into_pieces, vocabulary=vocabulary, packing=packing)
    with low_footprint_settings(docs.sparkSession):
        pieces = store(
            map_batches(select_texts(docs), split_fn, _PIECE_SCHEMA), "pieces"
        )
        counts = store(_count_pieces_per_task(pieces), "piece-counts")
    join_keys = ["size", "task"]
    ranked = with_columns(
        skew_safe_join(pieces, counts.drop("row_count"), join_keys, "inner", counts),
        rank="earlier + rank_in_task",
    )
    with_runs = ranked.join(F.broadcast(_build_plan_table(counts, packing)), "size")
    with_runs = with_runs.filter("first_rank <= rank AND rank < end_rank")
    placed = with_columns(with_runs, position="position + (rank - first_rank) * stride")
    placed = with_columns(placed, sequence_id=f"position DIV {packing.capacity}")

    full_pieces = with_columns(placed.filter(f"size = {packing.capacity}"), offset="0L")
    partial_pieces = _split_at_sequence_boundaries(
        placed.filter(f"size < {packing.capacity}"), packing
    )
    partial_pieces = with_columns(
        partial_pieces,
        offset="sum(length) OVER (PARTITION BY sequence_id ORDER BY position) - length",
    )
    return full_pieces.select(PIECE_COLUMNS).union(partial_pieces.select(PIECE_COLUMNS))


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to the window, ``n_tokens``, ``doc_ids`` and ``offsets``."""
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        doc_ids=collect_ordered_list("doc_id", "offset"),
        offsets="sort_array(collect_list(offset))",
        ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
    )
    padding = f"unhex(repeat('{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}', CAST({window} - n_tokens AS int)))"
    return with_columns(sequences, ids=f"concat(ids, {padding})")
