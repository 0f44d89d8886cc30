"""Sequence packing places every token exactly once, leaves no gaps and needs little padding."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from menuledger.llm import packing_plan, queries
from menuledger.llm.packing import (
    PIECE_COLUMNS,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from menuledger.llm.packing_plan import (
    enumerate_exact_fills,
    non_negative_least_squares,
    plan_runs,
)
from menuledger.llm.tokens import Vocabulary, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_rows,
    token_ids,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path(), end_id=1)


def validate_sequence_lengths(pieces, window):
    """Assert that sequences have consecutive IDs, have no gaps and fit the window, then return their lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return list(sequence_lengths.values())


def test_exact_fills_include_all_combinations_up_to_max_depth():
    sizes = range(12, 0, -1)
    expected = {
        fill
        for depth in (1, 2, 3)
        for fill in combinations_with_replacement(sizes, depth)
        if sum(fill) == 12
    }
    assert sorted(enumerate_exact_fills(12, 3, 12)) == sorted(expected)


@pytest.mark.parametrize("seed", range(20))
def test_nnls_matches_exhaustive_search_over_supports(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (5, 7)).astype(float)
    target = rng.normal(3, 4, 5)
    min_squared_error = target @ target
    for support in (
        list(columns) for n in range(1, 6) for columns in combinations(range(7), n)
    ):
        x = np.linalg.lstsq(matrix[:, support], target)[0]
        if (x >= 0).all():
            min_squared_error = min(
                min_squared_error, ((matrix[:, support] @ x - target) ** 2).sum()
            )
    solution = non_negative_least_squares(matrix, target)
    assert (solution >= 0).all()
    assert ((matrix @ solution - target) ** 2).sum() == pytest.approx(
        min_squared_error, abs=1e-8
    )


def test_nnls_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([5, 3, 2, 4, 3, 3] * 1000, minlength=11)
    assert (+packing_plan._best_fit_layouts(histogram)).total() == 2100
    runs = plan_runs(histogram, depth=3, max_padding=1)
    assert (
        max(
            run.position + (run.end_rank - run.first_rank - 1) * run.stride
            for run in runs
        )
        // 10
        + 1
        == 2000
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=16),
    st.integers(1, 4),
    st.sampled_from([0, 0.1, 1]),
)
def test_plan_places_every_piece_without_overlap(counts, depth, max_padding):
    ranks_by_size = defaultdict(list)
    unit_occupancy = Counter()
    for run in plan_runs(np.array([0, *counts]), depth, max_padding):
        for rank in range(run.first_rank, run.end_rank):
            position = run.position + (rank - run.first_rank) * run.stride
            ranks_by_size[run.size].append(rank)
            unit_occupancy.update(range(position, position + run.size))
            assert max_padding < 1 or position % len(counts) + run.size <= len(counts)
    assert [sorted(ranks_by_size[size]) for size in range(1, len(counts) + 1)] == [
        list(range(count)) for count in counts
    ]
    assert set(unit_occupancy.values()) <= {1}


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = (
        1e10 * np.random.default_rng(1).dirichlet(np.linspace(3, 1, 257))
    ).astype(np.int64)
    histogram[0] = 0
    runs = plan_runs(histogram, depth=3, max_padding=0.02)
    assert len(runs) < 5000
    assert sum(run.end_rank - run.first_rank for run in runs) == histogram.sum()


def test_query_packs_every_token_once_with_little_padding(spark, sample_folder):
    expected = {
        row["doc_id"]: [*token_ids(row["text"]), 1]
        for row in read_sample_rows(sample_folder)
    }
    pieces = sorted(queries.packed_pieces(spark, sample_folder).collect())
    packed_token_counts = defaultdict(int)
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert np.mean(validate_sequence_lengths(pieces, 2048)) > 0.99 * 2048


@pytest.mark.parametrize(("max_padding", "n_sequences"), [(1, 40), (0.02, 25)])
def test_documents_are_split_only_when_max_padding_is_exceeded(
    cluster, vocabulary, max_padding, n_sequences
):
    docs = documents(cluster, [(doc_id, " a" * 38) for doc_id in range(40)])
    pieces = pack_documents(
        docs, vocabulary, PackingConfig(window=64, max_padding=max_padding)
    ).collect()
    assert len(validate_sequence_lengths(pieces, 64)) == n_sequences
    assert (
        b"".join(piece.ids for piece in sorted(pieces))
        == np.array([*token_ids(" a" * 38), 1] * 40, "<u4").tobytes()
    )


def test_sequences_are_assembled_in_order_and_padded(spark, vocabulary):
    docs = documents(spark, [(i, random_text(i, i)) for i in range(30)])
    pieces_df = pack_documents(docs, vocabulary, PackingConfig(window=64))
    expected = defaultdict(bytes)
    for sequence_id, _, ids in collect_sorted_tuples(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        expected[sequence_id] += ids
    padded = {
        sequence_id: (ids + b"\x09\0\0\0" * 64)[:256]
        for sequence_id, ids in expected.items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                assemble_sequences(pieces_df, 64, pad_id=9), "sequence_id", "ids"
            )
        )
        == padded
    )


def test_edge_case_rows_are_all_packed(odd_docs, vocabulary):
    pieces = pack_documents(odd_docs, vocabulary).collect()
    validate_sequence_lengths(pieces, 2048)
    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(memoryview(piece.ids).cast("I"), piece.start)
    )
    assert packed_tokens == Counter(
        (row[0], *token)
        for row in EDGE_CASE_ROWS
        for token in enumerate([*token_ids(row[1]), 1])
    )


def test_empty_input(no_docs, vocabulary):
    assert (
        collect_sorted_tuples(pack_documents(no_docs, vocabulary), *PIECE_COLUMNS) == []
    )


def test_window_must_be_a_multiple_of_unit():
    with pytest.raises(ValueError):
        PackingConfig(window=100, unit=8)
