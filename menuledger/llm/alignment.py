"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Each tokenization is a sparse token-by-byte matrix. The product ``A @ B.T`` has an entry for every pair of overlapping
tokens. Token boundaries common to both tokenizations split a text into groups, and the same product on token-by-group
matrices links all tokens in the same group. Counting overlaps over a corpus maps one vocabulary onto the other, which
is needed for cross-tokenizer distillation and embedding transfer.

Both tokenizers encode the text with a leading space and without special tokens. A text has no tokens if it is null or
empty, or if either tokenization fails to round-trip. Both tokenizer files must be at the same path on every executor.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from menuledger.llm import packed
from menuledger.llm.corpus import select_texts
from menuledger.llm.csr import CsrMatrix, SparseEntries
from menuledger.llm.tasks import (
    Batches,
    map_batches,
    map_cogroups,
    sizes_to_offsets,
    coalesce_text_batches,
    slice_text_batches,
)
from menuledger.llm.token_bytes import prepend_space, spelt_tokenizer
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store, stored

BLOCK_BYTES = 8 << 20
_SLICE_BYTES = 1 << 19
_SEPARATORS = ",|;"
_SUMMARY_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_group_links long"
_BLOCK_SCHEMA = (
    f"summaries array<struct<{_SUMMARY_SCHEMA}>>, pairs array<struct<a_id long, b_id long, holders long>>,"
    " n_held binary, held binary, repeats binary"
)
_LINK_SCHEMA = (
    "doc_id long, a_no long, b_no long, a_id long, b_id long, shared_bytes long"
)


class _TokenizedTexts(NamedTuple):
    """The concatenated tokens of a batch of texts: token ``ids``, byte ``bounds`` and per-text token ``offsets``."""

    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    vocabulary: int

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class Alignment(NamedTuple):
    """The result of :func:`align_corpus`: statistics per document and per token id pair."""

    documents: DataFrame
    id_pairs: DataFrame


def _tokenize_both(texts: pa.Array, paths: tuple[str, str]) -> list[_TokenizedTexts]:
    expected = prepend_space(texts).cast(pa.binary())
    encoded = []
    is_valid = pc.binary_length(texts).to_numpy() > 0
    for tokenizer in map(spelt_tokenizer, paths):
        ids, offsets = tokenizer.encode(texts)
        decoded, bounds = packed.flatten_bytes(tokenizer.spellings.take(ids))
        is_valid &= pc.equal(
            packed.to_binary_array(decoded, bounds[offsets]), expected
        ).to_numpy(zero_copy_only=False)
        encoded.append(
            _TokenizedTexts(
                ids.astype(np.int64), bounds, offsets, len(tokenizer.spellings)
            )
        )
    return (
        encoded
        if is_valid.all()
        else [_filter_texts(tokens, is_valid) for tokens in encoded]
    )


def _filter_texts(tokens: _TokenizedTexts, text_mask: np.ndarray) -> _TokenizedTexts:
    """Keep only the tokens of the texts selected by ``text_mask``; the other texts become empty."""
    counts = np.diff(tokens.offsets)
    token_mask = np.repeat(text_mask, counts)
    return _TokenizedTexts(
        tokens.ids[token_mask],
        sizes_to_offsets(np.diff(tokens.bounds)[token_mask]),
        sizes_to_offsets(counts * text_mask),
        tokens.vocabulary,
    )


def _overlaps(a: _TokenizedTexts, b: _TokenizedTexts) -> Iterator[SparseEntries]:
    return CsrMatrix.of_ranges(a.bounds).times(
        CsrMatrix.of_ranges(b.bounds).transposed()
    )


def _build_group_matrices(
    a: _TokenizedTexts, b: _TokenizedTexts
) -> tuple[CsrMatrix, CsrMatrix]:
    """Return the group-by-token matrix of each tokenization."""
    boundary_counts = np.zeros(a.bounds[-1] + 1, np.int8)
    boundary_counts[a.bounds] = 1
    boundary_counts[b.bounds] += 1
    a_groups, b_groups = (
        CsrMatrix.of_ranges(np.flatnonzero(boundary_counts[tokens.bounds] == 2))
        for tokens in (a, b)
    )
    return a_groups, b_groups


def _link_tokens_by_group(
    a_groups: CsrMatrix, b_groups: CsrMatrix
) -> Iterator[SparseEntries]:
    return a_groups.transposed().times(b_groups)


def _count_links_per_text(
    links: Iterator[SparseEntries], a: _TokenizedTexts
) -> np.ndarray:
    """Count the entries of a matrix product per text, holding only one chunk of rows in memory at a time."""
    link_offsets = np.zeros(len(a.offsets), np.int64)
    for entries in links:
        link_offsets += np.searchsorted(entries.rows, a.offsets)
    return np.diff(link_offsets)


@functools.lru_cache(maxsize=1)
def _build_id_strings(vocabulary: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for separator in _SEPARATORS
            for token_id in range(vocabulary)
        ],
        pa.large_string(),
    )


def _hash_groups(
    a: _TokenizedTexts, b: _TokenizedTexts, a_groups: CsrMatrix, b_groups: CsrMatrix
) -> list[str]:
    """Return the SHA-256 of each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``."""
    vocabulary = max(a.vocabulary, b.vocabulary)
    string_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
    for separator_index, (tokens, groups, other_offsets) in enumerate(
        [(a, a_groups, b_groups.offsets[:-1]), (b, b_groups, a_groups.offsets[1:])], 1
    ):
        string_indices[
            groups.columns + np.repeat(other_offsets, np.diff(groups.offsets))
        ] = tokens.ids
        string_indices[groups.offsets[1:] + other_offsets - 1] += (
            separator_index * vocabulary
        )
    serialized, bounds = packed.flatten_bytes(
        _build_id_strings(vocabulary).take(string_indices)
    )
    spans = pairwise(bounds[a.offsets + b.offsets].tolist())
    return [
        hashlib.sha256(serialized[start : end - 1]).hexdigest() if end > start else ""
        for start, end in spans
    ]


def _summarise_alignments(
    docs: pa.RecordBatch, paths: tuple[str, str]
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text summaries and distinct id pair counts, then the pair keys and their frequencies in text order."""
    a, b = _tokenize_both(docs["text"], paths)
    n_pairs = a.vocabulary * b.vocabulary
    row_keys = a.owners() * n_pairs + a.ids * b.vocabulary
    links = np.concatenate(
        [
            row_keys[:0],
            *(row_keys[rows] + b.ids[columns] for rows, columns, _ in _overlaps(a, b)),
        ]
    )
    distinct_links, frequencies = np.unique(links, return_counts=True)
    pair_offsets = np.searchsorted(distinct_links, np.arange(len(docs) + 1) * n_pairs)
    a_groups, b_groups = _build_group_matrices(a, b)
    summaries = {
        "doc_id": docs["doc_id"],
        "n_a": np.diff(a.offsets),
        "n_b": np.diff(b.offsets),
        "n_groups": np.diff(np.searchsorted(a_groups.offsets, a.offsets)),
        "n_links": np.diff(sizes_to_offsets(frequencies)[pair_offsets]),
        "groups_sha256": _hash_groups(a, b, a_groups, b_groups),
        "n_group_links": _count_links_per_text(
            _link_tokens_by_group(a_groups, b_groups), a
        ),
    }
    return (
        pa.record_batch(summaries).to_struct_array(),
        np.diff(pair_offsets),
        distinct_links % n_pairs,
        frequencies.astype(np.int32),
    )


def _to_single_list_array(items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(items)], items)


def _blocks(batches: Batches, paths: tuple[str, str], block_bytes: int) -> Batches:
    """Yield one row per block of documents, with the id pairs dictionary-encoded within each block."""
    for docs in coalesce_text_batches(batches, block_bytes):
        summaries, *pair_arrays = zip(
            *(
                _summarise_alignments(chunk, paths)
                for chunk in slice_text_batches(iter([docs]), _SLICE_BYTES)
            )
        )
        pairs_per_doc, pair_keys, frequencies = map(np.concatenate, pair_arrays)
        encoded = pa.array(pair_keys).dictionary_encode()
        pair_indices = encoded.indices.to_numpy()
        a_ids, b_ids = np.divmod(
            encoded.dictionary.to_numpy(), len(spelt_tokenizer(paths[1]).spellings)
        )
        pairs = pa.record_batch(
            {"a_id": a_ids, "b_id": b_ids, "holders": np.bincount(pair_indices)}
        )
        yield pa.record_batch(
            {
                "summaries": _to_single_list_array(pa.concat_arrays(summaries)),
                "pairs": _to_single_list_array(pairs.to_struct_array()),
                "n_held": packed.encode_varints(pairs_per_doc),
                "held": packed.encode_varints(pair_indices),
                "repeats": packed.encode_varints(frequencies),
            }
        )


def _compute_weighted_links(block: pa.Table, answers: pa.Table) -> pa.Table:
    pairs = answers.sort_by("place")
    offsets = sizes_to_offsets(packed.decode_varints(block["n_held"]))
    pair_indices = packed.decode_varints(block["held"])
    frequencies = packed.decode_varints(block["repeats"])
    summaries = pa.Table.from_struct_array(block["summaries"][0].values)
    for output_column, input_column in (
        ("n_best", "is_best"),
        ("count_sum", "n_documents"),
    ):
        sums = np.diff(
            sizes_to_offsets(
                pairs[input_column].to_numpy()[pair_indices] * frequencies
            )[offsets]
        )
        summaries = summaries.append_column(output_column, pa.array(sums))
    return summaries


def _aggregate_id_pairs(block_pairs: DataFrame) -> DataFrame:
    """Count documents per id pair and flag the top pairs of each A id. A window partition has at most one row per B id."""
    counts = aggregate(
        block_pairs, ["a_id", "b_id"], n_documents="sum(holders)", row_count="count(1)"
    )
    return with_columns(
        counts, is_best="n_documents = max(n_documents) OVER (PARTITION BY a_id)"
    )


def align_corpus(
    docs: DataFrame, a_path: str, b_path: str, block_bytes: int = BLOCK_BYTES
) -> Alignment:
    """Align every document and count the overlapping token id pairs across the corpus.

    ``id_pairs`` has one row per overlapping ``a_id`` and ``b_id``. ``n_documents`` is the pair's document frequency,
    and ``is_best`` flags the most frequent pair of each A id, including ties.

    ``documents`` has each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (overlaps) and
    ``n_group_links``. ``n_best`` and ``count_sum`` sum ``is_best`` and ``n_documents`` over its overlaps, and
    ``groups_sha256`` is a digest of its groups. A text without tokens has zero counts and an empty digest. Duplicate
    rows count as separate documents.
    """
    aligned_blocks = map_batches(
        select_texts(docs),
        partial(_blocks, paths=(a_path, b_path), block_bytes=block_bytes),
        _BLOCK_SCHEMA,
    )
    with (
        packed.bulky_rows(docs.sparkSession),
        stored(
            with_columns(aligned_blocks, block="monotonically_increasing_id()"),
            "aligned-blocks",
        ) as blocks,
    ):
        block_pairs = blocks.selectExpr(
            "block", "posexplode(pairs) AS (place, pair)"
        ).select("block", "place", "pair.*")
        id_pairs = store(_aggregate_id_pairs(block_pairs), "id-pairs")
        joined = skew_safe_join(
            block_pairs.drop("holders"),
            id_pairs.drop("row_count"),
            ["a_id", "b_id"],
            "inner",
            id_pairs,
        )
        pair_stats = joined.selectExpr(
            "block AS block", "place", "n_documents", "is_best"
        )
        schema = f"{_SUMMARY_SCHEMA}, n_best long, count_sum long"
        documents = store(
            map_cogroups(
                blocks.drop("pairs"),
                pair_stats,
                "block",
                _compute_weighted_links,
                schema,
            ),
            "alignments",
        )
    return Alignment(documents, id_pairs.drop("row_count"))


def _generate_link_batches(
    batches: Batches, paths: tuple[str, str], by_group: bool
) -> Batches:
    for docs in slice_text_batches(batches, _SLICE_BYTES):
        a, b = _tokenize_both(docs["text"], paths)
        doc_indices = a.owners()
        for rows, columns, _ in (
            _link_tokens_by_group(*_build_group_matrices(a, b))
            if by_group
            else _overlaps(a, b)
        ):
            ends = np.minimum(a.bounds[rows + 1], b.bounds[columns + 1])
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices[rows]),
                    "a_no": rows - a.offsets[doc_indices[rows]],
                    "b_no": columns - b.offsets[doc_indices[rows]],
                    "a_id": a.ids[rows],
                    "b_id": b.ids[columns],
                    "shared_bytes": np.maximum(
                        ends - np.maximum(a.bounds[rows], b.bounds[columns]), 0
                    ),
                }
            )


def find_token_links(
    docs: DataFrame, a_path: str, b_path: str, by_group: bool = False
) -> DataFrame:
    """Return one row per pair of tokens that overlap or, with ``by_group``, share a group. Requires no shuffle.

    Each row has the ``doc_id``, zero-based token positions ``a_no`` and ``b_no``, the token ids and ``shared_bytes``.
    """
    return map_batches(
        select_texts(docs),
        partial(_generate_link_batches, paths=(a_path, b_path), by_group=by_group),
        _LINK_SCHEMA,
    )
