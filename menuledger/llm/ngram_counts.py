"""Count how often the n-grams ending at each token of a corpus occur in its training split.

The count table is as large as the corpus, so no single task holds it. Documents are grouped into blocks. For one
n-gram order at a time, each block sends its distinct n-grams and their local counts to shards, partitioned by 64-bit
hash. Each shard sums the counts and responds to every block in request order. However frequent an n-gram is, it is
shuffled once per block, and its shard keeps only running totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from menuledger.llm import packed
from menuledger.llm.shards import TableChunks, map_shards
from menuledger.llm.tasks import (
    Batches,
    map_batches,
    map_cogroups,
    sizes_to_offsets,
    coalesce_text_batches,
)
from menuledger.operators.frames import aggregate, with_columns, union_all
from menuledger.workspace import stored

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1 << 19

_BLOCK_SCHEMA = "part long, doc_ids array<long>, n_tokens long, lengths binary, word_hashes binary, tokens binary"
_REQUEST_SCHEMA = "shard long, block long, part long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "shard int, block long, counts binary, retained binary, n_types long, n_retained_types long"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Part(IntEnum):
    """The corpus split a document belongs to. ``RETAINED`` and ``DELETED`` together form the training split."""

    RETAINED = 0
    DELETED = 1
    UNSEEN = 2


class CorpusTotals(NamedTuple):
    """Document, token and word type totals for the counted text."""

    documents: int
    tokens: int
    types: int


class CountedTokens(NamedTuple):
    """A block's tokens in document order. ``counts[n - 1]`` holds the count of the n-gram ending at each token."""

    doc_ids: pa.Array
    part: Part
    offsets: np.ndarray
    counts: np.ndarray
    totals: CorpusTotals

    def context_counts(self) -> np.ndarray:
        """Return the count of each token's context (the preceding n - 1 tokens), indexed like ``counts``.

        Every word is followed by a token, so these can be derived from the lower-order counts.
        """
        contexts = np.empty_like(self.counts)
        contexts[0] = self.totals.tokens
        contexts[1:, 1:] = self.counts[:-1, :-1]
        contexts[1:, self.offsets[:-1]] = self.totals.documents
        return contexts


def _block(docs: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """Encode the documents as one block row. Tokens are indices into ``word_hashes``; index 0 is the end token."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    raw_words = split_texts.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(raw_words).to_numpy() > 0
    words = raw_words.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(split_texts.value_lengths().to_numpy())
    ]
    tokens = np.insert(words.indices.to_numpy() + 1, offsets[1:], 0)
    vocabulary = [b"", *words.dictionary.to_numpy(zero_copy_only=False)]
    return pa.record_batch(
        {
            "part": [part],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "n_tokens": [len(tokens)],
            "lengths": packed.encode_varints(np.diff(offsets) + 1),
            "word_hashes": packed.to_binary_array(
                np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
            ),
            "tokens": packed.encode_varints(tokens),
        }
    )


def _blocks(batches: Batches, block_bytes: int) -> Batches:
    for docs in coalesce_text_batches(batches, block_bytes):
        for part in docs["part"].unique().to_pylist():
            yield _block(docs.filter(pc.equal(docs["part"], part)), part)


def token_blocks(
    texts: DataFrame, block_bytes: int
) -> AbstractContextManager[DataFrame]:
    """Tokenise ``texts`` (``doc_id``, ``text``, ``part``) into a temporary table with one row per ``block``."""
    blocks = map_batches(
        texts, partial(_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    # Block IDs are assigned on write, so a task retry cannot change an ID that is already in use.
    return stored(
        with_columns(blocks, block="monotonically_increasing_id()"), "token-blocks"
    )


def _hash_ngrams(block: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield the hash of the n-gram ending at each token, for n = 1, 2, ...

    Documents are left-padded with start markers.
    """
    doc_starts = sizes_to_offsets(packed.decode_varints(block["lengths"]))[:-1]
    word_hashes = packed.flatten_bytes(block["word_hashes"])[0].view(np.uint64)
    hashes = token_hashes = word_hashes[packed.decode_varints(block["tokens"])]
    while True:
        yield hashes
        context_hashes = np.roll(hashes, 1)
        context_hashes[doc_starts] = 1
        hashes = (
            context_hashes ^ (context_hashes >> 29)
        ) * _HASH_MULTIPLIER + token_hashes


def _ask(batches: Batches, n: int, shards: int) -> Batches:
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        hashes, counts = np.unique(
            next(islice(_hash_ngrams(block), n - 1, None)), return_counts=True
        )
        shard_ids = packed.assign_shards(hashes, shards)
        offsets = packed.run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "part": pa.repeat(block["part"][0], len(offsets) - 1),
                "hashes": packed.to_binary_array(hashes, offsets),
                "counts": packed.encode_varints(counts, offsets),
            }
        )


def build_count_requests(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    """Return one row per ``block`` and ``shard`` with the sorted n-gram ``hashes`` and their block-local ``counts``."""
    return map_batches(
        blocks.drop("doc_ids"), partial(_ask, n=n, shards=shards), _REQUEST_SCHEMA
    )


def _unpack_request_hashes(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of all requests and each request's offset into them."""
    data, byte_offsets = packed.flatten_bytes(requests["hashes"])
    return data.view(np.uint64), byte_offsets // 8


def aggregate_shard_counts(
    request_chunks: TableChunks,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct hashes with their counts in the training split and in the retained split."""
    distinct_hashes, (counts, retained_counts) = np.zeros(0, np.uint64), np.zeros(
        (2, 0), np.int64
    )
    for requests in request_chunks:
        hashes, offsets = _unpack_request_hashes(requests)
        distinct_hashes, group_ids = np.unique(
            np.append(distinct_hashes, hashes), return_inverse=True
        )
        local_counts = packed.decode_varints(requests["counts"])
        part = np.repeat(requests["part"].to_numpy(), np.diff(offsets))
        counts = packed.sum_by_group(
            group_ids,
            np.append(counts, local_counts * (part != Part.UNSEEN)),
            len(distinct_hashes),
        )
        retained_counts = packed.sum_by_group(
            group_ids,
            np.append(retained_counts, local_counts * (part == Part.RETAINED)),
            len(distinct_hashes),
        )
    return distinct_hashes, counts, retained_counts


def _serve_count_requests(to_count: TableChunks, to_answer: TableChunks) -> Batches:
    """Aggregate a shard's counts and yield one response row per request.

    Only blocks in the deleted split receive retained counts. Only the first response carries the shard's type counts.
    """
    distinct_hashes, counts, retained_counts = aggregate_shard_counts(to_count)
    for chunk_index, requests in enumerate(to_answer):
        hashes, offsets = _unpack_request_hashes(requests)
        indices = distinct_hashes.searchsorted(hashes)
        sizes = np.diff(offsets)
        is_deleted = requests["part"].to_numpy() == Part.DELETED
        is_first = chunk_index + np.arange(len(requests)) == 0
        yield pa.record_batch(
            {
                "shard": requests["shard"].combine_chunks(),
                "block": requests["block"].combine_chunks(),
                "counts": packed.encode_varints(counts[indices], offsets),
                "retained": packed.encode_varints(
                    retained_counts[indices[is_deleted.repeat(sizes)]],
                    sizes_to_offsets(sizes * is_deleted),
                ),
                "n_types": is_first * np.count_nonzero(counts),
                "n_retained_types": is_first * np.count_nonzero(retained_counts),
            }
        )


def _apply_with_counts(
    block: pa.Table,
    answers: pa.Table,
    totals: CorpusTotals,
    function: Callable[[CountedTokens], pa.Table],
) -> pa.Table:
    sorted_responses = answers.sort_by("shard")
    counts = []
    for n, hashes in enumerate(
        islice(_hash_ngrams(block), pc.max(answers["n"]).as_py()), 1
    ):
        ngram_counts = packed.decode_varints(
            sorted_responses["counts"].filter(pc.equal(sorted_responses["n"], n))
        )
        counts.append(ngram_counts[np.unique(hashes, return_inverse=True)[1]])
    offsets = sizes_to_offsets(packed.decode_varints(block["lengths"]))
    part = Part(block["part"][0].as_py())
    return function(
        CountedTokens(
            block["doc_ids"][0].values, part, offsets, np.array(counts), totals
        )
    )


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized token blocks, the shards' count responses for them, and the totals of the counted text."""

    blocks: DataFrame
    answers: DataFrame
    totals: CorpusTotals

    def map(
        self, function: Callable[[CountedTokens], pa.Table], schema: str
    ) -> DataFrame:
        """Apply a function to each block's tokens."""
        apply_to_block = partial(
            _apply_with_counts, totals=self.totals, function=function
        )
        return map_cogroups(self.blocks, self.answers, "block", apply_to_block, schema)


@contextmanager
def counted(
    texts: DataFrame,
    order: int,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> Iterator[tuple[CountedCorpus, CountedCorpus]]:
    """Count n-grams up to ``order`` in ``texts`` (``doc_id``, ``text``, ``part``).

    Yields the full corpus with counts from the training split, and the deleted split with counts from the retained
    split. Both are valid only inside the ``with`` block.
    """
    with ExitStack() as stack:
        blocks = stack.enter_context(token_blocks(texts, block_bytes))
        part_sizes = aggregate(
            blocks, ["part"], documents="sum(size(doc_ids))", tokens="sum(n_tokens)"
        ).collect()
        shards = packed.choose_shard_count(
            texts.sparkSession, sum(row.tokens for row in part_sizes), shard_tokens
        )

        def count_ngrams(n: int) -> DataFrame:
            responses = with_columns(
                map_shards(
                    build_count_requests(blocks, n, shards),
                    _serve_count_requests,
                    _RESPONSE_SCHEMA,
                    readings=2,
                ),
                n=str(n),
            )
            return stack.enter_context(stored(responses, "ngram-counts"))

        def compute_totals(n_types: int | None, *parts: Part) -> CorpusTotals:
            selected = [row for row in part_sizes if row.part in parts]
            return CorpusTotals(
                sum(row.documents for row in selected),
                sum(row.tokens for row in selected),
                n_types or 0,
            )

        responses_by_order = [count_ngrams(n) for n in range(1, order + 1)]
        n_types, n_retained_types = (
            responses_by_order[0]
            .selectExpr("sum(n_types)", "sum(n_retained_types)")
            .first()
        )
        all_responses = union_all(responses_by_order)
        retained_responses = all_responses.filter("length(retained) > 0").selectExpr(
            "block", "n", "shard", "retained AS counts"
        )
        training_totals = compute_totals(n_types, Part.RETAINED, Part.DELETED)
        yield (
            CountedCorpus(
                blocks,
                all_responses.select("block", "n", "shard", "counts"),
                training_totals,
            ),
            CountedCorpus(
                blocks.filter(f"part = {Part.DELETED}"),
                retained_responses,
                compute_totals(n_retained_types, Part.RETAINED),
            ),
        )
