"""Represent a corpus as a weighted word-level de Bruijn graph per language.

Texts are split into segments at punctuation and line breaks. Each n-gram of ``longest`` words is an edge from its
prefix node to its suffix node, weighted by frequency. Only edges are counted from the text. A node's count is the total
weight of its outgoing edges plus the number of segments that end there; segment ends are also stored as edges, padded
with empty words. The nodes then become the edges of the next lower-order graph, down to the total word count.

Each level is pre-aggregated within each task, then summed in shards partitioned by a hash of the whole n-gram, so
frequent words or bigrams cause no skew. N-grams are shuffled as raw bytes rather than hashes, so all counts are exact.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from menuledger.functions.sql import collect_ordered_list
from menuledger.llm import packed
from menuledger.llm.corpus import TEXT
from menuledger.llm.shards import TableChunks, map_shards
from menuledger.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    coalesce_text_batches,
)
from menuledger.operators.frames import aggregate, with_columns, union_all
from menuledger.workspace import store, stored

UNDETERMINED_LANGUAGE = "und"
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
SHARD_BYTES = 3 << 20

# An n-gram is serialized as its URL-encoded language code followed by its words, each preceded by a space.
_PACKED_GRAMS_SCHEMA = "shard long, grams binary, sizes binary, weights binary"
_FINISHED_SHARD = -1
_SPACE = 0x20


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values)).take(data)


def _extract_edges(docs: pa.RecordBatch, longest: int) -> pa.Array:
    """Return the edge (n-gram) starting at each word. Every text must end with a segment delimiter."""
    data, text_offsets = packed.flatten_bytes(pc.ascii_lower(docs["text"]))
    in_word = ~_byte_mask(data, SEGMENT_DELIMITERS + WORD_SEPARATORS)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = packed.to_binary_array(
        data[in_word], sizes_to_offsets(np.append(ends - starts, 0))
    )
    segment_ids = np.append(
        np.searchsorted(np.flatnonzero(_byte_mask(data, SEGMENT_DELIMITERS)), starts),
        [-1] * longest,
    )
    positions = np.arange(len(starts))
    pad_index = len(starts)
    word_indices = (
        np.where(
            segment_ids[positions + k] == segment_ids[positions],
            positions + k,
            pad_index,
        )
        for k in range(longest)
    )
    languages = (
        docs["lang"]
        .cast(pa.binary())
        .take(np.searchsorted(text_offsets, starts, "right") - 1)
    )
    return pc.binary_join_element_wise(languages, *map(words.take, word_indices), b" ")


def _sum_by_gram(ngrams: pa.Array, weights: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    encoded = ngrams.dictionary_encode()
    return encoded.dictionary, packed.sum_by_group(
        encoded.indices.to_numpy(), weights, len(encoded.dictionary)
    )


def _assign_shards(ngrams: pa.Array, shards: int) -> np.ndarray:
    """Assign each n-gram to a shard using the summed hashes of its adjacent byte pairs."""
    data, offsets = packed.flatten_bytes(ngrams)
    pair_hashes = np.zeros(len(data) + 1, np.uint32)
    pair_hashes[1:-1] = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(
        0x85EBCA6B
    )
    pair_hashes[offsets] = 0
    pair_hashes ^= pair_hashes >> 15
    ngram_hashes = np.add.reduceat(pair_hashes, offsets[:-1], dtype=np.uint32)
    return packed.assign_shards(ngram_hashes * np.uint64(0x9E3779B97F4A7C15), shards)


def _pack_grams(
    ngrams: pa.Array, weights: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack n-grams and their weights into one row per shard."""
    order = np.argsort(shard_ids)
    offsets = packed.run_offsets(shard_ids[order])
    data, byte_offsets = packed.flatten_bytes(ngrams.take(order))
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]],
            "grams": packed.to_binary_array(data, byte_offsets[offsets]),
            "sizes": packed.encode_varints(np.diff(byte_offsets), offsets),
            "weights": packed.encode_varints(weights[order], offsets),
        }
    )


def _unpack_grams(parcels: pa.RecordBatch | pa.Table) -> tuple[pa.Array, np.ndarray]:
    offsets = sizes_to_offsets(packed.decode_varints(parcels["sizes"]))
    ngrams = packed.to_binary_array(packed.flatten_bytes(parcels["grams"])[0], offsets)
    return ngrams, packed.decode_varints(parcels["weights"])


def _combine_and_partition(
    ngrams: pa.Array, weights: np.ndarray, shards: int
) -> pa.RecordBatch:
    distinct_ngrams, sums = _sum_by_gram(ngrams, weights)
    return _pack_grams(distinct_ngrams, sums, _assign_shards(distinct_ngrams, shards))


def _emit_edges(
    batches: Batches, longest: int, shards: int, block_bytes: int
) -> Batches:
    for docs in coalesce_text_batches(batches, block_bytes):
        edges = _extract_edges(docs, longest)
        yield _combine_and_partition(edges, np.ones(len(edges), np.int64), shards)


def _get_source_nodes(edges: pa.Array, n_words: int) -> pa.Array:
    """Return each edge's source node by dropping its last word."""
    data, offsets = packed.flatten_bytes(edges)
    bounds = np.repeat(offsets, 2)[:-1]
    bounds[1::2] = np.flatnonzero(data == _SPACE)[n_words - 1 :: n_words]
    return packed.to_binary_array(data, bounds).take(np.arange(0, len(bounds) - 1, 2))


def _reduce_shard(
    bundles: TableChunks, n_words: int, min_count: int, shards: int
) -> Batches:
    """Emit a shard's frequent n-grams as final output, then all its weights keyed by source node for the next level."""
    ngrams, weights = _sum_by_gram(*_unpack_grams(next(bundles)))
    for chunk_ngrams, chunk_weights in map(_unpack_grams, bundles):
        ngrams, weights = _sum_by_gram(
            pa.concat_arrays([ngrams, chunk_ngrams]), np.append(weights, chunk_weights)
        )
    frequent_idx = np.flatnonzero(
        (weights >= min_count)
        & ~pc.ends_with(ngrams, " ").to_numpy(zero_copy_only=False)
    )
    yield _pack_grams(
        ngrams.take(frequent_idx),
        weights[frequent_idx],
        np.full(len(frequent_idx), _FINISHED_SHARD),
    )
    if n_words:
        yield _combine_and_partition(
            _get_source_nodes(ngrams, n_words), weights, shards
        )


def _unpack_to_rows(batches: Batches) -> Batches:
    for ngrams, weights in map(_unpack_grams, batches):
        yield pa.record_batch({"gram": ngrams.cast(pa.string()), "weight": weights})


def find_frequent_ngrams(
    docs: DataFrame,
    longest: int,
    min_count: int,
    language_col: str = "lang",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the n-grams of up to ``longest`` words that occur at least ``min_count`` times in each language.

    Returns a materialized table of ``lang``, ``phrase``, ``n_words`` and ``weight`` (the occurrence count). The weight
    of the empty phrase is the total word count.
    """
    spark = docs.sparkSession
    lang_expr = f"url_encode(coalesce(CAST({language_col} AS string), '{UNDETERMINED_LANGUAGE}'))"
    texts = docs.selectExpr(f"concat({TEXT}, '.') AS text", f"{lang_expr} AS lang")
    shards = packed.choose_shard_count(
        spark, docs.selectExpr(f"sum(octet_length({TEXT}))").first()[0], shard_bytes
    )
    mapper = partial(
        _emit_edges, longest=longest, shards=shards, block_bytes=shard_bytes
    )
    partial_counts = map_batches(texts, mapper, _PACKED_GRAMS_SCHEMA)
    with packed.bulky_rows(spark), ExitStack() as stack:
        results = []
        for n_words in range(longest, -1, -1):
            reducer = partial(
                _reduce_shard, n_words=n_words, min_count=min_count, shards=shards
            )
            level = stack.enter_context(
                stored(
                    map_shards(partial_counts, reducer, _PACKED_GRAMS_SCHEMA),
                    "graph-level",
                )
            )
            results.append(level.filter(f"shard = {_FINISHED_SHARD}"))
            partial_counts = level.filter(f"shard <> {_FINISHED_SHARD}")
        unpacked = with_columns(
            map_batches(
                union_all(results), _unpack_to_rows, "gram string, weight long"
            ),
            parts="split(gram, ' ')",
        )
        phrase_expr = "array_join(slice(parts, 2, size(parts) - 1), ' ') AS phrase"
        ngrams = unpacked.selectExpr(
            "url_decode(parts[0]) AS lang",
            phrase_expr,
            "size(parts) - 1 AS n_words",
            "weight",
        )
        return store(ngrams, "frequent-grams")


def _find_predecessors(ngrams: DataFrame, longest: int) -> DataFrame:
    """Pair each edge (``phrase``) with its ``previous`` edge where both carry the full weight of their shared node."""
    edges, nodes = (ngrams.filter(f"n_words = {n}") for n in (longest, longest - 1))
    source_expr, target_expr = (
        f"substring_index(phrase, ' ', {count}) AS node"
        for count in (longest - 1, 1 - longest)
    )
    nodes_and_edges = union_all(
        [
            nodes.selectExpr("lang", "phrase AS node", "weight", "TRUE AS is_all_flow"),
            edges.selectExpr("lang", source_expr, "weight", "phrase"),
            edges.selectExpr("lang", target_expr, "weight", "phrase AS previous"),
        ]
    )
    agg_exprs = {name: f"max({name})" for name in ("is_all_flow", "phrase", "previous")}
    return (
        aggregate(nodes_and_edges, ["lang", "node", "weight"], **agg_exprs)
        .dropna()
        .select("lang", "phrase", "previous")
    )


def compact_unary_paths(ngrams: DataFrame, longest: int) -> DataFrame:
    """Compact the edges from :func:`find_frequent_ngrams` into non-branching paths.

    Returns a materialized table of ``lang``, ``words`` and ``weight``. A path continues through a node only if one
    incoming and one outgoing edge each carry its full weight, so no segment starts or ends there. Each path is thus a
    passage that always occurs in full, is no longer than a segment, and is never a cycle. Edge positions are resolved
    by pointer doubling, in about log2(longest path length) iterations.
    """
    edges = ngrams.filter(f"n_words = {longest}").join(
        _find_predecessors(ngrams, longest), ["lang", "phrase"], "left"
    )
    next_pointers = edges.selectExpr(
        "lang",
        "phrase",
        "weight",
        "coalesce(previous, phrase) AS anchor",
        "IF(previous IS NULL, 0, 1) AS distance",
        "previous IS NULL AS settled",
    )
    with ExitStack() as stack:
        resolved = []
        while True:
            pointers = stack.enter_context(stored(next_pointers, "path-pointers"))
            all_pointers = union_all([*resolved, pointers])
            if pointers.filter("NOT settled").isEmpty():
                break
            resolved.append(pointers.filter("settled"))
            anchors = all_pointers.selectExpr(
                "lang",
                "struct(anchor, distance, settled) AS onward",
                "phrase AS anchor",
            )
            joined = pointers.filter("NOT settled").join(anchors, ["lang", "anchor"])
            next_pointers = joined.selectExpr(
                "lang",
                "phrase",
                "weight",
                "onward.anchor",
                "distance + onward.distance AS distance",
                "onward.settled",
            )
        last_words = collect_ordered_list(
            "substring_index(phrase, ' ', -1)", "distance", "distance > 0"
        )
        paths = aggregate(all_pointers, ["lang", "anchor", "weight"], rest=last_words)
        return store(
            paths.selectExpr(
                "lang", "concat(split(anchor, ' '), rest) AS words", "weight"
            ),
            "unary-paths",
        )
