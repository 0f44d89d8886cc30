"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate documents that have identical shingle sets.
2. Prune sets that provably have too many unique shingles to reach the threshold with any other set. For most text,
   checking part of the hash range is sufficient, so most shingles are never shuffled.
3. Count shingle frequencies across the remaining sets and sort each set by ascending frequency.
4. Join the ordered sets tile by tile using prefix trees (:mod:`menuledger.llm.jaccard_tiles`).
5. Compute connected components over the resulting links (similar pairs).

Every step is exact, apart from hashing shingles to 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from menuledger.llm.corpus import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    low_footprint_settings,
)
from menuledger.llm.jaccard_tiles import (
    SLICE_ELEMENTS,
    find_connected_components,
    link_sets,
)
from menuledger.llm.selection import drop_duplicate_documents
from menuledger.llm.shingles import to_list_array, compute_shingle_sets
from menuledger.llm.tasks import Batches, map_batches, slice_text_batches
from menuledger.operators.bloom import filter_possible_matches
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store, stored

# The fraction of the hash range scanned for unique shingles is this multiple of the fraction needed to prune a set.
_PROOF_MARGIN = Fraction(7, 5)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    slice_elements: int = SLICE_ELEMENTS

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def spare(self) -> str:
        """SQL expression for the maximum number of a set's ``n_shingles`` that can be missing from a linked set."""
        return f"(n_shingles * {self.ratio.denominator - self.ratio.numerator} DIV {self.ratio.denominator})"


def _summarise_shingle_sets(batches: Batches, similarity: SimilarityConfig) -> Batches:
    scan_fraction = min(1, (1 - similarity.ratio) * _PROOF_MARGIN)
    max_hash = int(scan_fraction * (2**64 - 1)) - 2**63
    for batch in slice_text_batches(batches):
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_digest": [xxh3_128_digest(shingles) for shingles in sets],
                "low_shingles": to_list_array(
                    [
                        shingles[: shingles.searchsorted(max_hash, "right")]
                        for shingles in sets
                    ]
                ),
            }
        )


def _compute_shingles(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in slice_text_batches(batches):
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {"set_no": batch["set_no"], "shingles": to_list_array(sets)}
        )


def _deduplicate_sets(summaries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct non-empty set with its ``set_no``, ``copies`` count, ``first_doc`` and ``may_link`` flag."""
    non_empty = summaries.filter("n_shingles > 0")
    distinct_sets = aggregate(
        non_empty,
        ["set_digest"],
        set_no="min(row_no)",
        low_shingles="first(low_shingles)",
    )
    shingle_counts = aggregate(
        distinct_sets.selectExpr("set_no", "explode(low_shingles) AS shingle"),
        ["shingle"],
        set_no="min(set_no)",
        n="count(1)",
    )
    unique_counts = aggregate(
        shingle_counts.filter("n = 1"), ["set_no"], n_own="count(1)"
    )
    sets = aggregate(
        non_empty,
        ["set_digest"],
        set_no="min(row_no)",
        n_shingles="min(n_shingles)",
        copies="count(1)",
        first_doc="min(struct(doc_key.doc_id IS NULL AS unnamed, doc_key))",
    )
    return with_columns(
        sets.join(unique_counts, "set_no", "left"),
        may_link=f"coalesce(n_own, 0) <= {similarity.spare}",
    ).drop("n_own")


def _build_ordered_sets(
    candidates: DataFrame, shingled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the input of :func:`link_sets`. Unique shingles sort first and only count towards the prefix length."""
    postings = shingled.selectExpr("set_no", "explode(shingles) AS shingle")
    counts = aggregate(
        postings, ["shingle"], row_count="count(1)", leader="min(set_no)"
    ).filter("row_count > 1")
    with stored(counts, "shared-shingles") as shared_shingles:
        shared_postings = skew_safe_join(
            postings, shared_shingles, ["shingle"], "inner", shared_shingles
        )
        sort_expr = "sort_array(collect_list(struct(row_count, shingle, leader)))"
        sorted_shingles = aggregate(
            shared_postings, ["set_no"], ordered=sort_expr, sharers="sum(row_count)"
        )
        sets = with_columns(
            sorted_shingles.join(candidates, "set_no"),
            prefix=f"{similarity.spare} + 1 - n_shingles + size(ordered)",
        )
        linkable = sets.filter("prefix > 0").selectExpr(
            "set_no",
            "n_shingles",
            "copies",
            "array_distinct(slice(ordered.leader, 1, CAST(prefix AS int))) AS leaders",
            "size(ordered) AS n_elements",
            "ordered.shingle AS elements",
            "ordered.row_count AS frequencies",
            "sharers / n_shingles AS commonness",
        )
        return store(linkable, "ordered-sets")


def _find_linked_sets(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return each linked ``set_no`` with its ``component`` and its number of ``linked_docs`` from other sets."""
    candidates = sets.filter("may_link").select(
        "set_no", "n_shingles", "copies", "first_doc.doc_key"
    )
    candidate_texts = filter_possible_matches(texts, candidates, "doc_key").join(
        candidates, "doc_key"
    )
    shingle_fn = partial(_compute_shingles, similarity=similarity)
    shingles = map_batches(
        candidate_texts.select("set_no", "text").distinct(),
        shingle_fn,
        "set_no long, shingles array<long>",
    )
    with stored(shingles, "shingles") as shingled:
        ordered_sets = _build_ordered_sets(candidates, shingled, similarity)
    links = link_sets(
        ordered_sets, similarity.ratio, similarity.slice_elements, every_link
    )
    return aggregate(links, ["set_no"], linked_docs="sum(linked_docs)").join(
        find_connected_components(links), "set_no"
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return each row's ``doc_key`` and ``n_shingles``, plus ``n_links`` and its component's ``first_key`` if linked."""
    texts = select_keyed_texts(docs)
    schema = f"doc_key {DOC_KEY_TYPE}, n_shingles long, set_digest binary, low_shingles array<long>"
    summarised = map_batches(
        texts, partial(_summarise_shingle_sets, similarity=similarity), schema
    )
    with low_footprint_settings(docs.sparkSession):
        # Materialize the row numbers as they are assigned, so a task retry cannot change one that is already in use.
        with stored(
            with_columns(summarised, row_no="monotonically_increasing_id()"),
            "summaries",
        ) as summaries:
            members = store(
                summaries.select("doc_key", "n_shingles", "set_digest"), "members"
            )
            sets = store(_deduplicate_sets(summaries, similarity), "sets")
        links = _find_linked_sets(texts, sets, similarity, every_link)
        linked_sets = with_columns(
            sets.filter("may_link OR copies > 1").join(links, "set_no", "left"),
            component="coalesce(component, set_no)",
            n_links="copies - 1 + coalesce(linked_docs, 0)",
        )
        with stored(linked_sets.filter("n_links > 0"), "linked-sets") as linked_sets:
            component_keys = aggregate(
                linked_sets,
                ["component"],
                first_key="min(first_doc).doc_key",
                row_count="count(1)",
            )
            labelled = skew_safe_join(
                linked_sets,
                component_keys.drop("row_count"),
                ["component"],
                "inner",
                component_keys,
            )
            clusters = store(
                labelled.selectExpr(
                    "set_digest", "first_key", "n_links", "copies AS row_count"
                ),
                "classes",
            )
    return skew_safe_join(
        members, clusters.drop("row_count"), ["set_digest"], "left", clusters
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    The threshold is inclusive. Null texts and texts without words have empty shingle sets and are never linked.
    Identical rows are linked like any other duplicates; sharing an id alone does not link rows.

    Counting links requires visiting every link between distinct texts, which can be O(n^2) for a group of n
    near-duplicates. Without counts, the work for such a group is roughly linear in n.
    """
    count_cols = ["coalesce(n_links, 0L) AS n_links"] if count_links else []
    clusters = _assign_components(docs, similarity, count_links)
    return clusters.selectExpr(
        "doc_key.doc_id",
        "n_shingles",
        "coalesce(first_key, doc_key).doc_id AS component_id",
        *count_cols,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` component, preserving all columns."""
    near_duplicates = _assign_components(docs, similarity, every_link=False).filter(
        "n_links > 0"
    )
    return drop_duplicate_documents(
        docs, with_columns(near_duplicates, kept="doc_key = first_key")
    )
