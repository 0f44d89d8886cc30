"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from menuledger.llm import jaccard_join, jaccard_tiles, queries
from menuledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from menuledger.llm.prefix_tree import OrderedSets
from menuledger.llm.shingles import compute_shingle_sets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    ascii_lower,
    documents,
    sort_rows,
    random_text,
    read_sample_rows,
    collect_sorted_tuples,
    replace_words,
)


def make_shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def reference_jaccard_join(rows, size=5, threshold=Fraction(4, 5)):
    shingle_sets = [make_shingles(row[1], size) for row in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            [row[0] for row in rows], map(len, shingle_sets), component_ids, link_counts
        )
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=30), min_size=2, max_size=4
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashed = [
        set(shingles.tolist())
        for shingles in compute_shingle_sets(pa.array(["skipped", *texts])[1:], size)
    ]
    unhashed = [make_shingles(text, size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sets(st.sampled_from([0, 1, 2, 63, 64, 65, 200])), st.integers(0, 2)
        ),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
    st.integers(1, 12),
)
def test_prefix_tree_finds_each_similar_pair_once(members, threshold, n_stored):
    sizes = np.array([len(shared) + n_unique for shared, n_unique in members])
    tree = OrderedSets(
        [np.array(sorted(shared), int) for shared, _ in members], sizes, threshold
    )
    set_ids = np.arange(len(members))
    pairs = [
        (a, b)
        for a, neighbors in tree.links(set_ids[:n_stored], set_ids)
        for b in neighbors.tolist()
    ]
    overlaps = {
        (a, b): len(members[a][0] & members[b][0])
        for a, b in combinations(set_ids, 2)
        if a < n_stored
    }
    assert sorted(pairs) == [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and n >= threshold * int(sizes[a] + sizes[b] - n)
    ]


def test_query_matches_brute_force(spark, sample_folder):
    expected = reference_jaccard_join(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_folder)]
    )
    assert collect_sorted_tuples(
        queries.find_near_duplicate_clusters(spark, sample_folder)
    ) == [row[:3] for row in expected]
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(
                spark.read.parquet(f"{sample_folder}/documents.parquet")
            )
        )
        == expected
    )


def test_threshold_boundary_transitive_chains_and_short_texts(spark):
    words = random_text("chain", 400).split()
    chain_texts = [" ".join(words[10 * step : 10 * step + 104]) for step in range(30)]
    boundary_words = random_text("tie", 104).split()
    short_texts = ["Two words", "two\tWORDS ", "words two", "two words more"]
    texts = [
        *chain_texts[::-1],
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
        *short_texts,
    ]
    actual = collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, enumerate(texts)))
    )
    assert actual == reference_jaccard_join(list(enumerate(texts)))
    assert [row[2] for row in actual] == [0] * 30 + [30, 30, 32, 33, 33, 35, 36]


@pytest.mark.parametrize(
    ("size", "threshold", "count_links"),
    [(1, Fraction(2, 3), False), (2, Fraction(1, 5), True)],
)
def test_densely_overlapping_sets_in_small_tiles(cluster, size, threshold, count_links):
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 12))))
        for doc_id in range(250)
    ]
    config = SimilarityConfig(size, float(threshold), slice_elements=64)
    expected = [
        row[: 3 + count_links] for row in reference_jaccard_join(rows, size, threshold)
    ]
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(documents(cluster, rows), config, count_links)
        )
        == expected
    )


def test_large_near_duplicate_group_is_split_without_materializing_pairs(
    cluster, monkeypatch
):
    rng = random.Random(2)
    base_text = random_text("popular", 150)
    rows = [
        (
            doc_id,
            replace_words(base_text, rng.sample(range(150), doc_id % 4), doc_id % 50),
        )
        for doc_id in range(800)
    ]
    original_link_sets = jaccard_join.link_sets
    results = []
    monkeypatch.setattr(
        jaccard_join,
        "link_sets",
        lambda *args: results.append(original_link_sets(*args)) or results[-1],
    )
    actual = collect_sorted_tuples(cluster_near_duplicates(documents(cluster, rows)))
    assert actual == reference_jaccard_join(rows)
    assert (
        2 * results[0].select("set_no").distinct().count()
        < results[0].count()
        < sum(row[3] for row in actual) / 50
    )


def test_shuffle_volume_of_large_group_is_bounded_without_link_counts(
    spark, monkeypatch
):
    rng = random.Random(4)
    base_text = random_text("viral", 150)
    rows = [
        (
            doc_id,
            replace_words(base_text, rng.sample(range(150), 1 + doc_id % 5), doc_id),
        )
        for doc_id in range(2000)
    ]
    shuffled_row_counts = []
    original_map_batches = jaccard_tiles.map_batches

    def spy_map_batches(members_df, *args):
        shuffled_row_counts.append(members_df.count())
        return original_map_batches(members_df, *args)

    monkeypatch.setattr(jaccard_tiles, "map_batches", spy_map_batches)
    small_slice_config = SimilarityConfig(slice_elements=4096)
    actual = collect_sorted_tuples(
        cluster_near_duplicates(
            documents(spark, [*rows, (-1, base_text)]),
            small_slice_config,
            count_links=False,
        )
    )
    # Every replaced word is unique, so a variant below the threshold against the base text matches no other variant.
    near_duplicate_ids = [
        doc_id
        for doc_id, text in rows
        if 9 * len(make_shingles(text) & make_shingles(base_text)) >= 8 * 146
    ]
    assert [
        doc_id for doc_id, _, component_id in actual if component_id != doc_id
    ] == near_duplicate_ids and 1000 < len(near_duplicate_ids) < 1500
    assert {
        component_id for doc_id, _, component_id in actual if component_id != doc_id
    } == {-1}
    assert sum(shuffled_row_counts) < 3 * len(rows)


def test_very_long_texts_are_compared_without_truncation(spark):
    midpoint = len(VERY_LONG_TEXT) // 2
    rows = [
        (1, VERY_LONG_TEXT),
        (2, VERY_LONG_TEXT[1000:]),
        (3, VERY_LONG_TEXT[:midpoint] + VERY_LONG_TEXT[:midpoint:-1]),
    ]
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, rows)), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3)]


def test_edge_case_rows(odd_docs):
    assert collect_sorted_tuples(
        cluster_near_duplicates(odd_docs)
    ) == reference_jaccard_join(EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, -6, 1, 2, 3, 4, 5, 5)
    ]


def test_deduplication_prefers_non_null_doc_id(spark):
    text = random_text("named", 100)
    docs = documents(
        spark,
        [
            (None, text),
            (9, text + " more"),
            (9, text + " other"),
            (None, text + " still"),
        ],
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs), "doc_id") == [(9,)]


def test_empty_input(no_docs):
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(no_docs),
            "doc_id",
            "n_shingles",
            "component_id",
            "n_links",
        )
        == []
    )
