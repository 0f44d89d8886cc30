"""Test n-gram counts derived from word graph flow, and the collocations mined from them, against direct counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from menuledger.llm import collocations, queries
from menuledger.llm.collocations import (
    CollocationConfig,
    find_fixed_passages,
    mine_collocations,
)
from menuledger.llm.word_graph import find_frequent_ngrams
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    query_duckdb_tuples,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def reference_ngram_counts(rows, longest):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            ngrams = (
                words[start : start + n]
                for start in range(len(words))
                for n in range(longest + 1)
                if start + n <= len(words)
            )
            counts["und" if lang is None else lang].update(ngrams)
    return counts


def reference_collocations(rows, config):
    results = []
    for lang, counts in reference_ngram_counts(rows, config.longest).items():
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= config.min_count
        }
        subsumed = {
            words[start : start + n]
            for words in candidates
            for n in range(2, len(words))
            for start in range(len(words) - n + 1)
            if 100 * counts[words]
            >= config.covered_percent * counts[words[start : start + n]]
        }
        scored = []
        for words in candidates - subsumed:
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, k = min(
                (10**6 * counts[words] ** 2 // (left * right), k)
                for k, (left, right) in enumerate(split_counts)
            )
            scored.append(
                (" ".join(words), counts[words], *split_counts[k], counts[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored, 1)]
    return sort_rows(results)


def random_rows():
    rng = random.Random(11)
    fragments = [
        "a",
        "B",
        "é",
        "É",
        "￿",
        "😀",
        "x\xa0y",
        "fish and chips",
        "to be or not to be",
        *" \t.,\n\r;?",
    ]
    languages = ["en", None, "und", "", "a b+%é\n"]
    return [
        (doc_id, " ".join(rng.choices(fragments, k=60)), rng.choice(languages))
        for doc_id in range(150)
    ]


@pytest.mark.parametrize("session", ["spark", "small_bundles"])
def test_derived_ngram_counts_match_reference(request, session):
    spark = request.getfixturevalue(session)
    rows = random_rows()
    counts = reference_ngram_counts(rows, 4)
    expected = [
        (lang, " ".join(words), len(words), count)
        for lang in counts
        for words, count in counts[lang].items()
    ]
    assert collect_sorted_tuples(
        find_frequent_ngrams(documents(spark, rows), 4, 1, shard_bytes=2000)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(3, 3, 50, 3000),
        CollocationConfig(2, 4),
        CollocationConfig(4, 2, 80),
    ],
    ids=str,
)
def test_collocations_match_reference(cluster, mining):
    rows = random_rows()
    assert collect_sorted_tuples(
        mine_collocations(documents(cluster, rows), mining), *COLUMNS
    ) == reference_collocations(rows, mining)


def test_query_matches_reference_sql(spark, sample_folder):
    expected = query_duckdb_tuples(sample_folder, queries.STRONGEST_PHRASES_SQL)
    assert (
        expected
        and collect_sorted_tuples(queries.find_top_collocations(spark, sample_folder))
        == expected
    )


def test_fixed_passages_end_at_branch_or_segment_boundary(spark):
    boilerplate = random_text("notice", 70)
    texts = [
        f"{boilerplate}. a b c d e",
        "a b c d f",
        "p q r s t. r s",
        "go go go go go",
    ]
    docs = documents(
        spark, [(doc_id, text, "en") for doc_id in range(10) for text in texts]
    )
    assert set(
        collect_sorted_tuples(find_fixed_passages(docs), "passage", "occurrences")
    ) == {
        (boilerplate, 10),
        ("a b c d", 20),
        ("c d e", 10),
        ("c d f", 10),
        ("p q r s", 10),
        ("r s t", 10),
        ("go go go", 30),
    }
    top_df = mine_collocations(docs, top=3)
    assert collect_sorted_tuples(top_df, "rank", "a", "passage_words") == [
        (1, 20, 4),
        (2, 20, 4),
        (3, 10, 70),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2 * 10**13
    left_count = 4 * 10**13 + 1
    right_count = 4 * 10**13
    counts = [("en", "x", 1, left_count), ("en", "y", 1, right_count)]
    ngrams_df = spark.createDataFrame(
        counts, "lang string, phrase string, n_words int, weight long"
    )
    candidates_df = spark.createDataFrame(
        [("en", "x y", phrase_count), ("en", "y y", phrase_count)],
        "lang string, phrase string, a long",
    )
    assert collect_sorted_tuples(
        collocations._score_weakest_splits(candidates_df, ngrams_df, 3), "score"
    ) == [(249_999,), (250_000,)]


def test_edge_case_rows(odd_docs):
    expected = reference_collocations(EDGE_CASE_ROWS, CollocationConfig(min_count=2))
    assert (
        expected
        and collect_sorted_tuples(
            mine_collocations(odd_docs, CollocationConfig(min_count=2)), *COLUMNS
        )
        == expected
    )
    n_words = reference_ngram_counts(EDGE_CASE_ROWS, 0)["en"][()]
    assert ("en", "", 0, n_words) in collect_sorted_tuples(
        find_frequent_ngrams(odd_docs, 3, 1000)
    )


def test_empty_input_and_documents_without_words(spark, no_docs):
    for docs in (no_docs, documents(spark, [(1, None), (2, "?! ...")])):
        assert collect_sorted_tuples(mine_collocations(docs), *COLUMNS) == []
