"""Test that spaced seeds find exactly the same overlaps as a brute-force comparison of every alignment."""

import random
import re
from itertools import combinations

import pytest

from menuledger.llm import queries
from menuledger.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
    find_contamination_matches,
    item_coverage,
)
from tests.llm.support import (
    VERY_LONG_TEXT,
    documents,
    random_text,
    uses_python_udf,
    read_sample_rows,
    collect_sorted_tuples,
    replace_words,
)


def make_benchmark_df(spark, *texts):
    return documents(spark, enumerate(texts)).selectExpr("doc_id AS item_id", "text")


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def is_contaminated(doc_words, item_words):
    window_size, max_mismatches = (
        (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    )
    return len(item_words) >= 8 and any(
        sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + window_size],
                item_words[item_start : item_start + window_size],
            )
        )
        <= max_mismatches
        for doc_start in range(len(doc_words) - window_size + 1)
        for item_start in range(len(item_words) - window_size + 1)
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    item = random_text("item", 13)
    substitutions = [
        positions
        for count in (0, 1, 2, 3)
        for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark,
        [
            (doc_id, replace_words(item, positions))
            for doc_id, positions in enumerate(substitutions)
        ],
    )
    result_df = flag_contamination(docs, make_benchmark_df(spark, item))
    assert collect_sorted_tuples(result_df, "doc_id", "contaminated") == [
        (doc_id, len(positions) < 3) for doc_id, positions in enumerate(substitutions)
    ]
    assert not uses_python_udf(result_df)


def test_matches_reference_on_small_vocabulary(cluster):
    rng = random.Random(5)
    items = [rng.choices("abc", k=n) for n in (7, 8, 9, 12, 13, 14, 30, 60)]
    texts = [rng.choices("abc", k=rng.randint(0, 70)) for _ in range(150)] + items
    items += [items[-1][5:40], items[-1][20:] + items[-2], items[1]]
    docs = documents(cluster, enumerate(map(" ".join, texts)))
    matches = find_contamination_matches(
        docs, make_benchmark_df(cluster, *map(" ".join, items))
    )
    pairs_df = (
        matches.windows.filter("significant")
        .drop("item_id")
        .join(matches.members, "passage_class")
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if is_contaminated(text, item)
    }
    assert set(collect_sorted_tuples(pairs_df, "doc_key.doc_id", "item_id")) == expected
    assert 20 < len({doc_id for doc_id, _ in expected}) < 140


def test_shared_prompt_scales_linearly_without_losing_matches(spark):
    prompt, count = random_text("prompt", 20), 2000
    docs = documents(
        spark,
        [(doc_id, f"intro{doc_id} {prompt} answer{doc_id}") for doc_id in range(count)],
    )
    matches = find_contamination_matches(
        docs,
        make_benchmark_df(
            spark, *(f"{prompt} question{item_id}" for item_id in range(count))
        ),
    )
    assert (
        matches.windows.count() < 10 * count
        and matches.windows.select("doc_key").distinct().count() == count
    )
    ((passage_class,),) = collect_sorted_tuples(
        matches.windows.select("passage_class").distinct()
    )
    assert collect_sorted_tuples(matches.members) == [
        (passage_class, item_id) for item_id in range(count)
    ]


def test_item_prefix_and_suffix_are_separate_overlaps(spark):
    item = random_text("two ends", 200)
    docs = documents(spark, [(1, replace_words(item, range(13, 187)))])
    benchmark = make_benchmark_df(spark, item)
    assert collect_sorted_tuples(
        find_benchmark_overlaps(docs, benchmark), "start_word", "end_word"
    ) == [(0, 13), (187, 200)]
    assert collect_sorted_tuples(
        flag_contamination(docs, benchmark), "longest_overlap"
    ) == [(13,)]


def test_short_items_are_report_only_unless_min_item_words_is_lowered(spark):
    benchmark = make_benchmark_df(
        spark, "Two plus two?", "?!", random_text(1, 8), random_text(2, 13)
    )
    expected = [
        (0, 3, "reported only"),
        (1, 0, "none"),
        (2, 8, "whole"),
        (3, 13, "tolerant"),
    ]
    assert collect_sorted_tuples(item_coverage(benchmark)) == expected
    docs = documents(spark, [(1, "So two plus two"), (2, "two plus three")])
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark, OverlapConfig(min_item_words=1)), "doc_id"
    ) == [(2,)]


def test_locates_overlaps_ignoring_case_and_punctuation(spark):
    item = random_text("long item", 40)
    passage = ", ".join(replace_words(item, [20, 27]).split()[:35]).upper()
    docs = documents(
        spark,
        [
            (1, f"{random_text('before', 7)}: {passage}."),
            (2, "一个用于测试的很长的中文句子。"),
        ],
    )
    overlaps = find_benchmark_overlaps(
        docs, make_benchmark_df(spark, item, "这是一个用于测试的很长的中文句")
    )
    spans = collect_sorted_tuples(
        overlaps,
        "doc_key.doc_id",
        "item_id",
        "start_word",
        "end_word",
        "item_start",
        "altered",
    )
    assert spans == [(1, 0, 7, 42, 0, True), (2, 1, 0, 13, 2, False)]


def test_query_flags_documents_containing_benchmark_items(spark, sample_folder):
    items = [
        f" {' '.join(split_words(row['text']))} "
        for row in read_sample_rows(sample_folder, "benchmark")
    ]
    normalized_texts = {
        row["doc_id"]: f" {' '.join(split_words(row['text']))} "
        for row in read_sample_rows(sample_folder)
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    results = queries.find_contaminated_documents(spark, sample_folder).collect()
    flagged = {row.doc_id: row.item_ids for row in results if row.contaminated}
    assert (
        len(results) == len(normalized_texts)
        and exact_match_ids
        and exact_match_ids <= flagged.keys()
    )
    assert all(
        is_contaminated(normalized_texts[doc_id].split(), items[item_id].split())
        for doc_id, item_ids in flagged.items()
        for item_id in item_ids
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=("111111",))


def test_edge_case_rows_and_benchmark_items(spark, odd_docs):
    long_text_suffix = " ".join(VERY_LONG_TEXT.split()[-20:])
    null_id_text = "A row without an id of its own"
    benchmark = make_benchmark_df(
        spark, long_text_suffix, None, "", null_id_text, "Twice the very same row"
    )
    benchmark = benchmark.union(benchmark).selectExpr(
        "nullif(item_id, 3) AS item_id", "text", "1 AS seed"
    )
    results = collect_sorted_tuples(flag_contamination(odd_docs, benchmark))
    assert results[:2] == [(None, True, [], 8, []), (-6, True, [0], 20, [])]
    assert results[2:] == [
        (doc_id, False, [], 0, [4] * (doc_id == 4)) for doc_id in (1, 2, 3, 4, 4, 5, 5)
    ]
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [row[:1] for row in results[2:]]


def test_empty_tables(spark, no_docs):
    assert flag_contamination(
        no_docs, make_benchmark_df(spark, random_text(1, 20))
    ).isEmpty()
    assert collect_sorted_tuples(
        flag_contamination(
            documents(spark, [(1, random_text(1, 20))]), make_benchmark_df(spark)
        )
    ) == [(1, False, [], 0, [])]
