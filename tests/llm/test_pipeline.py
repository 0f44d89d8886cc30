"""Test that each corpus pipeline stage removes only the documents it targets."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    document_table,
    random_text,
    token_ids,
    collect_sorted_tuples,
    replace_words,
)

BENCHMARK_ITEM = random_text("benchmark item", 30)
CLEAN_DOCS = {doc_id: random_text(doc_id, 120) for doc_id in range(10, 30)}
DIRTY_DOCS = {
    1: "1234 $$$ 5678",
    2: CLEAN_DOCS[10].upper(),
    40: replace_words(CLEAN_DOCS[11], [60]),
    41: f"{random_text('host', 100)} {replace_words(BENCHMARK_ITEM, [8, 16, 24])}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        document_table((*row, "en") for row in (CLEAN_DOCS | DIRTY_DOCS).items()),
        path / "documents.parquet",
    )
    pq.write_table(
        document_table([(0, BENCHMARK_ITEM)]).rename_columns({"doc_id": "item_id"}),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_filter_removes_only_its_target_document(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), dirty_doc_id in zip(corpus_pipeline.STAGES, DIRTY_DOCS):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert filtered_df.schema == docs_df.schema and collect_sorted_tuples(
            filtered_df
        ) == collect_sorted_tuples(docs_df.filter(f"doc_id <> {dirty_doc_id}"))
        docs_df = filtered_df


def test_packs_clean_documents_without_truncation(spark, folder):
    packed_lengths_df = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    )
    assert collect_sorted_tuples(packed_lengths_df) == [
        (doc_id, len(token_ids(text)) + 1) for doc_id, text in CLEAN_DOCS.items()
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, -6, 4, 4, 5, 5]),
        ("exact_dedup", [None, -6, 2, 3, 4, 5, 5]),
        ("jaccard_join", [None, -6, 1, 2, 3, 4, 5, 5]),
        ("decontamination", [None, -6, 1, 2, 3, 4, 4, 5, 5]),
    ],
)
def test_filters_handle_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name, ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    filtered_df = stage(spark, odd_docs, folder)
    assert filtered_df.columns == odd_docs.columns and collect_sorted_tuples(
        filtered_df, "doc_id", "row"
    ) == [(doc_id, "row") for doc_id in ids]
    assert collect_sorted_tuples(stage(spark, no_docs, folder), *no_docs.columns) == []


def test_packing_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs
):
    assert corpus_pipeline.pack(spark, odd_docs, folder).filter(
        "start = 0"
    ).count() == len(EDGE_CASE_ROWS)
    assert corpus_pipeline.pack(spark, no_docs, folder).isEmpty()


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, folder, odd_docs
):
    unlabelled_df = odd_docs.selectExpr(
        "doc_id", "text", "CAST(NULL AS string) AS lang"
    )
    assert corpus_pipeline.identify_language(spark, unlabelled_df, folder).count() == 6
