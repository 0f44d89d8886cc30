"""Test that row selection with a Bloom prefilter gives the same result as a plain join."""

from menuledger.llm.corpus import select_keyed_texts
from menuledger.llm.selection import drop_duplicate_documents, exclude_documents
from menuledger.operators import bloom
from tests.llm.support import documents, collect_sorted_tuples


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 8)
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in [0, 20, *range(400), 399]]
    )
    keys_df = select_keyed_texts(docs_df.filter("doc_id < 300")).selectExpr(
        "doc_key", "doc_key.doc_id < 10 AS kept"
    )
    assert collect_sorted_tuples(exclude_documents(docs_df, keys_df), "doc_id") == [
        (doc_id,) for doc_id in [*range(300, 400), 399]
    ]
    assert collect_sorted_tuples(
        drop_duplicate_documents(docs_df, keys_df), "doc_id"
    ) == [(doc_id,) for doc_id in [*range(10), *range(300, 400), 399]]
