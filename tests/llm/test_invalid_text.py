"""Operators tolerate invalid UTF-8 in a string column, as produced by casting crawled binary payloads."""

import pytest

from menuledger.llm.alignment import find_token_links
from menuledger.llm.collocations import CollocationConfig, mine_collocations
from menuledger.llm.decontamination import flag_contamination
from menuledger.llm.exact_dedup import find_exact_duplicates
from menuledger.llm.jaccard_join import cluster_near_duplicates
from menuledger.llm.language_id import LanguageModel, identify_languages
from menuledger.llm.licenses import scan_licenses
from menuledger.llm.line_dedup import BoilerplateConfig, remove_boilerplate
from menuledger.llm.lm_scoring import score_documents
from menuledger.llm.packing import pack_documents
from menuledger.llm.pii import find_personal_data
from menuledger.llm.tokens import Vocabulary, get_tokenizer_path
from tests.llm.support import documents, collect_sorted_tuples

# Synthetic rows, corrupted on purpose with Latin-1 bytes and a truncated multi-byte character.
INVALID_UTF8_ROWS = [
    (
        1,
        b"Caf\xe9 du coin, all rights reserved\n\xc9crivez \xe0 chef@example.org ce soir",
        "fr",
        "a",
    ),
    (
        2,
        b"Caf\xe9 du coin, all rights reserved\nThe soup costs five \xe2\x82",
        "en",
        "b",
    ),
    (3, "Un texte intact, déjà vu.".encode(), "fr", "c"),
]
OPERATORS = {
    "languages": lambda docs: identify_languages(docs, LanguageModel.fit(docs)),
    "lines": lambda docs: remove_boilerplate(
        docs, spread=BoilerplateConfig(min_sites=2)
    ),
    "no lines": remove_boilerplate,
    "scores": lambda docs: score_documents(docs).scores.select(
        "doc_id", "n_tokens", "base_score"
    ),
    "phrases": lambda docs: mine_collocations(docs, CollocationConfig(min_count=2)),
    "alignment": lambda docs: find_token_links(
        docs, get_tokenizer_path(), get_tokenizer_path("piece_bpe_32k.model")
    ),
    "packing": lambda docs: pack_documents(
        docs, Vocabulary(get_tokenizer_path(), 1)
    ).select("doc_id", "ids"),
    "licences": lambda docs: scan_licenses(docs).select("doc_id", "n_words", "labels"),
    "personal data": find_personal_data,
}


@pytest.fixture(scope="module")
def damaged(spark):
    binary_df = spark.createDataFrame(
        INVALID_UTF8_ROWS, "doc_id long, text binary, lang string, source string"
    ).coalesce(1)
    return binary_df.withColumn("text", binary_df["text"].cast("string"))


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_bytes_are_decoded_as_replacement_characters(spark, damaged, name):
    sanitized_df = documents(
        spark,
        [
            (doc_id, text.decode(errors="replace"), *rest)
            for doc_id, text, *rest in INVALID_UTF8_ROWS
        ],
    )
    assert collect_sorted_tuples(OPERATORS[name](damaged)) == collect_sorted_tuples(
        OPERATORS[name](sanitized_df)
    )


def test_detects_duplicates_and_contamination_in_invalid_utf8(damaged):
    docs = damaged.union(damaged.withColumn("doc_id", -damaged["doc_id"]))
    benchmark_df = damaged.filter("doc_id = 2").selectExpr("doc_id AS item_id", "text")
    doc_ids = [-3, -2, -1, 1, 2, 3]
    assert collect_sorted_tuples(find_exact_duplicates(docs), "doc_id", "keep_id") == [
        (doc_id, abs(doc_id)) for doc_id in doc_ids
    ]
    assert collect_sorted_tuples(
        cluster_near_duplicates(docs), "doc_id", "component_id"
    ) == [(doc_id, -abs(doc_id)) for doc_id in doc_ids]
    assert collect_sorted_tuples(
        flag_contamination(docs, benchmark_df), "doc_id", "contaminated"
    ) == [(doc_id, abs(doc_id) == 2) for doc_id in doc_ids]
