"""Test the Naive Bayes language classifier against an unhashed reference and on held-out documents."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from menuledger.llm import language_id, queries
from menuledger.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
)
from tests.llm.support import (
    document_table,
    documents,
    random_text,
    read_sample_rows,
    collect_sorted_tuples,
)

# Synthetic training sentences.
TRAINING_ROWS = [
    (1, "The kitchen closes when the last table has left.", "en"),
    (2, "Which of these would you rather have?", "en"),
    (3, "Die Küche schließt, wenn der letzte Tisch gegangen ist.", "de"),
    (4, "Кухня закрывается, когда уходит последний гость.", "ru"),
    (5, "An unlabelled text teaches nothing.", None),
    (6, "12345", "digits"),
    (7, None, "en"),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_ROWS))


def ngrams(text):
    padded = f" {re.sub(r'[\W\d_]', ' ', text.lower())} "
    grams = (
        padded[start : start + n]
        for n in (1, 2, 3, 4)
        for start in range(len(padded) - n + 1)
    )
    return Counter(gram for gram in grams if gram != " " and "  " not in gram)


def posterior_without_hashing(text):
    texts_by_lang = {
        lang: [row[1] for row in TRAINING_ROWS[:4] if row[2] == lang]
        for lang in ("de", "en", "ru")
    }
    counts_by_lang = {
        lang: sum(map(ngrams, lang_texts), Counter())
        for lang, lang_texts in texts_by_lang.items()
    }
    total_counts = sum(counts_by_lang.values(), Counter())
    scores = {
        lang: len(texts_by_lang[lang])
        * math.prod(
            ((counts[g] + 0.1) / (counts.total() + 0.1 * len(total_counts))) ** n
            for g, n in ngrams(text).items()
            if total_counts[g]
        )
        for lang, counts in counts_by_lang.items()
    }
    return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


@pytest.mark.parametrize("block_languages", [3, 1])
def test_scores_match_reference_naive_bayes_posteriors(spark, model, block_languages):
    texts = ["the table", "DER Tisch!", "гость", "ch", "n", "中文"]
    blocked_model = replace(model, block_languages=block_languages)
    _, languages, scores = zip(
        *collect_sorted_tuples(
            identify_languages(documents(spark, enumerate(texts)), blocked_model)
        )
    )
    expected_languages, expected_scores = zip(*map(posterior_without_hashing, texts))
    assert model.languages == ("de", "en", "ru") and languages == expected_languages
    assert scores == pytest.approx(expected_scores, rel=1e-2)


def test_ngrams_are_counted_once_across_chunk_boundaries(monkeypatch):
    texts = ["Ein Satz, noch  ein Satz.", "", "?!", "x", "And one more"]
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 5)
    totals = np.zeros(len(texts), int)
    for chunk in language_id._iter_ngram_counts(texts):
        totals[chunk.texts] += np.add.reduceat(chunk.counts, chunk.starts)
    assert totals.tolist() == [ngrams(text).total() for text in texts]


def test_very_long_text_is_classified_without_truncation(spark, model):
    docs = documents(
        spark, [(1, "the last table " * 30_000 + "der letzte Tisch gegangen " * 40_000)]
    )
    assert collect_sorted_tuples(identify_languages(docs, model), "lang_pred") == [
        ("de",)
    ]


def test_accuracy_on_held_out_documents(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_folder)
    }
    predictions = queries.predict_document_languages(spark, sample_folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, "same text", "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "en")
        for doc_id in range(8)
    ]
    pq.write_table(
        document_table(rows + [row for row in rows if row[2] == "secret"] * 9),
        tmp_path / "documents.parquet",
    )
    assert set(
        collect_sorted_tuples(
            queries.predict_document_languages(spark, str(tmp_path)),
            "lang_pred",
            "score",
        )
    ) == {("en", 1.0)}


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = documents(spark, [(1, "twin", "zz"), (2, "twin", "aa")])
    tied_model = LanguageModel.fit(docs)
    for blocked_model in (tied_model, replace(tied_model, block_languages=1)):
        assert collect_sorted_tuples(
            identify_languages(docs.union(docs), blocked_model)
        ) == [(doc_id, "aa", 0.5) for doc_id in (1, 1, 2, 2)]
    assert drop_unidentified(docs, tied_model).isEmpty()


def test_keeps_only_allowed_languages(spark, model):
    assert collect_sorted_tuples(
        drop_unidentified(documents(spark, TRAINING_ROWS), model, ["de", "ru"]),
        "doc_id",
    ) == [(3,), (4,)]


def test_classifies_many_languages_across_blocks(spark):
    rows = [
        (doc_id, random_text(doc_id, 20), f"language {doc_id}") for doc_id in range(300)
    ]
    large_model = LanguageModel.fit(documents(spark, rows))
    assert (
        len(next(large_model.blocks()).log_probabilities)
        == language_id.LANGUAGES_PER_BLOCK
    )
    assert collect_sorted_tuples(
        identify_languages(documents(spark, rows), large_model)
    ) == [(doc_id, lang, 1) for doc_id, _, lang in rows]


def test_drops_unknown_scripts_and_random_text_but_keeps_held_out_text(
    spark, sample_folder
):
    sample_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    fitted_model = LanguageModel.fit(sample_df.filter(f"NOT ({queries.HELD_OUT})"))
    held_out_df = sample_df.filter(queries.HELD_OUT)
    out_of_distribution_texts = [
        TRAINING_ROWS[3][1],
        "これは日本語の文章です。今日は天気がいいです。",
        *(random_text(i, 10 + i) for i in range(100)),
    ]
    assert drop_unidentified(
        documents(spark, enumerate(out_of_distribution_texts)), fitted_model
    ).isEmpty()
    assert (
        drop_unidentified(held_out_df, fitted_model).count()
        >= 0.99 * held_out_df.count()
    )


def test_edge_case_rows(odd_docs):
    predictions = collect_sorted_tuples(
        identify_languages(odd_docs, LanguageModel.fit(odd_docs))
    )
    assert [row[0] for row in predictions] == [None, -6, 1, 2, 3, 4, 4, 5, 5]
    assert [row for row in predictions if row[1] == "und"] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
    ]


def test_empty_input_and_empty_training_set(spark, no_docs, model):
    assert (
        collect_sorted_tuples(
            identify_languages(no_docs, model), "doc_id", "lang_pred", "score"
        )
        == []
    )
    assert collect_sorted_tuples(
        identify_languages(
            documents(spark, TRAINING_ROWS[:1]), LanguageModel.fit(no_docs)
        )
    ) == [(1, "und", 0)]
