"""Test deleted-interpolation scoring against an in-memory reference n-gram model."""

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from menuledger.llm import queries
from menuledger.llm.corpus import DOC_KEY
from menuledger.llm.lm_scoring import (
    InterpolationConfig,
    NgramModel,
    ScoringResult,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    read_sample_rows,
    collect_sorted_tuples,
)
from tests.support import SimulatedCrash, crash_before_commit

SMALL_TASK_CONFIG = InterpolationConfig(
    deleted_one_in=3, block_bytes=600, shard_tokens=150
)
WORDS = "the soup is hot cold and bread fresh".split()


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), ""]


class ReferenceModel:
    def __init__(self, texts, order=3):
        self.order = order
        self.counts = Counter(
            gram for text in texts for grams in self.grams(text) for gram in grams
        )
        self.contexts = Counter()
        for gram, count in self.counts.items():
            self.contexts[gram[:-1]] += count
        self.types = sum(len(gram) == 1 for gram in self.counts)

    def grams(self, text):
        padded = [None] * self.order + tokenize(text)
        ends = range(self.order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, self.order + 1)]
            for end in ends
        ]

    def score(self, text, weights):
        log_likelihood = 0
        for grams in self.grams(text):
            probability = 1 / (self.types + 1)
            for gram, bucket_weights in zip(grams, weights):
                if context_count := self.contexts[gram[:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    probability = (
                        weight * self.counts[gram] / context_count
                        + (1 - weight) * probability
                    )
            log_likelihood += math.log10(probability)
        return log_likelihood

    def row(self, text, weights):
        counts = [self.counts[(token,)] for token in tokenize(text)]
        train_tokens = self.contexts[()]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + self.types + 1))
            for count in counts
        )
        return (
            len(counts),
            np.count_nonzero(counts),
            train_tokens,
            base_score,
            self.score(text, weights),
        )


def generate_markov_texts(count):
    """Yield texts from a second-order Markov chain, where the previous two words usually determine the next."""
    rng = random.Random(3)
    for _ in range(count):
        word_ids = [rng.randrange(8), rng.randrange(8)]
        for _ in range(rng.randrange(25)):
            word_ids.append(
                (word_ids[-1] + 3 * word_ids[-2]) % 8
                if rng.random() < 0.7
                else rng.randrange(8)
            )
        yield " ".join(WORDS[word_id] for word_id in word_ids)


def assert_scores_match_reference(result, rows, training_texts, order=3):
    reference_model = ReferenceModel(training_texts, order)
    expected = sort_rows(
        (doc_id, *reference_model.row(text, result.weights))
        for doc_id, text, *_ in rows
    )
    actual = collect_sorted_tuples(
        result.scores,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_across_blocks_and_shards(cluster, order):
    rows = [
        *enumerate(generate_markov_texts(120)),
        (-1, "THE\tSoup\x0bis\xa0hot, Été  never seen"),
        (-2, "the soup"),
    ]
    config = replace(SMALL_TASK_CONFIG, order=order, max_iterations=2)
    result = score_documents(documents(cluster, rows), "doc_id >= 20", config)
    assert_scores_match_reference(
        result, rows, [text for doc_id, text in rows if doc_id >= 20], order
    )


def test_counts_are_summed_across_bundles_within_a_shard(small_bundles, tmp_path):
    rows = list(enumerate(generate_markov_texts(120)))
    config = replace(SMALL_TASK_CONFIG, max_iterations=1)
    docs = documents(small_bundles, rows)
    training_texts = [text for _, text in rows[20:]]
    assert_scores_match_reference(
        score_documents(docs, "doc_id >= 20", config), rows, training_texts
    )
    saved_model = NgramModel.fit(docs.filter("doc_id >= 20"), str(tmp_path), config)
    assert_scores_match_reference(
        ScoringResult(saved_model.score(docs), saved_model.weights),
        rows,
        training_texts,
    )


def test_fitted_weights_maximize_likelihood_of_deleted_split(spark):
    docs = documents(spark, enumerate(generate_markov_texts(300)))
    weights = score_documents(
        docs, model=replace(SMALL_TASK_CONFIG, block_bytes=9000)
    ).weights
    split_rows = docs.selectExpr(
        "text", f"pmod(xxhash64({DOC_KEY}), 3) = 0 AS deleted"
    ).collect()
    reference_model = ReferenceModel(
        [row.text for row in split_rows if not row.deleted]
    )

    def log_likelihood(candidate_weights):
        return sum(
            reference_model.score(row.text, candidate_weights)
            for row in split_rows
            if row.deleted
        )

    fitted_log_likelihood = log_likelihood(weights)
    assert fitted_log_likelihood > log_likelihood(np.full_like(weights, 0.5)) + 20
    for bucket in range(1, 10):
        for delta in (-0.1, 0.1):
            perturbed = weights.copy()
            perturbed[2, bucket] = np.clip(perturbed[2, bucket] + delta, 0.001, 0.999)
            assert log_likelihood(perturbed) < fitted_log_likelihood + 0.2


def test_text_probabilities_sum_to_one(spark):
    training_texts = ["", "a", "", "b a", "", "a", "", "b"] * 5
    texts = [""]
    for length in range(8):
        texts += [
            f"{text} {word}"
            for text in texts
            if len(text) == 2 * length
            for word in "ab?"
        ]
    rows = [(-1 - i, text) for i, text in enumerate(training_texts)] + list(
        enumerate(texts)
    )
    scores_df = score_documents(
        documents(spark, rows), "doc_id < 0", InterpolationConfig(max_iterations=3)
    ).scores
    assert (
        0.999
        < scores_df.filter("NOT trained").selectExpr("sum(pow(10, score))").first()[0]
        <= 1
    )


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_folder
):
    doc_ids = [row["doc_id"] for row in read_sample_rows(sample_folder)]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in doc_ids],
        }
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        connection.register("folds", folds)
        expected = sort_rows(connection.sql(queries.UNIGRAM_SCORES_SQL).fetchall())
    scores_df = queries.compute_language_model_scores(spark, sample_folder)
    assert collect_sorted_tuples(scores_df, *scores_df.columns[:6]) == [
        pytest.approx(row) for row in expected
    ]
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_saved_model_matches_reference_after_directory_is_moved(
    spark, cluster, odd_docs, no_docs, tmp_path
):
    rows = list(enumerate(generate_markov_texts(120)))
    training_rows = rows[20:]
    inference_rows = [*rows[:30], (-1, "THE\tSoup\x0bis\xa0hot, Été  never seen")]
    fitted_model = NgramModel.fit(
        documents(spark, training_rows),
        str(tmp_path / "new"),
        replace(SMALL_TASK_CONFIG, max_iterations=2),
    )
    loaded_model = NgramModel.load(
        cluster, str((tmp_path / "new").rename(tmp_path / "kept model"))
    )
    assert np.array_equal(loaded_model.weights, fitted_model.weights)
    for docs, input_rows in (
        (documents(cluster, inference_rows), inference_rows),
        (odd_docs, EDGE_CASE_ROWS),
        (no_docs, []),
    ):
        assert_scores_match_reference(
            ScoringResult(loaded_model.score(docs), loaded_model.weights),
            input_rows,
            [text for _, text in training_rows],
        )


def test_interrupted_fit_keeps_previous_model_and_missing_shard_raises(
    spark, no_docs, tmp_path, monkeypatch
):
    docs = documents(spark, [(1, "two words")])
    unigram_config = InterpolationConfig(order=1, max_iterations=1)
    NgramModel.fit(no_docs, str(tmp_path), unigram_config)
    crash_before_commit(monkeypatch, "_COMPLETE")
    with pytest.raises(SimulatedCrash):
        NgramModel.fit(docs, str(tmp_path), unigram_config)
    empty_model = NgramModel.load(spark, str(tmp_path))
    assert collect_sorted_tuples(empty_model.score(docs)) == [(1, 3, 0, 0, 0, 0, 1)]
    for shard in tmp_path.glob("run-000001/counts/*/*.parquet"):
        shard.unlink()
    with pytest.raises((PySparkException, Py4JJavaError), match="FileNotFoundError"):
        empty_model.score(docs)


def test_edge_case_rows(odd_docs):
    result = score_documents(
        odd_docs, "lang = 'en'", InterpolationConfig(max_iterations=2)
    )
    assert_scores_match_reference(
        result,
        EDGE_CASE_ROWS,
        [text for _, text, lang, _ in EDGE_CASE_ROWS if lang == "en"],
    )


def test_empty_training_set_and_empty_input(spark, no_docs):
    untrained_scores_df = score_documents(
        documents(spark, [(1, "two words")]), "FALSE"
    ).scores
    assert collect_sorted_tuples(untrained_scores_df) == [(1, False, 3, 0, 0, 0, 0, 1)]
    assert (
        collect_sorted_tuples(
            score_documents(no_docs).scores, *untrained_scores_df.columns
        )
        == []
    )
