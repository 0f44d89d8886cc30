"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform distribution
over the vocabulary plus one unknown token. The weight of an estimate depends on its context count, grouped into
power-of-two buckets. To fit the weights, part of the training text is held out and predicted from the counts of the
rest; expectation-maximisation (EM) maximises its likelihood. Texts are then scored with the counts of both splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from menuledger import storage
from menuledger.llm import packed
from menuledger.llm.corpus import DOC_KEY, select_texts
from menuledger.llm.count_tables import CountTables
from menuledger.llm.ngram_counts import (
    BLOCK_BYTES,
    SHARD_TOKENS,
    CountedCorpus,
    CountedTokens,
    Part,
    CorpusTotals,
    counted,
)
from menuledger.llm.tasks import Batches, map_batches
from menuledger.operators.frames import aggregate, with_columns
from menuledger.sinks.runs import Run, latest_run_folder, read_run_metadata
from menuledger.workspace import store, stored

NUM_BUCKETS = 64
_EVENT_SCHEMA = "estimates binary, buckets binary, repeats binary"
_EXPECTATION_SCHEMA = "cell long, chosen double, reached double"
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class InterpolationConfig:
    """Settings for a model of n-grams up to ``order``, holding out one in ``deleted_one_in`` training documents.

    The weights are fitted on the held-out documents until every weight changes by less than ``tolerance``, or for at
    most ``max_iterations``. ``block_bytes`` and ``shard_tokens`` control task size and do not affect the result.
    """

    order: int = 3
    deleted_one_in: int = 10
    tolerance: float = 0.002
    max_iterations: int = 50
    block_bytes: int = BLOCK_BYTES
    shard_tokens: int = SHARD_TOKENS

    def __post_init__(self) -> None:
        if self.order < 1 or self.deleted_one_in < 2:
            raise ValueError(
                "The order must be at least 1, and some training documents must be retained"
            )


class ScoringResult(NamedTuple):
    """Document ``scores`` and fitted ``weights``. ``weights[n - 1, b]`` applies to order n and b-bit context counts."""

    scores: DataFrame
    weights: np.ndarray


def _compute_ml_estimates(tokens: CountedTokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood estimates and context count buckets, indexed by order and token."""
    context_counts = tokens.context_counts()
    return tokens.counts / np.maximum(context_counts, 1), np.array(
        [np.frexp(row)[1] for row in context_counts], np.uint8
    )


def _interpolate_probabilities(
    estimates: np.ndarray, buckets: np.ndarray, weights: np.ndarray, types: int
) -> list[np.ndarray]:
    """Return each token's probability under the uniform model, then under the interpolated model of each order."""
    probs = [np.full(estimates.shape[1], 1 / (types + 1))]
    for estimate, bucket, order_weights in zip(estimates, buckets, weights):
        probs.append(probs[-1] + order_weights[bucket] * (estimate - probs[-1]))
    return probs


def _count_held_out_events(tokens: CountedTokens) -> pa.Table:
    """Group a held-out block's tokens into events with identical estimates and buckets, and count each event."""
    estimates, buckets = _compute_ml_estimates(tokens)
    columns = {
        f"column_{i}": column
        for i, column in enumerate([*estimates.astype(np.float32), *buckets])
    }
    events = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    event_columns = [events[name].to_numpy() for name in columns]
    return pa.table(
        {
            "estimates": packed.to_binary_array(
                np.concatenate(event_columns[: len(estimates)])
            ),
            "buckets": packed.to_binary_array(
                np.concatenate(event_columns[len(estimates) :])
            ),
            "repeats": packed.encode_varints(events["count_all"].to_numpy()),
        }
    )


def _expectation_step(batches: Batches, weights: np.ndarray, types: int) -> Batches:
    """Compute, per order and bucket, the expected counts of tokens that reach that order and that it generates."""
    chosen = np.zeros_like(weights)
    reached = np.zeros_like(weights)
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        estimates = (
            packed.flatten_bytes(block["estimates"])[0]
            .view(np.float32)
            .reshape(len(weights), -1)
        )
        buckets = (
            packed.flatten_bytes(block["buckets"])[0]
            .astype(np.intp)
            .reshape(len(weights), -1)
        )
        probs = _interpolate_probabilities(estimates, buckets, weights, types)
        remaining_mass = packed.decode_varints(block["repeats"])
        for n in reversed(range(len(weights))):
            assigned_mass = (
                remaining_mass * weights[n][buckets[n]] * estimates[n] / probs[n + 1]
            )
            chosen[n] += np.bincount(buckets[n], assigned_mass, NUM_BUCKETS)
            reached[n] += np.bincount(buckets[n], remaining_mass, NUM_BUCKETS)
            remaining_mass = remaining_mass - assigned_mass
    cells = np.flatnonzero(reached)
    yield pa.record_batch(
        {"cell": cells, "chosen": chosen.flat[cells], "reached": reached.flat[cells]}
    )


def _maximisation_step(chosen: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """Re-estimate the weights, with add-half smoothing to avoid 0 and 1. Empty buckets are interpolated."""
    weights = np.full(chosen.shape, 0.5)
    for order_weights, order_chosen, order_reached in zip(weights, chosen, reached):
        if len(observed := np.flatnonzero(order_reached[1:]) + 1):
            order_weights[:] = np.interp(
                np.arange(NUM_BUCKETS),
                observed,
                (order_chosen[observed] + 0.5) / (order_reached[observed] + 1),
            )
    # An unseen context has no estimate, so it gets zero weight.
    weights[:, 0] = 0
    return weights


def _fit_weights(held_out: CountedCorpus, model: InterpolationConfig) -> np.ndarray:
    chosen, reached = np.zeros((2, model.order, NUM_BUCKETS))
    weights = _maximisation_step(chosen, reached)
    with stored(
        held_out.map(_count_held_out_events, _EVENT_SCHEMA), "held-out-counts"
    ) as events:
        for _ in range(model.max_iterations):
            expected_counts = map_batches(
                events,
                partial(
                    _expectation_step, weights=weights, types=held_out.totals.types
                ),
                _EXPECTATION_SCHEMA,
            )
            sums = aggregate(
                expected_counts, ["cell"], chosen="sum(chosen)", reached="sum(reached)"
            )
            for row in sums.coalesce(1).collect():
                chosen.flat[row.cell], reached.flat[row.cell] = row.chosen, row.reached
            prev_weights, weights = weights, _maximisation_step(chosen, reached)
            if np.abs(weights - prev_weights).max() < model.tolerance:
                break
    return weights


def _score_block(tokens: CountedTokens, weights: np.ndarray) -> pa.Table:
    doc_starts = tokens.offsets[:-1]
    totals = tokens.totals
    counts = tokens.counts[0]
    return pa.table(
        {
            "doc_id": tokens.doc_ids,
            "trained": np.full(len(doc_starts), tokens.part != Part.UNSEEN),
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), totals.tokens),
            "base_score": np.add.reduceat(
                np.log10((counts + 1) / (totals.tokens + totals.types + 1)), doc_starts
            ),
            "score": np.add.reduceat(
                np.log10(
                    _interpolate_probabilities(
                        *_compute_ml_estimates(tokens), weights, totals.types
                    )[-1]
                ),
                doc_starts,
            ),
        }
    )


@contextmanager
def _fit_model(
    docs: DataFrame, training: str, model: InterpolationConfig
) -> Iterator[tuple[CountedCorpus, np.ndarray]]:
    """Yield the full corpus annotated with training counts, and the fitted interpolation weights."""
    split_expr = f"IF(pmod(xxhash64({DOC_KEY}), {model.deleted_one_in}) = 0, {Part.DELETED}, {Part.RETAINED})"
    texts = select_texts(docs, f"IF({training}, {split_expr}, {Part.UNSEEN}) AS part")
    with (
        packed.bulky_rows(docs.sparkSession),
        counted(texts, model.order, model.block_bytes, model.shard_tokens) as (
            corpus,
            held_out,
        ),
    ):
        yield corpus, _fit_weights(held_out, model)


def _score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    scores = store(
        corpus.map(partial(_score_block, weights=weights), _SCORE_SCHEMA), "scores"
    )
    return with_columns(scores, perplexity="pow(10, -score / n_tokens)")


def score_documents(
    docs: DataFrame,
    training: str = "TRUE",
    model: InterpolationConfig = InterpolationConfig(),
) -> ScoringResult:
    """Score every document with a model trained on those that match the SQL predicate ``training``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended; a null or empty text has
    only that token. Each row gets its ``doc_id``, whether it was ``trained`` on, its ``n_tokens`` and ``n_known``
    tokens, the number of ``train_tokens``, its log10 probability under an add-one unigram model (``base_score``) and
    under the interpolated one (``score``), and the latter's ``perplexity``.

    Duplicate rows are each counted and get the same score. Rows with a null predicate are excluded from training.
    Without training text every token is unknown and both scores are 0; without held-out documents the weights are
    0.5. Training documents score far better than unseen ones, so only compare scores within each group.
    """
    with _fit_model(docs, training, model) as (corpus, weights):
        return ScoringResult(_score_corpus(corpus, weights), weights)


@dataclass(frozen=True)
class NgramModel:
    """A persisted n-gram model, for scoring later crawls consistently and without the training text."""

    settings: InterpolationConfig
    counts: CountTables
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        output: str,
        settings: InterpolationConfig = InterpolationConfig(),
    ) -> NgramModel:
        """Train on all documents and write a new run under ``output``. The previous run stays current until then."""
        with (
            Run(docs.sparkSession, output) as run,
            _fit_model(docs, "TRUE", settings) as (corpus, weights),
        ):
            counts = CountTables.write(
                corpus, f"{run.folder}/counts", settings.order, settings.shard_tokens
            )
            run.record.update(settings=asdict(settings), weights=weights.tolist())
            run.record.update(shards=counts.shards, totals=counts.totals._asdict())
        return cls(settings, counts, weights)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> NgramModel:
        """Load the latest complete model under ``output``. The count tables are not read into memory."""
        folder = storage.qualify_path(spark, latest_run_folder(spark, output))
        metadata = read_run_metadata(spark, folder)
        settings = InterpolationConfig(**metadata["settings"])
        counts = CountTables(
            f"{folder}/counts",
            settings.order,
            metadata["shards"],
            CorpusTotals(**metadata["totals"]),
        )
        return cls(settings, counts, np.array(metadata["weights"]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents as :func:`score_documents` does, including edge cases, but omit the ``trained`` column."""
        with (
            packed.bulky_rows(docs.sparkSession),
            self.counts.counted(
                select_texts(docs), self.settings.block_bytes
            ) as corpus,
        ):
            return _score_corpus(corpus, self.weights).drop("trained")
