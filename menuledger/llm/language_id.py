"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in every task and sums the counts in Spark. The model is a languages-by-buckets
matrix of log probabilities. It is broadcast in blocks of a bounded number of languages. Each batch of texts is
multiplied with a block as a sparse matrix, and the per-block predictions and total likelihoods are merged.

The posterior only ranks the known languages, and is near 1 for almost any long text. To detect texts in an unknown
language, a text's likelihood is also compared with that of the predicted language's training text.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from menuledger.llm.corpus import (
    DOC_KEY_TYPE,
    TEXT,
    select_keyed_texts,
    low_footprint_settings,
)
from menuledger.llm.selection import exclude_documents
from menuledger.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from menuledger.operators.frames import aggregate
from menuledger.workspace import store, make_rolling_store

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.1
# Each language adds 1 MB to a broadcast block, and each block is one pass over the texts.
LANGUAGES_PER_BLOCK = 64
# Pseudo-count of typical n-grams added when averaging a text's surprise, since short texts give little evidence.
BENEFIT_OF_DOUBT = 100

# Document counts are stored alongside the n-gram counts, in a reserved bucket.
_DOC_COUNT_BUCKET = NUM_BUCKETS
_CHARS_AT_ONCE = 1 << 18
_MAX_BUFFERED_LANGUAGES = 32
_SPACE, _TEXT_END = 0x20, 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, logit double, total double, surprise double, unseen_share double, readable boolean"


@dataclass(frozen=True)
class AcceptanceThresholds:
    """Thresholds for accepting a text's predicted language; see :func:`identify_languages` for the metrics."""

    min_score: float = 0.65
    max_surprise: float = 2.5
    max_unseen_share: float = 0.6


class _SparseCounts(NamedTuple):
    """A sparse matrix chunk: row ``texts[k]`` has the ``buckets`` and ``counts`` from ``starts[k]`` to the next start."""

    texts: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@functools.cache
def _build_char_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _has_letter(texts: Sequence[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts], bool)


def _iter_ngram_counts(texts: Sequence[str]) -> Iterator[_SparseCounts]:
    """Yield n-gram counts for the texts, one bounded chunk of characters at a time. Callers must sum the chunks."""
    joined = "".join(f" {text}  " for text in texts)
    offsets = sizes_to_offsets([len(text) + 3 for text in texts])
    key_type = np.uint32 if len(texts) <= 1 << (32 - BUCKET_BITS) else np.uint64
    for chunk_start in range(0, len(joined), _CHARS_AT_ONCE):
        chunk = joined[
            chunk_start : chunk_start + _CHARS_AT_ONCE + MAX_NGRAM_LENGTH - 1
        ]
        chars = _build_char_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        )
        ends = offsets[1:] - 1 - chunk_start
        chars[ends[(ends >= 0) & (ends < len(chars))]] = _TEXT_END
        lengths = np.diff(np.clip(offsets - chunk_start, 0, len(chars)))
        key_prefixes = np.repeat(
            np.arange(len(texts), dtype=key_type) << BUCKET_BITS, lengths
        )
        keys = np.sort(
            np.concatenate(
                [
                    (key_prefixes[: len(valid)] | b)[valid]
                    for b, valid in _hash_ngrams(chars)
                ]
            )
        )
        if len(keys):
            run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            unique_keys = keys[run_starts].astype(np.int64)
            starts = np.flatnonzero(np.diff(unique_keys >> BUCKET_BITS, prepend=-1))
            counts = np.diff(run_starts, append=len(keys))
            yield _SparseCounts(
                unique_keys[starts] >> BUCKET_BITS,
                starts,
                unique_keys & (NUM_BUCKETS - 1),
                counts,
            )


def _hash_ngrams(chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at each position and a validity mask.

    An n-gram is invalid if it is a single space, contains consecutive spaces or crosses a text boundary.
    """
    is_letter = chars > _SPACE
    pair_has_letter = is_letter[1:] | is_letter[:-1]
    hashes = chars[:_CHARS_AT_ONCE] * _HASH_MULTIPLIER
    yield hashes >> (32 - BUCKET_BITS), is_letter[:_CHARS_AT_ONCE]
    valid = np.ones(len(hashes), bool)
    for offset in range(1, MAX_NGRAM_LENGTH):
        next_chars = chars[offset : offset + _CHARS_AT_ONCE]
        hashes = hashes[: len(next_chars)]
        hashes = ((hashes ^ (hashes >> 15)) + next_chars) * _HASH_MULTIPLIER
        valid = (
            valid[: len(next_chars)]
            & pair_has_letter[offset - 1 : offset - 1 + len(next_chars)]
        )
        yield hashes >> (32 - BUCKET_BITS), valid


def _flush_counts(totals: dict[str, np.ndarray]) -> Batches:
    while totals:
        lang, counts = totals.popitem()
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def _count_by_language(batches: Batches) -> Batches:
    totals: dict[str, np.ndarray] = {}
    for batch in slice_text_batches(batches):
        for lang in batch["lang"].unique().to_pylist():
            if lang not in totals and len(totals) == _MAX_BUFFERED_LANGUAGES:
                yield from _flush_counts(totals)
            counts = totals.setdefault(lang, np.zeros(NUM_BUCKETS + 1, np.int64))
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            counts[_DOC_COUNT_BUCKET] += _has_letter(texts).sum()
            for chunk in _iter_ngram_counts(texts):
                np.add.at(counts, chunk.buckets, chunk.counts)
    yield from _flush_counts(totals)


def count_ngrams(labelled_docs: DataFrame, label: str = "lang") -> DataFrame:
    """Aggregate the labelled rows into training counts with columns ``lang``, ``bucket`` and ``n``.

    Persist this table to save the model. Tables from several corpora can be unioned.
    """
    texts = labelled_docs.selectExpr(
        f"{TEXT} AS text", f"CAST({label} AS string) AS lang"
    ).filter("lang IS NOT NULL")
    counts = map_batches(texts, _count_by_language, "lang string, bucket long, n long")
    return aggregate(counts, ["lang", "bucket"], n="sum(n)")


class LanguageBlock(NamedTuple):
    """A subset of a model's ``languages``, with their log priors and per-bucket log probabilities.

    Buckets that are ``unseen`` in every language are ignored when classifying, as smoothing them would favour the
    rarest language. ``floors`` holds the smoothed log probability that each language would give such a bucket.
    ``usual`` holds the mean leave-one-out log probability of each language's training n-grams.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    floors: np.ndarray
    usual: np.ndarray
    unseen: np.ndarray

    def judge(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        """Return each text's best language in this block, its ``logit``, the log-sum-exp ``total`` and fit metrics."""
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        n_ngrams, n_unseen = np.zeros((2, len(texts)))
        for chunk in _iter_ngram_counts(texts):
            n_ngrams[chunk.texts] += np.add.reduceat(chunk.counts, chunk.starts)
            for totals, weights in zip(
                [n_unseen, *log_likelihoods], [self.unseen, *self.log_probabilities]
            ):
                totals[chunk.texts] += np.add.reduceat(
                    weights[chunk.buckets] * chunk.counts, chunk.starts
                )
        logits = log_likelihoods + self.log_priors[:, None]
        best = logits.argmax(axis=0)
        best_log_likelihood = (
            log_likelihoods[best, np.arange(len(texts))] + n_unseen * self.floors[best]
        )
        return {
            "lang_pred": np.array(self.languages, object)[best],
            "logit": logits.max(axis=0),
            "total": np.logaddexp.reduce(logits, axis=0),
            "surprise": (n_ngrams * self.usual[best] - best_log_likelihood)
            / (n_ngrams + BENEFIT_OF_DOUBT),
            "unseen_share": n_unseen / np.maximum(n_ngrams, 1),
            "readable": _has_letter(texts) & (not self.unseen.all()),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted ``languages``, their stored ``counts``, and a mask of buckets ``unseen`` in training."""

    languages: tuple[str, ...]
    counts: DataFrame
    unseen: np.ndarray
    block_languages: int = LANGUAGES_PER_BLOCK

    @classmethod
    def fit(cls, labelled_docs: DataFrame, label: str = "lang") -> LanguageModel:
        """Train on the full text of every labelled row that contains a letter. Rows are not deduplicated."""
        with low_footprint_settings(labelled_docs.sparkSession):
            return cls.from_counts(
                store(count_ngrams(labelled_docs, label), "ngram-counts")
            )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> LanguageModel:
        """Build a model from the output of :func:`count_ngrams`, with any number of languages."""
        lang_expr = f"IF(bucket = {_DOC_COUNT_BUCKET}, lang, NULL) AS lang"
        bucket_expr = f"nullif(bucket, {_DOC_COUNT_BUCKET}) AS bucket"
        observed = counts.selectExpr(lang_expr, bucket_expr).distinct().toArrow()
        unseen = np.ones(NUM_BUCKETS, bool)
        unseen[observed["bucket"].drop_null().to_numpy()] = False
        return cls(
            tuple(sorted(observed["lang"].drop_null().to_pylist())), counts, unseen
        )

    def blocks(self) -> Iterator[LanguageBlock]:
        """Build the model matrix one block at a time. A model without languages yields one placeholder block."""
        if not self.languages:
            yield LanguageBlock(
                (UNDETERMINED,),
                np.zeros(1),
                np.zeros((1, NUM_BUCKETS)),
                *np.zeros((2, 1)),
                self.unseen,
            )
        for start in range(0, len(self.languages), self.block_languages):
            yield self._block(self.languages[start : start + self.block_languages])

    def _block(self, languages: tuple[str, ...]) -> LanguageBlock:
        block_counts = self.counts.filter(self.counts["lang"].isin(*languages))
        cells_expr = (
            "collect_list(struct(CAST(bucket AS int) AS bucket, CAST(n AS float) AS n))"
        )
        rows = aggregate(block_counts, ["lang"], cells=cells_expr).toArrow()
        log_priors, floors, mean_log_probs = np.zeros((3, len(languages)))
        log_probabilities = np.zeros((len(languages), NUM_BUCKETS), np.float32)
        for lang, cells in zip(rows["lang"].to_pylist(), rows["cells"]):
            idx, (buckets, counts) = languages.index(lang), cells.values.flatten()
            totals = np.bincount(buckets, counts, NUM_BUCKETS + 1)
            ngram_counts = totals[:_DOC_COUNT_BUCKET][~self.unseen]
            smoothed_total = (ngram_counts + SMOOTHING).sum()
            log_priors[idx], floors[idx] = np.log(totals[_DOC_COUNT_BUCKET]), np.log(
                SMOOTHING / smoothed_total
            )
            log_probabilities[idx, ~self.unseen] = np.log(
                (ngram_counts + SMOOTHING) / smoothed_total
            )
            mean_log_probs[idx] = np.average(
                np.log((np.maximum(ngram_counts - 1, 0) + SMOOTHING) / smoothed_total),
                weights=ngram_counts,
            )
        return LanguageBlock(
            languages,
            log_priors,
            log_probabilities,
            floors,
            mean_log_probs,
            self.unseen,
        )


def _judge(batches: Batches, block: Broadcast) -> Batches:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                **block.value.judge(batch["text"].to_pylist()),
            }
        )


def _merge_predictions(
    predictions: DataFrame, block_predictions: DataFrame
) -> DataFrame:
    """Merge a later block's predictions into the accumulated ones. Ties keep the earlier prediction."""
    candidates = aggregate(
        block_predictions,
        ["doc_key"],
        rival="max(struct(logit, total, lang_pred, surprise))",
    )
    return predictions.join(candidates, "doc_key").selectExpr(
        "doc_key",
        *[
            f"IF(rival.logit > logit, rival.{name}, {name}) AS {name}"
            for name in ("lang_pred", "logit", "surprise")
        ],
        "greatest(total, rival.total) + log1p(exp(-abs(total - rival.total))) AS total",
        "unseen_share",
        "readable",
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    predictions = None
    checkpoint = make_rolling_store("language-verdicts")
    for block in map(docs.sparkSession.sparkContext.broadcast, model.blocks()):
        predict = functools.partial(_judge, block=block)
        block_predictions = map_batches(
            select_keyed_texts(docs),
            predict,
            f"doc_key {DOC_KEY_TYPE}, {_PREDICTION_SCHEMA}",
        )
        if predictions is None:
            predictions = block_predictions
        else:
            predictions = checkpoint(_merge_predictions(predictions, block_predictions))
            block.destroy()
    return predictions.selectExpr(
        "doc_key",
        f"IF(readable, lang_pred, '{UNDETERMINED}') AS lang_pred",
        "IF(readable, round(exp(logit - total), 9), 0) AS score",
        "surprise",
        "unseen_share",
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, with_fit: bool = False
) -> DataFrame:
    """Predict each document's language from its text, returning ``doc_id``, ``lang_pred`` and posterior ``score``.

    ``with_fit`` adds two goodness-of-fit columns: ``surprise``, the excess cross-entropy in nats per n-gram over the
    predicted language's training text, and ``unseen_share``, the fraction of n-grams not seen in any language.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ties go to the first language in alphabetical order.
    """
    fit_columns = ["surprise", "unseen_share"] if with_fit else []
    return _predict_languages(docs, model).select(
        "doc_key.doc_id", "lang_pred", "score", *fit_columns
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    thresholds: AcceptanceThresholds = AcceptanceThresholds(),
) -> DataFrame:
    """Keep documents that are in one of ``languages`` (default: any known language) and meet the ``thresholds``."""
    predictions = _predict_languages(docs, model)
    is_target_language = (
        predictions["lang_pred"] != UNDETERMINED
        if languages is None
        else predictions["lang_pred"].isin(*languages)
    )
    is_good_fit = (predictions["surprise"] <= thresholds.max_surprise) & (
        predictions["unseen_share"] <= thresholds.max_unseen_share
    )
    rejected = predictions.filter(
        ~(
            is_target_language
            & is_good_fit
            & (predictions["score"] >= thresholds.min_score)
        )
    )
    with low_footprint_settings(docs.sparkSession):
        return exclude_documents(docs, store(rejected.select("doc_key"), "rejected"))
