"""Mine collocations from the n-gram graph built by :mod:`menuledger.llm.word_graph`.

A phrase with count ``a`` is split in two at every word boundary. A split whose parts have counts ``l`` and ``r`` scores
``a^2 / (l * r)``, in parts per million, which is P(right | left) * P(left | right).
The score of a phrase is the minimum over its splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from menuledger.llm.corpus import low_footprint_settings
from menuledger.llm.word_graph import (
    SHARD_BYTES,
    find_frequent_ngrams,
    compact_unary_paths,
)
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join, with_group_position
from menuledger.workspace import store, stored

SCORE_SCALE = 1_000_000
_PHRASE_KEYS = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining. Candidates have 2 to ``longest`` words and occur at least ``min_count`` times.

    A candidate is dropped as a fragment if a longer one containing it has at least ``covered_percent`` of its count.
    ``shard_bytes`` controls the amount of data per task and does not affect the result.
    """

    longest: int = 3
    min_count: int = 10
    covered_percent: int = 50
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if self.longest < 2 or self.min_count < 1:
            raise ValueError("A phrase has two words or more, and occurs at least once")


def _words(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _find_candidates(ngrams: DataFrame, config: CollocationConfig) -> DataFrame:
    """Return the maximum-length phrases from the compacted paths, plus shorter phrases that are not fragments."""
    paths = compact_unary_paths(ngrams, config.longest)
    edges = with_columns(
        paths, at=f"explode(sequence(1, size(words) - {config.longest - 1}))"
    ).selectExpr(
        "lang",
        f"{_words('at', str(config.longest))} AS phrase",
        "weight AS a",
        "size(words) AS passage_words",
    )
    # A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    subphrases_expr = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    subphrases = ngrams.filter("n_words > 2").selectExpr(
        "lang", f"{subphrases_expr} AS phrase", "weight"
    )
    nodes = ngrams.filter(f"n_words BETWEEN 2 AND {config.longest - 1}")
    with_coverage = nodes.join(
        aggregate(subphrases, _PHRASE_KEYS, cover="max(weight)"), _PHRASE_KEYS, "left"
    )
    standalone = with_coverage.filter(
        f"cover IS NULL OR 100 * cover < {config.covered_percent} * weight"
    )
    return edges.union(standalone.select(*_PHRASE_KEYS, "weight", "n_words"))


def _score_weakest_splits(
    candidates: DataFrame, ngrams: DataFrame, longest: int
) -> DataFrame:
    """Return each candidate with the ``score``, ``l`` and ``r`` of its lowest-scoring split."""
    splits = with_columns(candidates, words="split(phrase, ' ')").selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS k"
    )
    parts_expr = f"stack(2, k, {_words('1', 'k')}, -k, {_words('k + 1', 'size(words)')}) AS (side, part)"
    counts = ngrams.filter(f"n_words BETWEEN 1 AND {longest - 1}").selectExpr(
        "lang", "phrase AS part", "weight"
    )
    parts = skew_safe_join(
        splits.selectExpr(*candidates.columns, parts_expr),
        counts,
        ["lang", "part"],
        "inner",
    )

    def build_split_expr(k: int) -> str:
        left, right = (f"max(IF(side = {side}, weight, NULL))" for side in (k, -k))
        score = f"CAST(a AS decimal(19)) * a * {SCORE_SCALE} DIV (CAST({left} AS decimal(19)) * {right})"
        return f"IF({left} IS NULL, NULL, named_struct('score', {score}, 'k', {k}, 'l', {left}, 'r', {right}))"

    weakest_splits = aggregate(
        parts,
        candidates.columns,
        cut=f"array_min(array({', '.join(map(build_split_expr, range(1, longest)))}))",
    )
    return weakest_splits.select(*candidates.columns, "cut.score", "cut.l", "cut.r")


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    language: str = "lang",
    top: int | None = None,
) -> DataFrame:
    """Return the ranked collocations of each language, optionally limited to the ``top`` ones.

    The output has ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r`` and ``score``. ``n`` is the language's total word
    count. For a maximum-length phrase, ``passage_words`` is the length of the fixed passage it always occurs in; a
    value far above the phrase length indicates boilerplate rather than an idiom.

    ASCII letters are lowercased, and phrases never span punctuation or line breaks. ``language`` is a column name or
    SQL expression; null maps to ``und``. Scores use exact floor division, and the first split wins ties. Phrases are
    ranked by score, then count, then byte order. Null and empty texts are ignored, duplicate rows are each counted,
    and a language with no frequent phrases has no rows.
    """
    ngrams = find_frequent_ngrams(
        docs, config.longest, config.min_count, language, config.shard_bytes
    )
    with (
        low_footprint_settings(docs.sparkSession),
        stored(_find_candidates(ngrams, config), "candidates") as candidates,
        stored(
            _score_weakest_splits(candidates, ngrams, config.longest), "scored-phrases"
        ) as scored,
    ):
        ranked = with_columns(
            with_group_position(scored, ["lang"], ["-score", "-a", "phrase"]),
            rank="weight_before + 1",
        )
        totals = ngrams.filter("n_words = 0").selectExpr("lang", "weight AS n")
        with_totals = skew_safe_join(
            ranked if top is None else ranked.filter(f"rank <= {top}"),
            store(totals, "totals"),
            ["lang"],
        )
        columns = (
            "lang",
            "rank",
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
            "passage_words",
        )
        return store(with_totals.select(*columns), "collocations")


def find_fixed_passages(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    language: str = "lang",
) -> DataFrame:
    """Return frequent word sequences that only occur in full: ``lang``, ``passage``, ``n_words`` and ``occurrences``."""
    ngrams = find_frequent_ngrams(
        docs, config.longest, config.min_count, language, config.shard_bytes
    )
    return compact_unary_paths(ngrams, config.longest).selectExpr(
        "lang",
        "array_join(words, ' ') AS passage",
        "size(words) AS n_words",
        "weight AS occurrences",
    )
