"""Detect benchmark passages in training text, tolerating word substitutions. No Python runs on the executors.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes only the words at a mask's 1 positions, so a
substitution at a 0 position does not prevent a match. Benchmark seeds are joined with corpus seeds, and the windows
around each hit are verified word by word.

Windows are never compared pairwise. Each distinct window is expanded into wildcard *patterns*, one per allowed set of
substitution positions, and two windows match if and only if they share a pattern. Patterns that occur in the same set
of items form a *passage class*. A prompt shared by thousands of items and documents therefore costs
O(items + documents) rather than O(items * documents).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame

from menuledger.functions.sql import first_matching_label, literal, literals
from menuledger.llm.corpus import TEXT, select_keyed_texts, low_footprint_settings
from menuledger.llm.selection import exclude_documents
from menuledger.operators.bloom import filter_possible_matches
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store, stored

# Kana and Han are written without spaces, so each character is tokenized as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]++|[{_CJK_RANGES}]"
_WORDS = f"regexp_extract_all(lower(text), {literal(WORD_PATTERN)}, 0)"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: ``window`` consecutive words that match with at most ``substitutions`` differences.

    The masks must detect every such window, regardless of the substitution positions. A benchmark item shorter than
    the window must match exactly and in full. Items with fewer than ``min_item_words`` words are still reported, but
    their matches are treated as coincidental.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101011", "110100111")
    min_item_words: int = 8

    def __post_init__(self) -> None:
        seed_positions = [
            {offset + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]
        for substituted in self.changes:
            if not any(seed.isdisjoint(substituted) for seed in seed_positions):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}"
                )
        if not self.min_item_words <= self.window <= 62:
            raise ValueError("The window must be from min_item_words to 62 words long")

    @property
    def changes(self) -> list[tuple[int, ...]]:
        """All combinations of substitution positions within a window."""
        return list(combinations(range(self.window), self.substitutions))


class ContaminationMatches(NamedTuple):
    """All matches between documents and benchmark items, as two tables joined by ``passage_class``.

    ``windows`` has one row per match: the ``doc_key``, the ``passage_class``, the span from ``start_word`` up to
    ``end_word``, the class's first ``item_id``, the word offset ``item_start`` in that item, whether any word in the
    span was ``altered``, and whether the passage is long enough to be ``significant``. ``members`` lists every
    ``item_id`` in each class.
    """

    windows: DataFrame
    members: DataFrame


def _items(benchmark: DataFrame) -> DataFrame:
    return (
        benchmark.selectExpr("item_id", f"{TEXT} AS text")
        .selectExpr("item_id", f"{_WORDS} AS words")
        .distinct()
    )


def item_coverage(
    benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the ``item_id``, ``n_words`` and ``matching`` mode of each distinct benchmark item."""
    mode_conditions = {
        "tolerant": f"n_words >= {config.window}",
        "whole": f"n_words >= {max(config.min_item_words, 1)}",
        "reported only": "n_words > 0",
    }
    item_lengths = _items(benchmark).selectExpr("item_id", "size(words) AS n_words")
    return with_columns(
        item_lengths, matching=first_matching_label(mode_conditions, "none")
    )


def _generate_seeds(
    tokenized: DataFrame, masks: Sequence[tuple[str, int]]
) -> DataFrame:
    """Return one ``seed`` row per word position ``at`` and mask. Spark's generated code does not copy ``words``.

    Each mask is paired with the ``width`` of the windows it detects, which start up to ``lead`` words before the seed.
    """
    seed_exprs = ", ".join(
        f"xxhash64({mask_idx}, {', '.join(f'get(hashes, at + {k})' for k, bit in enumerate(mask) if bit == '1')})"
        for mask_idx, (mask, _) in enumerate(masks)
    )
    hashed = with_columns(tokenized, hashes="transform(words, word -> xxhash64(word))")
    exploded = with_columns(
        hashed, at="explode(IF(size(words) = 0, NULL, sequence(0, size(words) - 1)))"
    )
    return exploded.selectExpr(
        "* EXCEPT (hashes)", f"posexplode(array({seed_exprs})) AS (mask_no, seed)"
    ).selectExpr(
        "* EXCEPT (mask_no)",
        f"array({literals(width for _, width in masks)})[mask_no] AS width",
        f"array({literals(width - len(mask) for mask, width in masks)})[mask_no] AS lead",
    )


def _expand_seeds_to_windows(seeds: DataFrame, id_col: str) -> DataFrame:
    """Return each ``window`` containing a ``seed``, as space-separated words, with its ``start`` offset."""
    starts = with_columns(seeds, start="explode(sequence(at - lead, at))").filter(
        "start BETWEEN 0 AND size(words) - width"
    )
    return starts.selectExpr(
        id_col,
        "seed",
        "start",
        "array_join(slice(words, start + 1, width), ' ') AS window",
    )


def _generate_patterns(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Expand each window's ``words`` into one row per ``pattern``. ``blanks`` is a bitmask of the wildcard positions."""
    bitmasks = ", ".join(
        f"{sum(1 << pos for pos in substituted)}L" for substituted in config.changes
    )
    tokenized = with_columns(windows, words="split(window, ' ')")
    exploded = with_columns(
        tokenized,
        blanks=f"explode(IF(size(words) = {config.window}, array({bitmasks}), array(0L)))",
    )
    token_exprs = ", ".join(
        f"IF(getbit(blanks, {pos}) = 1, '*', get(words, {pos}))"
        for pos in range(config.window)
    )
    return with_columns(exploded, pattern=f"concat_ws(' ', {token_exprs})")


def _assign_passage_classes(pattern_items: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its ``first`` occurrence and ``passage_class``, a hash of its set of item ids."""
    return aggregate(
        pattern_items,
        ["pattern"],
        passage_class="bit_xor(xxhash64(item_id))",
        first="min(struct(item_id IS NULL AS unnamed, item_id, place.start, place.window))",
    )


def _verify_windows(
    windows: DataFrame, classes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each distinct ``window`` with the passage classes it matches and the span of the matching words."""
    num_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patterns = _generate_patterns(
        windows.select("window").distinct().repartition(num_partitions, "window"),
        config,
    )
    matched = with_columns(
        skew_safe_join(
            filter_possible_matches(patterns, classes, "pattern", classes.count()),
            classes,
            ["pattern"],
            "inner",
        ),
        theirs="split(first.window, ' ')",
    )
    deduplicated = matched.select(
        "window", "words", "theirs", "passage_class", "first.item_id", "first.start"
    ).distinct()
    matching_positions = (
        "filter(sequence(0, size(words) - 1), place -> words[place] = theirs[place])"
    )
    return with_columns(deduplicated, agreeing=matching_positions).selectExpr(
        "window",
        "passage_class",
        "item_id",
        "agreeing[0] AS skip",
        "element_at(agreeing, -1) + 1 AS reach",
        "start + skip AS item_start",
        "size(agreeing) < reach - skip AS altered",
        f"size(words) >= {config.min_item_words} AS significant",
    )


def _build_masks(items: DataFrame, config: OverlapConfig) -> list[tuple[str, int]]:
    """Return the spaced masks, plus a contiguous mask for each distinct item length shorter than the window."""
    lengths = items.selectExpr("size(words) AS n_words").filter(
        f"n_words BETWEEN 1 AND {config.window - 1}"
    )
    counts_by_length = dict(
        sorted(aggregate(lengths, ["n_words"], items="count(1)").collect())
    )
    if n_too_short := sum(
        count
        for n_words, count in counts_by_length.items()
        if n_words < config.min_item_words
    ):
        _log.warning(
            "%d benchmark item(s) have under %d words and count as no leak",
            n_too_short,
            config.min_item_words,
        )
    return [(mask, config.window) for mask in config.masks] + [
        ("1" * n_words, n_words) for n_words in counts_by_length
    ]


def find_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> ContaminationMatches:
    """Match documents against a ``benchmark`` (``item_id``, ``text``). Words are runs of letters and digits."""
    items = _items(benchmark)
    masks = _build_masks(items, config)
    item_seeds = _generate_seeds(items, masks).filter(
        f"width = least(size(words), {config.window})"
    )
    doc_seeds = _generate_seeds(
        select_keyed_texts(docs).selectExpr("doc_key", f"{_WORDS} AS words"), masks
    )
    with (
        low_footprint_settings(docs.sparkSession),
        stored(
            _expand_seeds_to_windows(item_seeds, "item_id"), "benchmark-seeds"
        ) as item_windows,
        stored(
            _expand_seeds_to_windows(
                filter_possible_matches(doc_seeds, item_windows, "seed"), "doc_key"
            ),
            "seed-hits",
        ) as doc_windows,
    ):
        candidates = (
            skew_safe_join(
                item_windows,
                doc_windows.select("seed").distinct(),
                ["seed"],
                "left_semi",
            )
            .drop("seed")
            .distinct()
        )
        first_occurrences = aggregate(
            _generate_patterns(candidates, config),
            ["pattern", "item_id"],
            place="min(struct(start, window))",
        )
        pattern_items = store(first_occurrences, "pattern-holders")
        classes = store(_assign_passage_classes(pattern_items), "passage-classes")
        with stored(
            _verify_windows(doc_windows, classes, config), "verified-windows"
        ) as verified:
            matches = skew_safe_join(
                doc_windows.drop("seed").distinct(), verified, ["window"], "inner"
            ).selectExpr(
                "doc_key",
                "passage_class",
                "item_id",
                "start + skip AS start_word",
                "start + reach AS end_word",
                "item_start",
                "altered",
                "significant",
            )
            windows = store(matches, "leaks")
    matched_classes = windows.select("passage_class").distinct()
    representatives = aggregate(
        classes, ["passage_class"], pattern="min(pattern)"
    ).join(matched_classes, "passage_class")
    return ContaminationMatches(
        windows,
        skew_safe_join(pattern_items, representatives, ["pattern"], "inner").select(
            "passage_class", "item_id"
        ),
    )


def _merge_windows(
    windows: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Merge overlapping or adjacent windows per key. The keys include the document, which bounds partition size."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start_word"
    prev_max_end = f"max(end_word) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_run_starts = with_columns(
        windows.distinct(), opens=f"IF(start_word <= {prev_max_end}, NULL, start_word)"
    )
    with_run_ids = with_columns(with_run_starts, run=f"max(opens) OVER ({window_spec})")
    span_aggs = {"start_word": "min(start_word)", "end_word": "max(end_word)"}
    return aggregate(with_run_ids, [*keys, "run"], **span_aggs, **aggregations).drop(
        "run"
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the significant ``windows`` of :class:`ContaminationMatches`, merged into contiguous aligned spans."""
    windows = with_columns(
        find_contamination_matches(docs, benchmark, config).windows.filter(
            "significant"
        ),
        shift="start_word - item_start",
    )
    keys = ["doc_key", "passage_class", "item_id", "shift"]
    return _merge_windows(
        windows, keys, item_start="min(item_start)", altered="bool_or(altered)"
    ).drop("shift")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and ``longest_overlap`` in words.

    ``item_ids`` lists the first item of each matched passage class; :func:`find_contamination_matches` returns the
    rest. Matched items that are too short to count are listed in ``short_item_ids``. Null and empty texts are never
    flagged, and an empty benchmark flags nothing. Duplicate items count once. An item with a null id still flags a
    document but is not listed.
    """
    spans = _merge_windows(
        find_contamination_matches(docs, benchmark, config).windows,
        ["doc_key", "significant"],
        items="collect_set(item_id)",
    )

    def collect_item_ids(condition: str) -> str:
        return f"sort_array(array_distinct(flatten(collect_list(items) FILTER (WHERE {condition}))))"

    doc_matches = aggregate(
        spans,
        ["doc_key"],
        item_ids=collect_item_ids("significant"),
        short_item_ids=collect_item_ids("NOT significant"),
        longest="max(end_word - start_word) FILTER (WHERE significant)",
    )
    return (
        select_keyed_texts(docs)
        .join(doc_matches, "doc_key", "left")
        .selectExpr(
            "doc_key.doc_id",
            "longest IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(longest, 0L) AS longest_overlap",
            "coalesce(short_item_ids, array()) AS short_item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` flags, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination_matches(docs, benchmark, config)
        .windows.filter("significant")
        .select("doc_key")
        .distinct(),
    )
