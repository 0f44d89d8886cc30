"""Remove boilerplate, defined as lines that appear on many distinct sites.

A line repeated within one site may be real content, while a line shared by many sites is a banner, a notice or a
template. Distinct sites per line are estimated with a HyperLogLog sketch, whose size is bounded at any cardinality.
Only lines whose estimate is too close to the threshold to trust are counted exactly.

Only documents with boilerplate are shuffled, to join them to their line numbers. No Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from menuledger.llm.corpus import select_keyed_texts, low_footprint_settings
from menuledger.operators.bloom import left_join, filter_possible_matches
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store, stored

_LINES = 1_000_000
_LINES = r"split(text, '\n')"
_TRIMMED_LINE = r"btrim(line, ' \t\r')"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Boilerplate detection settings. A line that appears on at least ``min_sites`` sites is boilerplate.

    Sketches have 2 ** ``sketch_bits`` registers. Estimates within ``standard_errors`` of the threshold are verified
    with an exact count.
    """

    min_sites: int = 5
    sketch_bits: int = 12
    standard_errors: float = 6.0

    @property
    def doubt(self) -> int:
        """Error margin around the threshold, within which an estimate needs an exact count."""
        return math.ceil(
            self.min_sites
            * self.standard_errors
            * 1.04
            / math.sqrt(2**self.sketch_bits)
        )


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return one row per non-blank line, with ``doc_key``, ``line_no``, hashed ``site`` and a 128-bit ``line_hash``."""
    texts = select_keyed_texts(docs, f"xxhash64({site}) AS site")
    lines = texts.selectExpr(
        "doc_key", "site", f"posexplode({_LINES}) AS (line_no, line)"
    )
    return with_columns(
        lines.filter(f"{_TRIMMED_LINE} <> ''"), line_hash=f"unhex(md5({_TRIMMED_LINE}))"
    ).drop("line")


def _filter_lines_by_hash(lines: DataFrame, hash_counts: DataFrame) -> DataFrame:
    """Semi-join ``lines`` to ``hash_counts`` on ``line_hash``. ``hash_counts`` must have a ``row_count`` column."""
    candidates = filter_possible_matches(lines, hash_counts, "line_hash")
    return skew_safe_join(
        candidates,
        hash_counts.select("line_hash"),
        ["line_hash"],
        "left_semi",
        hash_counts,
    )


def find_boilerplate_lines(
    lines: DataFrame, spread: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return each boilerplate ``line_hash`` from :func:`hash_lines`, with ``n_sites``, ``row_count`` and ``exact``."""
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(site, {spread.sketch_bits}))"
    estimates = aggregate(
        lines, ["line_hash"], n_sites=estimate_expr, row_count="count(1)"
    )
    is_candidate = f"n_sites >= {spread.min_sites - spread.doubt} AND row_count >= {spread.min_sites}"
    is_above_margin = f"n_sites > {spread.min_sites + spread.doubt}"
    with stored(estimates.filter(is_candidate), "line-spread") as candidates:
        borderline_lines = _filter_lines_by_hash(
            lines, candidates.filter(f"NOT {is_above_margin}")
        )
        exact_counts = aggregate(
            borderline_lines,
            ["line_hash"],
            n_sites="count(DISTINCT site)",
            row_count="count(1)",
        )
        confirmed = with_columns(
            exact_counts.filter(f"n_sites >= {spread.min_sites}"), exact="TRUE"
        )
        return store(
            with_columns(candidates.filter(is_above_margin), exact="FALSE").union(
                confirmed
            ),
            "boilerplate",
        )


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    spread: BoilerplateConfig = BoilerplateConfig(),
) -> DataFrame:
    """Remove boilerplate lines, returning each document's ``doc_id``, ``text``, ``n_lines`` and ``n_removed``.

    ``site`` is a column or SQL expression, such as ``try_parse_url(url, 'HOST')``; all null sites count as one. Lines
    are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are always
    kept. A null text becomes an empty one with no lines, and a document that is entirely boilerplate keeps its row.
    Duplicate rows do not increase the site count.
    """
    with low_footprint_settings(docs.sparkSession), stored(
        hash_lines(docs, site), "lines"
    ) as lines:
        occurrences = _filter_lines_by_hash(
            lines, find_boilerplate_lines(lines, spread)
        )
        removals = store(
            aggregate(occurrences, ["doc_key"], removed="collect_set(line_no)"),
            "removals",
        )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return with_columns(
        left_join(select_keyed_texts(docs), removals, "doc_key"), lines=_LINES
    ).selectExpr(
        "doc_key.doc_id",
        rf"IF(removed IS NULL, make_valid_utf8(text), array_join({remaining_lines_expr}, '\n')) AS text",
        "CAST(IF(text = '', 0, size(lines)) AS bigint) AS n_lines",
        "CAST(coalesce(array_size(removed), 0) AS bigint) AS n_removed",
    )
