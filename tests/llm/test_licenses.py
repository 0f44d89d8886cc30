"""Test license phrase matching against a brute-force search, and SPDX expressions against known results."""

import random
import re

import pyarrow.parquet as pq
import pytest

from menuledger.llm import queries
from menuledger.llm.license_expressions import (
    MalformedExpressionError,
    LicenseTerms,
    evaluate,
    to_postfix,
)
from menuledger.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    ascii_lower,
    document_table,
    documents,
    sort_rows,
    read_sample_rows,
    collect_sorted_tuples,
)

BASE_PHRASE_LABELS = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_license_matches(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, BASE_PHRASE_LABELS[phrase])
        for start in range(len(words))
        for phrase in {tuple(words[start : start + n]) for n in (2, 3)}
        & {*BASE_PHRASE_LABELS}
    ]
    positions = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_query_matches_brute_force(spark, sample_folder, tmp_path):
    rng = random.Random(3)
    fragments = [
        "cc",
        "CC",
        "by",
        "BY",
        "General Public",
        "license",
        "licenses",
        "all\nrights",
        "reserved",
        "é",
        "1",
        "nc",
    ]
    separators = ["", " ", " ", "-", "_", "\x00", "\xa0", "\n * "]
    fuzzed_texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(25))
        for _ in range(300)
    ]
    texts = [
        *fuzzed_texts,
        VERY_LONG_TEXT + " CC BY",
        *(row["text"] for row in read_sample_rows(sample_folder)),
    ]
    rows = [*enumerate(texts, 10), *(row[:2] for row in EDGE_CASE_ROWS[:-1])]
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    findings = queries.detect_document_licenses(spark, str(tmp_path)).collect()
    assert sort_rows(
        tuple(row[name] for name in BASE_COLUMNS) for row in findings
    ) == sort_rows(reference_license_matches(*row) for row in rows)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in findings
    )


@pytest.mark.parametrize(
    ("expression", "postfix", "terms"),
    [
        ("MIT", "mit", LicenseTerms.PERMISSIVE),
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            "mit gpl-3.0-only cc-by-nc-4.0 and or",
            LicenseTerms.PERMISSIVE,
        ),
        (
            "(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0",
            "mit gpl-3.0-only or cc-by-nc-4.0 and",
            LicenseTerms.RESTRICTED,
        ),
        (
            "CC0-1.0 and GPL-2.0+ with Font-exception",
            "cc0-1.0 gpl-2.0+ font-exception with and",
            LicenseTerms.WEAK_COPYLEFT,
        ),
        (
            "AGPL-3.0-only WITH no-such-exception",
            "agpl-3.0-only no-such-exception with",
            LicenseTerms.UNKNOWN,
        ),
        (
            "Apache-2.0 WITH Commons-Clause",
            "apache-2.0 commons-clause with",
            LicenseTerms.RESTRICTED,
        ),
        (
            "Apache-2.0 WITH LLVM-exception",
            "apache-2.0 llvm-exception with",
            LicenseTerms.PERMISSIVE,
        ),
        (
            "LicenseRef-Own AND Apache-2.0 */ OR MIT",
            "licenseref-own apache-2.0 and",
            LicenseTerms.UNKNOWN,
        ),
        ("CC-BY-SA-4.0) as stated", "cc-by-sa-4.0", LicenseTerms.COPYLEFT),
        ("0BSD.\nAND GPL-2.0", "0bsd", LicenseTerms.PUBLIC_DOMAIN),
        ("(" * 5000 + "MPL-2.0" + ")" * 5000, "mpl-2.0", LicenseTerms.WEAK_COPYLEFT),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_and_evaluates_spdx_expressions(expression, postfix, terms):
    assert to_postfix(expression.encode()) == postfix.split()
    assert evaluate(postfix.split()).terms is terms


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "(MIT", "()", "(MIT OR ISC) WITH X", "A WITH B WITH C"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpressionError):
        evaluate(to_postfix(expression.encode()))


def test_spdx_tags_and_phrases_determine_license_terms(spark):
    tag = "SPDX-License-Identifier:"
    expected = {
        f"é // {tag} GPL-2.0 OR MIT\nAll rights reserved.": (
            ["gpl-2.0", "mit", "reserved"],
            "permissive",
            1.0,
        ),
        f"{tag} MIT\n{tag} GPL-2.0 WITH Linux-syscall-note": (
            ["gpl-2.0", "mit"],
            "weak_copyleft",
            1.0,
        ),
        f"{tag} (MIT OR": (["malformed-tag"], "unknown", 0.3),
        "Each file needs an SPDX license identifier at its top.": ([], "unknown", 0.0),
        "# GNU Lesser General\n# Public License": (
            ["gpl", "lgpl"],
            "weak_copyleft",
            0.7,
        ),
        "The MIT License; images CC BY-NC 4.0": (
            ["cc-by", "cc-by-nc", "mit"],
            "restricted",
            0.7,
        ),
        "Tous droits réservés": (["reserved"], "reserved", 0.7),
        "a permit license": ([], "unknown", 0.0),
    }
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, enumerate(expected))),
        "doc_id",
        "labels",
        "terms",
        "score",
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_detects_creative_commons_conditions_across_spelling_variants(spark):
    expected = {
        "Creative Commons Attribution Non-Commercial 4.0": ("cc-by-nc", "restricted"),
        "Creative Commons Attribution-NoDerivs 3.0": ("cc-by-nd", "restricted"),
        "Creative Commons Attribution-Share Alike 3.0": ("cc-by-sa", "copyleft"),
        "Creative Commons Attribution – ShareAlike and Non‑Commercial": (
            "cc-by-nc-sa",
            "restricted",
        ),
        "Creative Commons Attribution-Noncommercial-No Derivative Works": (
            "cc-by-nc-nd",
            "restricted",
        ),
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": (
            "cc-by-nc-sa",
            "restricted",
        ),
        "CC BY Sam Smith, shared alike": ("cc-by", "permissive"),
    }
    licenses_df = scan_licenses(documents(spark, enumerate(expected))).selectExpr(
        "doc_id", "array_max(labels)", "terms"
    )
    assert [row[1:] for row in collect_sorted_tuples(licenses_df)] == list(
        expected.values()
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = sort_rows(
        (*reference_license_matches(*row[:2])[:2], [], [], "unknown", 0)
        for row in EDGE_CASE_ROWS
    )
    assert collect_sorted_tuples(scan_licenses(odd_docs)) == expected
    assert collect_sorted_tuples(scan_licenses(no_docs)) == []
