"""Boilerplate lines are removed based on their distinct site count, regardless of total frequency."""

import random
from collections import defaultdict

import pytest

from menuledger.llm import queries
from menuledger.llm.line_dedup import (
    BoilerplateConfig,
    find_boilerplate_lines,
    hash_lines,
    remove_boilerplate,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    query_duckdb_tuples,
    sort_rows,
    get_executed_plan,
    uses_python_udf,
    collect_sorted_tuples,
)


def reference_line_dedup(rows):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in text.split("\n"):
            sites_by_line[line.strip(" \t\r")].add(site)
    boilerplate = {
        line for line, sites in sites_by_line.items() if line and len(sites) >= 5
    }
    lines_by_doc = {
        doc_id: text.split("\n") if text else [] for doc_id, text, *_ in rows
    }
    retained_lines = {
        doc_id: [line for line in lines if line.strip(" \t\r") not in boilerplate]
        for doc_id, lines in lines_by_doc.items()
    }
    return [
        (
            doc_id,
            "\n".join(retained_lines[doc_id]),
            len(lines),
            len(lines) - len(retained_lines[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    ]


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_matches_brute_force_using_sort_merge_join_without_python_udfs(
    request, session
):
    rng = random.Random(8)
    lines = [
        f"{prefix}line {i}{suffix}"
        for i in range(120)
        for prefix in ("", "\t")
        for suffix in ("", " \r")
    ] + ["", " "] * 9
    rows = [
        (
            doc_id,
            "\n".join(rng.choices(lines, k=doc_id % 7)),
            None,
            rng.choice("abcdefghi"),
        )
        for doc_id in range(250)
    ]
    cleaned_df = remove_boilerplate(documents(request.getfixturevalue(session), rows))
    expected = reference_line_dedup(rows)
    assert (
        collect_sorted_tuples(cleaned_df) == expected
        and 200 < sum(row[3] for row in expected) < 600
    )
    assert "SortMergeJoin" in get_executed_plan(cleaned_df) and not uses_python_udf(
        cleaned_df
    )


def test_query_matches_reference_sql(spark, sample_folder):
    expected = query_duckdb_tuples(
        sample_folder, queries.BOILERPLATE_FREE_DOCUMENTS_SQL
    )
    assert (
        collect_sorted_tuples(queries.boilerplate_free_documents(spark, sample_folder))
        == expected
    )
    assert any(n_removed for *_, n_removed in expected)


def test_removal_depends_on_distinct_sites_not_frequency(cluster):
    rows = [
        (i, f"own {i}\n  on five\t\r\n\non five", None, site)
        for i, site in enumerate(["a", "b", "c", "", None])
    ]
    rows += [
        (10 + i, "on four", None, site)
        for i, site in enumerate(["a", "b", "c", None, None, "a"])
    ]
    rows += [(100 + i, "one busy site", None, "a") for i in range(200)]
    rows += [(20, "on five", None, "a"), (20, "On five", None, "a")]
    cleaned = collect_sorted_tuples(remove_boilerplate(documents(cluster, rows)))
    assert cleaned[:5] == [(i, f"own {i}\n", 4, 2) for i in range(5)]
    assert [row for row in cleaned if row[0] == 20] == [
        (20, "", 1, 1),
        (20, "On five", 1, 0),
    ]
    assert sum(n_removed for *_, n_removed in cleaned) == 11


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [3, *range(190, 211), 1500]
    rows = [
        (
            site,
            "\n".join(f"on {n}" for n in site_counts if site < n),
            None,
            f"site {site}",
        )
        for site in range(1500)
    ]
    boilerplate_df = find_boilerplate_lines(
        hash_lines(documents(spark, rows)),
        BoilerplateConfig(min_sites=200, sketch_bits=6),
    )
    assert collect_sorted_tuples(boilerplate_df.filter("exact"), "n_sites") == [
        (n,) for n in range(200, 211)
    ]
    assert collect_sorted_tuples(boilerplate_df.filter("NOT exact"), "row_count") == [
        (1500,)
    ]


def test_site_can_be_a_sql_expression(spark):
    docs = documents(
        spark,
        [
            (doc_id, "banner\nstory", None, f"https://host{doc_id % 2}.test/{doc_id}")
            for doc_id in range(6)
        ],
    )
    host_expr = "try_parse_url(source, 'HOST')"
    assert (
        collect_sorted_tuples(
            remove_boilerplate(docs, host_expr, BoilerplateConfig(min_sites=3)),
            "n_removed",
        )
        == [(0,)] * 6
    )


def test_edge_case_rows_keep_their_text(odd_docs):
    expected = [
        (doc_id, text or "", len(text.split("\n")) if text else 0, 0)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(remove_boilerplate(odd_docs)) == sort_rows(expected)


def test_very_long_text_is_cleaned_without_truncation(spark):
    lines = VERY_LONG_TEXT.split("\n")
    docs = documents(
        spark,
        [(None, VERY_LONG_TEXT, None, "a"), (2, "\n".join(lines[1::2]), None, "b")],
    )
    cleaned = collect_sorted_tuples(
        remove_boilerplate(docs, spread=BoilerplateConfig(min_sites=2))
    )
    assert cleaned == [
        (None, "\n".join(lines[::2]), 30_000, 15_000),
        (2, "", 15_000, 15_000),
    ]


def test_empty_input(no_docs):
    assert (
        collect_sorted_tuples(
            remove_boilerplate(no_docs), "doc_id", "text", "n_lines", "n_removed"
        )
        == []
    )
