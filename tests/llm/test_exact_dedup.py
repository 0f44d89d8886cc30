"""Test that the streaming index finds exact duplicates across batches and restarts, and handles hash collisions."""

import hashlib
import os
import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from menuledger.llm import queries
from menuledger.llm.exact_dedup import (
    DuplicateIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    ascii_lower,
    document_table,
    documents,
    query_duckdb_tuples,
    sort_rows,
    uses_python_udf,
    collect_sorted_tuples,
)

DECISION_COLUMNS = ("doc_key.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in sort_rows(rows):
        groups[ascii_lower(text)].append(doc_id)
    return sort_rows(
        (
            doc_id,
            ids[-1],
            len(ids),
            position == len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for position, doc_id in enumerate(ids, 1)
    )


def test_query_matches_reference_sql(spark, sample_folder):
    groups_df = queries.duplicate_groups(spark, sample_folder)
    assert collect_sorted_tuples(groups_df) == query_duckdb_tuples(
        sample_folder, queries.DUPLICATE_GROUPS_SQL
    )
    assert not uses_python_udf(groups_df)


def test_ignores_only_ascii_case(spark):
    texts = ["Été K", "ÉTé k", "été k", "Été \N{KELVIN SIGN}", "Été k "]
    texts += [VERY_LONG_TEXT + suffix for suffix in ("a", "A", "")]
    rows = [*enumerate(texts), (None, "été K"), (None, "unnamed"), (None, "UNNAMED")]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows))
    ) == reference_exact_dedup(rows)


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_state_persists_across_batches_and_restarts_despite_hash_collisions(
    cluster, tmp_path, digest_bytes
):
    source = tmp_path / "a source"
    source.mkdir()
    rows = [
        ((i * 7919) % 900, f"{'Text' if i % 3 else 'TEXT'} {i % 400}")
        for i in range(900)
    ]

    def write_and_ingest(*parts):
        for part in parts:
            pq.write_table(
                document_table(rows[300 * part : 300 * (part + 1)]),
                source / f"{part}.parquet",
            )
        return DuplicateIndex(
            cluster,
            str(source),
            str(tmp_path / "index"),
            digest_bytes,
            files_per_batch=1,
        ).catch_up()

    assert collect_sorted_tuples(
        write_and_ingest(0, 1).decisions(), *DECISION_COLUMNS
    ) == reference_exact_dedup(rows[:600])
    index = write_and_ingest(2).catch_up()
    assert collect_sorted_tuples(
        index.decisions(), *DECISION_COLUMNS
    ) == reference_exact_dedup(rows)

    entries = index.entries().collect()
    assert sum(entry.row_count for entry in entries) == 900 and (
        len(entries) == 400
    ) == (digest_bytes == 32)
    for representative in (entry.holder for entry in entries):
        assert (
            rows[
                300 * int(representative.locator.file[-9]) + representative.locator.row
            ][0]
            == representative.doc_id
        )
    assert list((tmp_path / "index/state/state").rglob("*.sst"))


def test_backfilled_file_is_ingested_once_and_only_its_matches_are_verified(
    spark, tmp_path
):
    source = tmp_path / "source"
    source.mkdir()
    files = {
        "a": [(1, "soup"), (2, "SOUP"), (9, "tea")],
        "b": [(3, "pie"), (4, "Pie")],
        "c": [(5, "Soup"), (6, "tea")],
    }
    index = DuplicateIndex(spark, str(source), str(tmp_path / "index"))
    for name in "ab":
        pq.write_table(document_table(files[name]), source / f"{name}.parquet")
    index.catch_up()

    pq.write_table(document_table(files["c"]), source / "c.parquet")
    os.utime(source / "c.parquet", (0, time.time() - 30 * 24 * 3600))
    # Deliberately corrupt this file: it holds no duplicate of any new row, so it must not be read again.
    (source / "b.parquet").write_bytes(b"spoilt")
    assert collect_sorted_tuples(
        index.catch_up().decisions(), *DECISION_COLUMNS
    ) == reference_exact_dedup(sum(files.values(), []))
    comparisons_df = index.verdicts().selectExpr(
        "delivery", "substring(locator.file, -9, 1)", "locator.row", "same"
    )
    assert collect_sorted_tuples(comparisons_df) == [
        (0, "a", 0, True),
        (0, "b", 0, True),
        (1, "a", 0, True),
        (1, "c", 1, True),
    ]


def test_filtered_dataframe_is_not_streamed_from_source_files(odd_docs):
    assert collect_sorted_tuples(
        find_exact_duplicates(odd_docs.filter("doc_id = 1")), "doc_id", "group_size"
    ) == [(1, 1)]


def test_comma_in_source_path_does_not_drop_rows(spark, tmp_path):
    rows = [(1, "twin"), (2, "TWIN")]
    source = tmp_path / "news,blogs.parquet"
    pq.write_table(document_table(rows), source)
    assert collect_sorted_tuples(
        find_exact_duplicates(spark.read.parquet(str(source)))
    ) == reference_exact_dedup(rows)


def test_edge_case_rows(odd_docs):
    assert collect_sorted_tuples(
        find_exact_duplicates(odd_docs)
    ) == reference_exact_dedup(EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, -6, 2, 3, 4, 5, 5)
    ]


def test_empty_input(no_docs):
    assert (
        collect_sorted_tuples(
            find_exact_duplicates(no_docs), "doc_id", *DECISION_COLUMNS[1:]
        )
        == []
    )
