"""Test that cleaning limits scans of order lines and handles edge cases the same with or without broadcast joins."""

import re
from collections import Counter
from pathlib import Path

import pytest

from menuledger import Analysis, Tables, workspace
from menuledger.operators import cleaning
from menuledger.operators.diagnostics import profile_sales_names
from menuledger.operators.spelling import suggest_menu_matches
from menuledger.plans.cleanup import run_cleanup
from menuledger.sinks import files
from tests.support import (
    collect_by_key,
    menu_row,
    explain_plan,
    latest_run_dir,
    sale_row,
    waste_row,
    write_tables,
    read_csv_output,
)


def test_raw_and_annotated_lines_are_scanned_once_per_output(
    cluster, tmp_path, monkeypatch
):
    folder = write_tables(
        tmp_path / "raw",
        venues=[{}],
        menu_rows=[menu_row("Pie")],
        order_lines=[sale_row("Pye")],
    )
    original_materialize = workspace._written
    original_write_table = files.write_table
    writes = []
    annotated_files = set()

    def spy_materialize(df, location, *args):
        label = Path(location).name.rpartition("-")[0]
        materialized_df = original_materialize(df, location, *args)
        writes.append((label, df))
        if label == "judged" and "line_id" in materialized_df.columns:
            annotated_files.update(materialized_df.inputFiles())
        return materialized_df

    def spy_write_table(df, location, file_format):
        writes.append((Path(location).name, df))
        original_write_table(df, location, file_format)

    monkeypatch.setattr(workspace, "_written", spy_materialize)
    monkeypatch.setattr(files, "write_table", spy_write_table)
    run_cleanup(Tables(cluster, folder), str(tmp_path / "out"))

    raw_scans = [
        name
        for name, df in writes
        for _ in re.findall(r"Location: .*/order_lines", explain_plan(df))
    ]
    annotated_scans = [
        name for name, df in writes if annotated_files.intersection(df.inputFiles())
    ]
    assert raw_scans == ["tallies", "repeated-ids", "doubtful-lines", "judged"]
    assert sorted(annotated_scans) == ["changes", "sales", "tallies"]


def test_name_profile_from_preaggregated_counts_matches_profile_from_cleaned_lines(
    spark, tricky_folder
):
    raw_analysis = Analysis.of_folder(spark, tricky_folder)
    menu_df = raw_analysis.tables["menu_rows"]
    suggestions_df = suggest_menu_matches(raw_analysis.tally("name"), raw_analysis.menu)
    annotated_df = cleaning.annotate_sales(
        raw_analysis.tables["order_lines"], workspace.store(suggestions_df, "names")
    )
    cleaned_df = cleaning.select_clean_rows(workspace.store(annotated_df, "judged"))
    name_counts_df = cleaning.to_raw_name_counts(
        Analysis(Tables(spark, order_lines=cleaned_df)).tally("name")
    )
    actual_df = profile_sales_names(menu_df, cleaned_df, written=name_counts_df)
    expected_df = profile_sales_names(menu_df, cleaned_df)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_cleans_null_keys_duplicate_ids_and_misspellings_with_either_join_strategy(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    # Synthetic bad rows: misspelt duplicates, one ID shared by two different lines, and null IDs and names.
    folder = write_tables(
        tmp_path / "raw",
        venues=[{"site_id": 1}, {"site_id": 2}],
        menu_rows=[
            *[menu_row("Burger", menu_row_id=1)] * 2,
            menu_row("Burger", 99),
            menu_row(None),
            menu_row("Soup", site_id=None),
        ],
        order_lines=[
            *[sale_row(" burgr ", 2, line_id=101)] * 3,
            *[sale_row("Burger", line_id=None)] * 2,
            *[sale_row("Burger", qty, line_id=102) for qty in (1, 4)],
            sale_row(" Burgers"),
            sale_row("burgr", 0),
            sale_row("Burger"),
            sale_row(None),
            sale_row("Soop", site_id=None),
        ],
        waste_log=[*[waste_row("Burger ", 1, waste_id=9)] * 2, waste_row(None, 1)],
    )
    summary_by_site = collect_by_key(
        run_cleanup(Tables(spark, folder), str(tmp_path / "out")), "site_id"
    )

    metrics = (
        "menu_removed",
        "sales_removed",
        "waste_removed",
        "renamed_lines",
        "revenue_before",
        "revenue_after",
    )
    assert [
        [summary_by_site[site][metric] for metric in metrics] for site in (1, 2)
    ] == [[3, 4, 2, 2, 80, 100], [0] * 6]
    sales = read_csv_output(latest_run_dir(spark, tmp_path / "out") / "sales")
    assert Counter(row["item_name"] for row in sales) == {"Burger": 6, "": 1, "Soop": 1}
