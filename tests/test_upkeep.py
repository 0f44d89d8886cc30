"""Test venue data cleaning and run history against hand-calculated results."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from menuledger.queries import quality, reports
from menuledger.sinks.runs import read_run_metadata
from menuledger.version import VERSION
from tests.support import (
    collect_by_key,
    menu_row,
    latest_run_dir,
    sale_row,
    waste_row,
    write_tables,
    read_csv_output,
)

COUNT_COLUMNS = ("menu_removed", "sales_removed", "waste_removed", "renamed_lines")


def test_run_history_records_and_compares_two_runs(spark, tmp_path):
    late_arrival = {"received_at": datetime(2024, 10, 1)}
    folder = write_tables(
        tmp_path / "raw",
        menu_rows=[menu_row("Pie"), menu_row("Tart"), menu_row("Unsold", site_id=2)],
        order_lines=[
            sale_row("Pie", 2),
            sale_row("Tart", 1),
            sale_row("Tart", 4, **late_arrival),
        ],
        waste_log=[
            waste_row("Tart", 2, waste_date=date(2024, 9, 30)),
            waste_row("Pie", 4),
        ],
    )
    venues = collect_by_key(
        reports.analysis_run_history(spark, folder, str(tmp_path)), "site_id"
    )
    metric_cols = (
        "earlier_revenue",
        "later_revenue",
        "earlier_gp",
        "later_gp",
        "reclassified_items",
    )
    assert [[venues[site][name] for name in metric_cols] for site in (1, 2)] == [
        [30, 70, 10, 18, 2],
        [0, 0, 0, 0, 0],
    ]
    assert (venues[2]["version"], json.loads(venues[2]["settings"])["elasticity"]) == (
        VERSION,
        -1,
    )

    changes_dir = latest_run_dir(spark, tmp_path / "changes")
    new_quadrants = {
        row["item_name"]: row["later_quadrant"]
        for row in read_csv_output(changes_dir / "reclassified_items")
    }
    assert new_quadrants == {"Pie": "Puzzle", "Tart": "Star"}
    insights = [
        (row["change"], row["item_name"], row["issue"])
        for row in read_csv_output(changes_dir / "changed_insights")
    ]
    assert {
        ("new", "Pie", "negative_gp_after_waste"),
        ("resolved", "Tart", "negative_gp_after_waste"),
    } <= set(insights)
    assert [
        venues[1][f"{change}_insights"] for change in ("new", "resolved", "lasting")
    ] == [5, 3, 0]
    run_metadata = [
        read_run_metadata(spark, str(run_dir))
        for run_dir in sorted(Path(tmp_path / "runs").iterdir())
    ]
    assert [list(metadata["input_rows"].values()) for metadata in run_metadata] == [
        [3, 2, 1],
        [3, 3, 2],
    ]
