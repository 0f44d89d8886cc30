"""Test that only healthy venues are published, only changed venues are rechecked, and publishing is atomic."""

from datetime import datetime, time

import pytest

from menuledger import Tables
from menuledger.plans.gated_publishing import PublicationStore
from menuledger.queries import reports
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_by_key,
    menu_row,
    raw_rows,
    latest_run_dir,
    collect_rows,
    sale_row,
    query_duckdb_rows,
    crash_before_commit,
    write_tables,
    read_json_output,
)


def reference_published_rows(folder, scratch_dir):
    """Compute the expected rows by replaying the three runs with the health check and full analysis reference SQL."""
    raw_tables = {
        name: raw_rows(folder, name)
        for name in ("venues", "menu_rows", "order_lines", "waste_log")
    }
    published_fields = dict.fromkeys(
        ("published_run", "total_revenue", "total_gp_after_waste")
    )
    venues = {
        row["site_id"]: {"site_id": row["site_id"], **published_fields}
        for row in raw_tables["venues"]
    }
    row_counts = {}
    for run, day in enumerate([*reports.PUBLISHING_DATES, None], 1):
        cutoff = day and datetime.combine(day, time())
        lines = [
            row
            for row in raw_tables["order_lines"]
            if not day or row["received_at"] < cutoff
        ]
        waste = [
            row
            for row in raw_tables["waste_log"]
            if not day or (row["waste_date"] or day) < day
        ]
        snapshot_dir = write_tables(
            scratch_dir / str(run),
            **{**raw_tables, "order_lines": lines, "waste_log": waste},
        )
        analyses = {
            row["site_id"]: row
            for row in query_duckdb_rows(snapshot_dir, "full_analysis")
        }
        for health in query_duckdb_rows(snapshot_dir, "health_gate"):
            site = health["site_id"]
            if row_counts.get(site) != (
                n_rows := sum(row["site_id"] == site for row in lines + waste)
            ):
                row_counts[site] = n_rows
                venues[site] |= {"checked_run": run, "score": health["score"]}
                if (
                    health["safe_to_proceed"]
                    and health["score"] >= 75
                    and analyses[site]["status"] == "analysed"
                ):
                    venues[site] |= {
                        name: analyses[site].get(name, run) for name in published_fields
                    }
    statuses = {None: "blocked", True: "current", False: "stale"}
    return [
        venue
        | {
            "status": statuses[
                venue["published_run"]
                and venue["published_run"] == venue["checked_run"]
            ]
        }
        for venue in venues.values()
    ]


def test_three_publishing_runs_match_reference_sql(spark, sample_folder, tmp_path):
    expected = reference_published_rows(sample_folder, tmp_path)
    assert {"blocked", "current"} <= {venue["status"] for venue in expected}
    assert_same_rows(
        collect_rows(reports.health_gated_publish(spark, sample_folder)), expected
    )


def test_rejected_venue_keeps_last_good_results_and_crash_changes_nothing(
    cluster, tmp_path, monkeypatch
):
    lines = [
        sale_row("Pie", 1, f"2024-03-{1 + i % 28:02d}", site_id=site)
        for site in (1, 2, 3)
        for i in range(100)
    ]
    menu = [menu_row("Pie", site_id=site) for site in (1, 2, 3, 4)]
    initial_tables = Tables(
        cluster,
        write_tables(tmp_path / "1", menu_rows=menu, order_lines=lines, venues=menu),
    )
    menu[2]["sell_price"] = "12"
    lines += [sale_row("Pie", 1, "not a time", site_id=2)] * 50
    updated_tables = Tables(
        cluster,
        write_tables(tmp_path / "2", menu_rows=menu, order_lines=lines, venues=menu),
    )

    store_dir = str(tmp_path / "store")
    assert PublicationStore(cluster, store_dir).run(initial_tables) == 1
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, f"/_commits/{2:012d}.json")
        PublicationStore(cluster, store_dir).run(updated_tables)
    store = PublicationStore(cluster, store_dir)
    assert collect_by_key(store.items(), "site_id", "revenue") == {
        1: 1000,
        2: 1000,
        3: 1000,
    }
    assert store.run(updated_tables) == store.run(initial_tables, number=2) == 2

    toplines = collect_by_key(store.toplines(), "site_id")
    assert {
        site: (row["status"], row["checked_run"], row["total_revenue"])
        for site, row in toplines.items()
    } == {
        1: ("current", 1, 1000),
        2: ("stale", 2, 1000),
        3: ("current", 2, 1200),
        4: ("blocked", 1, None),
    }
    assert collect_by_key(store.items(), "site_id", "revenue") == {
        1: 1000,
        2: 1000,
        3: 1200,
    }
    (rejection,) = read_json_output(
        latest_run_dir(cluster, tmp_path / "store/refusals/2")
    )
    assert rejection == {
        "site_id": 2,
        "score": toplines[2]["score"],
        "reason": "unsafe_data",
    }
