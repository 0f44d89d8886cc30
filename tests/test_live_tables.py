"""Test that incremental tables and streaming jobs stay correct across crashes, replayed batches and late data."""

import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from menuledger import Analysis
from menuledger.operators.frames import format_report
from menuledger.plans.incremental import MonthlyItemTotals, MenuStore, split_by_arrival
from menuledger.streaming.feed import Feed
from menuledger.streaming.feed_quality import FeedQuality
from menuledger.streaming.ingest import SalesIngest
from menuledger.streaming.menu_classes import MenuClasses
from menuledger.streaming.takings import DaypartRevenue
from tests.support import (
    SimulatedCrash,
    make_analysis,
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    menu_row,
    make_df,
    raw_rows,
    collect_rows,
    query_duckdb_rows,
    crash_before_commit,
)

COUNTS_SCHEMA = "month string, n bigint"


@pytest.fixture(scope="module")
def tricky(spark, tricky_folder):
    return Analysis.of_folder(spark, tricky_folder).keep("menu")


def counts(spark, **by_month):
    return spark.createDataFrame(list(by_month.items()), COUNTS_SCHEMA)


def read_last_written_rows(table):
    batch_dir = max(
        Path(table.location).glob("batch-*"),
        key=lambda path: int(path.name.split("-")[1]),
    )
    return [
        row
        for file in batch_dir.glob("part=*/*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]


def test_late_change_does_not_override_newer_upsert_or_delete(spark, tmp_path):
    def change_row(change_id, change_type, name, day, price=None):
        return menu_row(
            name,
            price,
            change_id=change_id,
            change_type=change_type,
            effective_at=day and datetime(2024, 5, day),
        )

    store = MenuStore(spark, str(tmp_path))
    store.start_from(
        make_analysis(
            spark, menu_rows=[menu_row("Pie"), menu_row("Tart"), menu_row("Soup")]
        ).menu
    )
    newer_df = make_df(
        spark,
        "menu_changes",
        [change_row(1, "upsert", "Pie", 20, 12), change_row(2, "delete", "Tart", 20)],
    )
    late_rows = [
        change_row(3, "upsert", "Pie", 10, 11),
        change_row(4, "upsert", "Tart", 10, 5),
        change_row(5, "upsert", "Flan", 10, 6),
    ]
    invalid_rows = [
        change_row(6, "upsert", "Soup", 25, "tbc"),
        change_row(7, "delete", "Soup", None),
        change_row(8, "rename", "Soup", 25, 1),
    ]
    older_df = make_df(spark, "menu_changes", late_rows + invalid_rows)
    for batch_name, changes_df in [
        ("newer", newer_df),
        ("older", older_df),
        ("older", older_df),
        ("newer, sent again", newer_df),
    ]:
        MenuStore(spark, str(tmp_path)).apply(batch_name, changes_df)

    store = MenuStore(spark, str(tmp_path))
    assert collect_by_key(store.current(), "item_name", "sell_price") == {
        "Pie": 12,
        "Soup": 10,
        "Flan": 6,
    }
    reasons = collect_by_key(store.invalid_changes.read(), "change_id", "reason")
    assert reasons == {
        6: "unreadable_price",
        7: "no_effective_time",
        8: "unknown_change_type",
    }


def test_backfill_is_idempotent_when_rerun_after_crash(
    spark, tricky, tricky_folder, tmp_path, monkeypatch
):
    def backfill():
        totals = MonthlyItemTotals(spark, str(tmp_path), tricky.menu)
        for batch_name, batch_df in split_by_arrival(tricky.tables["order_lines"], 4):
            totals.apply(batch_name, batch_df)
        return totals

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "02.json")
        backfill()
    totals = backfill()
    assert len(totals.table.applied) == 4
    assert_same_rows(
        collect_rows(totals.current()),
        query_duckdb_rows(tricky_folder, "incremental_item_refresh"),
    )


@pytest.mark.parametrize(
    ("job_type", "query", "stopping_table"),
    [
        (SalesIngest, "stream_sales_ingest", "sales"),
        (SalesIngest, "stream_sales_ingest", "quarantine"),
        (DaypartRevenue, "stream_daypart_revenue", "totals"),
        (DaypartRevenue, "stream_daypart_revenue", "counted_lines"),
        (MenuClasses, "stream_menu_classes", "classes"),
        (FeedQuality, "stream_feed_quality", "days"),
    ],
)
def test_feed_job_resumes_after_crash_and_ingests_month_old_file(
    spark, tricky, tricky_folder, tmp_path, monkeypatch, job_type, query, stopping_table
):
    feed_dir = tmp_path / "feed"
    lines = raw_rows(tricky_folder, "order_lines")
    feed_dir.mkdir()

    def write_files_and_run(*file_indices, days_old=0):
        for index in file_indices:
            pq.write_table(
                make_arrow_table("order_lines", lines[index::3]),
                feed_dir / f"{index}.parquet",
            )
            os.utime(
                feed_dir / f"{index}.parquet", (0, time.time() - days_old * 24 * 3600)
            )
        job = job_type(spark, str(tmp_path / "job"), tricky.menu)
        Feed(spark, str(feed_dir), job, files_per_batch=1).catch_up()
        return job

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, f"/{stopping_table}/_commits/{2:012d}.json")
        write_files_and_run(0, 1)
    write_files_and_run(2, days_old=30)
    # Simulate a crash just before the last batch is marked as processed, so that it is replayed.
    max((tmp_path / "job/taken").glob("[0-9]*")).unlink()
    job = write_files_and_run()
    assert_same_rows(
        collect_rows(format_report(job.current())),
        query_duckdb_rows(tricky_folder, query),
    )
