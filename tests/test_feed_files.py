"""Test that each feed file is ingested exactly once, regardless of age, or is reported. Bad files are synthetic."""

import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from menuledger import InputError
from menuledger.streaming import feed as feed_module
from menuledger.streaming.feed import Feed, follow
from menuledger.streaming.feed_quality import FeedQuality
from tests.support import (
    make_analysis,
    make_arrow_table,
    menu_row,
    latest_run_dir,
    collect_rows,
    sale_row,
    read_json_output,
)

MONTH_SECONDS = 30 * 24 * 3600


def write_feed_file(path: Path, n_lines: int, age: float = 0) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table("order_lines", [sale_row("Pie")] * n_lines), path)
    os.utime(path, (0, time.time() - age))


@pytest.fixture
def feed(spark, tmp_path):
    job = FeedQuality(
        spark,
        str(tmp_path / "job"),
        make_analysis(spark, menu_rows=[menu_row("Pie")]).menu,
    )
    return Feed(spark, str(tmp_path / "till feed+é"), job)


def total_raw_lines(feed):
    return sum(day["raw_lines"] for day in collect_rows(feed.job.current()))


def problems(rows):
    return {row["file"].rpartition("/")[2]: row["problem"] for row in rows}


def test_each_file_is_ingested_once_or_reported(spark, feed):
    feed_dir = Path(feed.location)
    write_feed_file(feed_dir / "today.parquet", 1)
    write_feed_file(feed_dir / "rewritten.parquet", 2)
    assert problems(collect_rows(feed.reconcile())) == {
        "today.parquet": "unread",
        "rewritten.parquet": "unread",
    }
    assert follow(feed) == 0

    write_feed_file(feed_dir / "BACKFILL.PARQUET", 4, age=MONTH_SECONDS)
    write_feed_file(feed_dir / "no lines.parquet", 0)
    write_feed_file(feed_dir / "rewritten.parquet", 8, age=-60)
    write_feed_file(feed_dir / "old/misplaced.parquet", 16)
    (feed_dir / "notes.txt").write_text("not till lines")
    (feed_dir / "cut off.parquet").touch()
    assert follow(feed) == 4 and total_raw_lines(feed) == 7
    assert problems(
        read_json_output(latest_run_dir(spark, Path(feed.job.folder, "reconciliation")))
    ) == {
        "rewritten.parquet": "changed",
        "misplaced.parquet": "in_subfolder",
        "notes.txt": "not_parquet",
        "cut%20off.parquet": "empty",
    }


def test_staged_batch_is_reported_unread_until_processed(feed, monkeypatch):
    write_feed_file(Path(feed.location, "a.parquet"), 3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(feed.job, "process", lambda *_: 1 / 0)
        feed.catch_up()
    assert (
        problems(collect_rows(feed.reconcile())) == {"a.parquet": "unread"}
        and not feed.taken_folders()
    )

    Path(feed.location, "a.parquet").unlink()
    assert (
        follow(feed) == 0
        and total_raw_lines(feed) == 3
        and len(feed.taken_folders()) == 1
    )


def test_corrupt_file_is_named_in_error_and_replacement_is_ingested_once(feed):
    write_feed_file(Path(feed.location, "sound.parquet"), 1)
    Path(feed.location, "damaged.parquet").write_bytes(b"PAR1 and then nothing")
    with pytest.raises(InputError, match="damaged.parquet cannot be read"):
        feed.catch_up()
    write_feed_file(Path(feed.location, "damaged.parquet"), 2)
    feed.catch_up()
    assert total_raw_lines(feed) == 3 and problems(collect_rows(feed.reconcile())) == {}


def write_file_with_corrupt_tail(path: Path, n_lines: int) -> None:
    """Write a Parquet file with a valid first row group and footer but a corrupt second row group."""
    pq.write_table(
        make_arrow_table("order_lines", [sale_row("Pie")] * n_lines),
        path,
        row_group_size=n_lines // 2,
    )
    row_group = pq.read_metadata(path).row_group(1)
    with path.open("r+b") as file:
        file.seek(row_group.column(0).dictionary_page_offset)
        file.write(
            b"\xff"
            * sum(
                row_group.column(i).total_compressed_size
                for i in range(row_group.num_columns)
            )
        )


def test_skips_corrupt_files_and_ingests_replacements_once(feed):
    feed_dir = Path(feed.location)
    feed = replace(feed, max_damaged=2)
    write_feed_file(feed_dir / "sound.parquet", 1)
    write_file_with_corrupt_tail(feed_dir / "Joe's 100% café.parquet", 10_000)
    (feed_dir / "error page.parquet").write_text("<html>502 Bad Gateway</html>")
    assert follow(feed) == 2 and total_raw_lines(feed) == 1
    assert list(problems(collect_rows(feed.reconcile())).values()) == ["damaged"] * 2
    with pytest.raises(InputError, match="page.parquet cannot be read"):
        replace(feed, max_damaged=1).catch_up()

    write_feed_file(feed_dir / "Joe's 100% café.parquet", 2, age=MONTH_SECONDS)
    write_feed_file(feed_dir / "later.parquet", 4)
    assert (
        follow(feed) == 1
        and total_raw_lines(feed) == 7
        and len(feed.taken_folders()) == 3
    )

    (feed_dir / "error page.parquet").unlink()
    write_feed_file(feed_dir / "Joe's 100% café.parquet", 8)
    feed.catch_up()
    assert total_raw_lines(feed) == 7 and list(
        problems(collect_rows(feed.reconcile())).values()
    ) == ["changed"]


def test_replacement_file_in_venue_partition_is_ingested_after_crash(feed, monkeypatch):
    path, feed = Path(feed.location, "site_id=1/a.parquet"), replace(
        feed, max_damaged=1
    )
    path.parent.mkdir(parents=True)
    path.write_bytes(b"PAR1 and then nothing")
    feed.catch_up()
    pq.write_table(
        make_arrow_table("order_lines", [sale_row("Pie")] * 3).drop_columns("site_id"),
        path,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(feed.job, "process", lambda *_: 1 / 0)
        feed.catch_up()
    assert problems(collect_rows(feed.reconcile())) == {"a.parquet": "damaged"}
    assert follow(feed) == 0
    assert [
        (day["site_id"], day["raw_lines"]) for day in collect_rows(feed.job.current())
    ] == [(1, 3)]


def test_follow_polls_at_interval_and_reports_only_changes(feed, monkeypatch):
    with pytest.raises(InputError, match="no feed"):
        follow(feed)
    Path(feed.location).mkdir()
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise InterruptedError
        write_feed_file(Path(feed.location, "a.parquet"), 5)

    monkeypatch.setattr(feed_module, "sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        follow(feed, every="2 minutes")
    assert sleep_calls == [120, 120] and total_raw_lines(feed) == 5
    assert len(list(Path(feed.job.folder, "reconciliation").iterdir())) == 1
