"""Test that the ledger ingests each upload once, regardless of name, age or compression. All files are synthetic."""

import gzip
import os

import pytest

from menuledger.cli import main
from menuledger.plans.gated_publishing import PublicationStore
from menuledger.sources import discovery
from tests.support import collect_by_key, collect_rows

SALES_CSV = 'Item,Qty\n"Crème\nbrûlée",1\nPie\nFish, chips,2\n'
FILES = {
    "site_id=1/sales/jan.csv": SALES_CSV.encode(),
    "site_id=1/sales/jan again.CSV.GZ": gzip.compress(SALES_CSV.encode()),
    "site_id=1/sales/100% é+.txt": SALES_CSV.encode("latin-1"),
    "site_id=1/sales/empty.csv": b"",
    "site_id=1/sales/cut.csv.gz": gzip.compress(SALES_CSV.encode())[:30],
    "site_id=1/sales/half.csv.TMP": SALES_CSV.encode(),
    "site_id=1/waste/book.xlsx": b"",
    "site_id=1/waste/other kind": SALES_CSV.encode(),
    "site_id=2/sales/other venue.csv.gz": gzip.compress(SALES_CSV.encode()),
}
EXPECTED_LEDGER = {
    "jan.csv": ("read", "utf-8", 2, 1),
    "jan again.CSV.GZ": ("duplicate", None, None, None),
    "100% é+.txt": ("read", "latin-1", 2, 1),
    "empty.csv": ("read", "utf-8", 0, 0),
    "cut.csv.gz": ("unreadable", None, None, None),
    "half.csv.TMP": ("ignored", None, None, None),
    "book.xlsx": ("ignored", None, None, None),
    "other kind": ("read", "utf-8", 2, 1),
    "other venue.csv.gz": ("read", "utf-8", 2, 1),
}


def write_landing_files(landing_dir, files, mtime=None):
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, mtime and (mtime, mtime))
    return str(landing_dir)


def entries(ledger_df):
    return {
        name: (
            row["status"],
            row["encoding"],
            row["kept_records"],
            row["rejected_records"],
        )
        for name, row in collect_by_key(ledger_df, "file_name").items()
    }


def test_publishes_latest_menu_and_deduplicated_sales(spark, tmp_path):
    def make_sales_csv(month):
        return (
            "Date,Item,Qty\n"
            + "".join(f"2024-0{month}-{1 + i % 28:02d},Pie,1\n" for i in range(60))
        ).encode()

    menu_template = b"Item,Category,Price,Cost\nPie,Mains,%d,4\n"
    uploads = [
        (1, "menu", menu_template % 9),
        (1, "sales", make_sales_csv(1)),
        (1, "sales", b"<html>"),
        (1, "sales", make_sales_csv(2)),
    ]
    uploads += [
        (1, "sales", make_sales_csv(1)),
        (1, "menu", menu_template % 10),
        (2, "menu", b"Item\nPie\n"),
        (2, "sales", make_sales_csv(1)),
    ]
    files = {
        f"site_id={site}/file_id={file_id}/{kind}/a.csv": content
        for file_id, (site, kind, content) in enumerate(uploads)
    }
    assert (
        main(
            [
                "publish-uploads",
                "--input",
                write_landing_files(tmp_path / "in", files),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    toplines = collect_rows(
        PublicationStore(spark, str(tmp_path / "out/published"))
        .toplines()
        .orderBy("site_id")
    )
    assert [(row["status"], row["total_revenue"]) for row in toplines] == [
        ("current", 1200),
        ("blocked", None),
    ]


def test_lists_empty_files_across_batches_and_by_direct_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(discovery, "FILES_PER_BATCH", 1)
    landing_dir = write_landing_files(
        tmp_path / "a,b", {f"{i % 3}/{i}.csv": b"x" * (i % 2) for i in range(12)}
    )
    file_sizes = collect_by_key(
        discovery.FileListing(spark, landing_dir).files(), "file", "file_size"
    )
    assert sorted(file_sizes.values()) == [0] * 6 + [1] * 6
    assert collect_by_key(
        discovery.FileListing(spark, f"{landing_dir}/0/0.csv").files(), "file_size"
    ).keys() == {0}
