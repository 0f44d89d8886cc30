"""Test ingestion of CSV folders in which each venue's export has a different defect. All files are synthetic."""

import bz2
import csv
import gzip
import random

import pytest

from menuledger import InputError, Locations
from menuledger.plans.health_check import check_health
from menuledger.plans.till_export import prepare_till_export
from menuledger.sources import csv_folders, quoted_lines
from menuledger.sources.exports import read_export
from menuledger.workspace import session_settings, store
from tests.support import collect_by_key, latest_run_dir, collect_rows, read_json_output

DAYS = [f"2024-03-{day:02d}" for day in range(1, 26)] * 2
MENU_CSV = "Item,Category,Price,Cost\nCrème brûlée,Sweets,8,2\nBurger,Mains,10,4\n"
SALES_CSV = "Order Date,Item Name,Qty\n" + "".join(
    f"{day},Burger,2\n{day},Crème brûlée,1\n" for day in DAYS
)
REORDERED_SALES_CSV = "Item,Qty,Date\r\n" + "".join(
    f"Burger,2,{day}\r\nCrème brûlée,1,{day}\r\n" for day in DAYS
)
# site_id -> (menu file, sales file). Where a venue's sales are parseable, their revenue totals 50 x (2 x 10 + 8).
FILES = {
    1: (MENU_CSV.encode(), SALES_CSV.encode("utf-8-sig")),
    2: (MENU_CSV.encode("latin-1"), REORDERED_SALES_CSV.encode()),
    3: tuple(
        text.replace("Burger", '12" Pizza').encode() for text in (MENU_CSV, SALES_CSV)
    ),
    4: tuple(
        text.replace("Burger", '"Burger,\nno bun"').encode("latin-1")
        for text in (MENU_CSV, SALES_CSV + "a,b,c,\n")
    ),
    5: (MENU_CSV.encode(), (SALES_CSV + "2024-03-01,Fish, chips,1\n" * 400).encode()),
    6: (
        MENU_CSV.encode(),
        b"<html>\n<body>502 Bad Gateway, try later</body>\n</html>\n",
    ),
    7: (MENU_CSV.replace("Cost", "Outlay").encode(), SALES_CSV.encode()),
    8: (b"", b""),
}


@pytest.fixture(scope="module")
def estate(tmp_path_factory):
    root = tmp_path_factory.mktemp("mixed estate")
    for site, contents in FILES.items():
        for dataset, content in zip(("menu", "sales"), contents):
            (root / dataset / f"site_id={site}").mkdir(parents=True)
            (root / dataset / f"site_id={site}/export.csv").write_bytes(content)
    (root / "sales/stray.csv").write_text("<html>404</html>\n")
    return Locations(str(root / "menu"), str(root / "sales"))


def test_health_check_attributes_each_file_error_to_its_venue(
    cluster, estate, tmp_path
):
    results = collect_by_key(check_health(cluster, estate, str(tmp_path)), "site_id")
    assert {
        site: (row["menu_score"], row["sales_score"], row["passed"])
        for site, row in results.items()
    } == {
        **dict.fromkeys((1, 2, 3), (100, 100, True)),
        4: (100, pytest.approx(100 - 200 / 101), True),
        5: (100, 70, False),
        6: (100, 0, False),
        7: (50, 100, False),
        8: (0, 0, False),
    }
    assert results[6]["score"] == 0
    assert all(
        f"site_id={site}/export.csv" in results[site]["recommendations"][0]
        for site in (5, 6, 7, 8)
    )


def test_till_records_with_extra_fields_count_as_raw_rows_for_source_file_venue(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    header = "Item,Category,Price,Order Date,Quantity,site_id\n"
    malformed_line = "Fish, chips,Mains,4,2023-05-01,1,2\n"
    (tmp_path / "in/a.csv").write_text(
        f"{header}Pie,Mains,4,2023-05-01,1,2\n{malformed_line}{malformed_line}"
    )
    (tmp_path / "in/b.csv").write_bytes(
        b"order date,quantity,price,category,item\n2023-05-02,1,5,Mains,P\xe2t\xe9\n"
    )
    report = collect_rows(
        prepare_till_export(spark, str(tmp_path / "in"), str(tmp_path))
    )
    assert sorted(
        (row["site_id"], row["raw_rows"], row["kept_rows"]) for row in report
    ) == [(1, 1, 1), (2, 3, 1)]
    assert (
        len(read_json_output(latest_run_dir(spark, tmp_path) / "rejected_records")) == 2
    )


def test_file_stays_splittable_despite_unbalanced_quotes_and_multiline_sibling_file(
    spark, tmp_path
):
    (tmp_path / "large.csv").write_text(
        'Item,Qty\n"Never closed,1\n' + '12" Pizza,1\n' * 5000
    )
    (tmp_path / "small.csv").write_text('Item,Qty\n"Two\nlines",1\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        files_df = store(csv_folders.describe_files(spark, str(tmp_path)), "files")
        records_df = csv_folders.read_records(spark, str(tmp_path), files_df)
        rows = collect_rows(
            records_df.selectExpr("fields[0] AS name", "spark_partition_id() AS task")
        )
    assert len(rows) == 5002 and {row["name"] for row in rows} == {
        '"Never closed',
        '12" Pizza',
        "Two\nlines",
    }
    assert len({row["task"] for row in rows if row["name"] == '12" Pizza'}) == 4


def read_with_small_splits(spark, folder):
    settings = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        files_df = store(csv_folders.describe_files(spark, str(folder)), "files")
        records_df = csv_folders.read_records(spark, str(folder), files_df)
        rows = collect_rows(
            records_df.selectExpr(
                "file", "row_no", "fields", "spark_partition_id() AS task"
            )
        )
    return sorted(rows, key=lambda row: (row["file"], row["row_no"]))


def test_multiline_records_round_trip_across_splits(spark, cluster, tmp_path):
    rng, expected = random.Random(5), []
    fragments = ["é", "pie", " ", ",", '"', '""', '","', "\n", "\n\n", "\r\n", "\r"]
    dialects = [
        ("latin-1", "\n", csv.QUOTE_MINIMAL),
        ("utf-8-sig", "\r\n", csv.QUOTE_ALL),
    ]
    dialects.append(("utf-8", "\r", csv.QUOTE_ALL))
    for i, (encoding, line_terminator, quoting) in enumerate(dialects):
        records = [
            ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)]
            for _ in range(1500)
        ]
        records[700][1] = "a note over several splits\n" * 600
        with (tmp_path / f"{i}.csv").open("w", encoding=encoding, newline="") as file:
            csv.writer(file, lineterminator=line_terminator, quoting=quoting).writerows(
                [["a", "b", "c"], *records]
            )
        expected += records
    for session in (cluster, spark):
        rows = read_with_small_splits(session, tmp_path)
        assert [row["fields"] for row in rows] == expected
    assert len({row["task"] for row in rows[:1500] if "\n" in row["fields"][0]}) > 4


def test_unbalanced_quotes_in_multiline_file_do_not_drop_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoted_lines, "MAX_RECORD_BYTES", 1000)
    valid_lines = "Pie,1\n" * 900
    (tmp_path / "a.csv").write_text(
        f'Item,Qty\n"Two\nlines",1\n"Far,1\n{valid_lines}apart",1\n"Never closed,1\n{valid_lines}'
    )
    names = [row["fields"][0] for row in read_with_small_splits(spark, tmp_path)]
    assert names == [
        "Two\nlines",
        '"Far',
        *["Pie"] * 900,
        'apart"',
        '"Never closed',
        *["Pie"] * 900,
    ]


def test_parses_multiline_header(spark, tmp_path):
    (tmp_path / "waste.csv").write_bytes(
        '"Signé\r\npar",Item,Qty\r\nAl,Pâté,2\r\n'.encode("latin-1")
    )
    export = read_export(spark, str(tmp_path), "waste_log")
    assert (
        collect_by_key(export.rows, "item_name", "waste_qty") == {"Pâté": "2"}
        and export.problems is None
    )


def test_decompression_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(SALES_CSV.encode())[:60])
    with pytest.raises(InputError, match="cut.csv.gz cannot be read"):
        read_export(spark, str(tmp_path), "order_lines")


@pytest.fixture
def packed_estate(tmp_path):
    """Write compressed sales files: valid for venues 1 to 3, and truncated, not compressed or empty for the rest."""
    large_csv = (
        SALES_CSV
        + "".join(f"2024-03-01,Dish {i * 7919 % 100_003},1\n" for i in range(40_000))
    ).encode()
    sales = {
        "1/a.csv.gz": gzip.compress(SALES_CSV.encode()),
        "2/A.CSV.GZ": gzip.compress((SALES_CSV + ',"Two\nlines",0\n').encode()),
        "3/a.txt.bz2": bz2.compress(SALES_CSV.encode()),
        "4/a.csv": SALES_CSV.encode(),
        "4/b.csv.gz": gzip.compress(large_csv)[:-9000],
        "5/a.csv.bz2": bz2.compress(large_csv, 1)[:-9000],
        "6/a.csv.gz": b"<html>502 Bad Gateway</html>",
        "7/a.csv.gz": gzip.compress(b""),
    }
    menus = {f"{site}/menu.csv": MENU_CSV.encode() for site in range(1, 8)}
    for dataset, files in (("sales", sales), ("menu", menus)):
        for name, content in files.items():
            (tmp_path / dataset / f"site_id={name}").parent.mkdir(
                parents=True, exist_ok=True
            )
            (tmp_path / dataset / f"site_id={name}").write_bytes(content)
    return Locations(str(tmp_path / "menu"), str(tmp_path / "sales"))


def test_truncated_file_is_not_partially_loaded(cluster, packed_estate):
    export = read_export(cluster, packed_estate.order_lines, "order_lines")
    assert collect_by_key(
        export.rows.groupBy("site_id").count(), "site_id", "count"
    ) == {1: 100, 2: 101, 3: 100, 4: 100}
    assert collect_by_key(export.faults, "site_id", "unreadable") == dict.fromkeys(
        (4, 5, 6, 7), True
    )
    skip_reasons = {
        row["file"].rpartition("=")[2]: row["reason"]
        for row in collect_rows(export.files.filter("NOT read"))
    }
    assert skip_reasons == dict.fromkeys(
        ("4/b.csv.gz", "5/a.csv.bz2", "6/a.csv.gz"), "cannot be unpacked"
    )


def test_corrupt_compressed_file_fails_only_its_venue(spark, packed_estate, tmp_path):
    passed_by_site = collect_by_key(
        check_health(spark, packed_estate, str(tmp_path / "health")),
        "site_id",
        "passed",
    )
    assert passed_by_site == {site: site <= 3 for site in range(1, 8)}


def test_every_file_is_read_or_listed_as_ignored(spark, tmp_path):
    invalid_csv = (
        "Order Date,Item Name,Qty\n" + "not a date,Burger,1\n" * 400
    ).encode()
    files = {
        "jan.csv": SALES_CSV.encode(),
        "FEB.CSV": invalid_csv,
        "mar.csv.gz": gzip.compress(invalid_csv),
        "apr.xlsx": b"",
        "x.tmp": invalid_csv,
    }
    (tmp_path / "sales").mkdir()
    for name, content in files.items():
        (tmp_path / "sales" / name).write_bytes(content)
    (tmp_path / "menu.export").write_text(MENU_CSV)
    locations = Locations(str(tmp_path / "menu.export"), str(tmp_path / "sales"))
    (result,) = collect_rows(check_health(spark, locations, str(tmp_path)))
    assert (result["menu_score"], result["sales_score"], result["passed"]) == (
        100,
        70,
        False,
    )
    manifest = read_json_output(latest_run_dir(spark, tmp_path) / "input_files")
    assert {row["file"].rpartition("/")[2]: row["read"] for row in manifest} == {
        **dict.fromkeys(["menu.export", "jan.csv", "FEB.CSV", "mar.csv.gz"], True),
        **dict.fromkeys(["apr.xlsx", "x.tmp"], False),
    }


def test_reports_non_numeric_ids(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "site_id,order_id,staff_id,Date,Item,Qty\n3,ORD-1,S01,,Pie,1\nA12,1,2,,Tart,1\n"
    )
    export = read_export(spark, str(tmp_path), "order_lines")
    assert collect_by_key(export.problems, "problem", "loaded") == {
        "unreadable order_id, staff_id": True,
        "unreadable site_id": False,
    }
    assert collect_by_key(export.rows, "item_name", "site_id") == {"Pie": 3}


def test_rejects_folder_with_both_csv_and_parquet(spark, tmp_path):
    for name in ("a.csv", "b.parquet"):
        (tmp_path / name).write_text(MENU_CSV)
    with pytest.raises(InputError, match="both CSV and Parquet"):
        read_export(spark, str(tmp_path), "menu_rows")


def test_multiline_records_are_assembled_map_side(spark, tmp_path):
    records = [f'"Table {i},\r\n""Pie""\n\nno onions",{i}' for i in range(500)]
    (tmp_path / "notes.csv").write_bytes("\n".join(["note,no", *records]).encode())
    text_df = spark.read.text(str(tmp_path / "notes.csv"), lineSep="\n")
    with_metadata_df = text_df.selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS split", "value"
    )
    lines_df = quoted_lines.with_line_numbers(with_metadata_df)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}
    ):
        shuffled_line_count = (
            quoted_lines._with_quote_states(lines_df)
            .filter("starts_open OR ends_open")
            .count()
        )
        assembled_rows = (
            quoted_lines.assemble_records(lines_df).orderBy("line_no").collect()
        )
    assert [row.value for row in assembled_rows] == ["note,no", *records]
    assert shuffled_line_count <= 7 * 4
