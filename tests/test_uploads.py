"""Test upload parsing against Python's csv module. The malformed files are synthetic."""

import csv
import io
import json
import os
import re
import statistics
from fractions import Fraction
from itertools import product
from pathlib import Path

import pytest

from menuledger import Settings
from menuledger.plans import foreign_files
from menuledger.plans.uploaded_files import analyse_uploads, scan_uploads
from menuledger.queries import intake
from menuledger.sources import csv_records, headers
from tests.brute_force import group_rows, number, parse_timestamp, trim
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    explain_plan,
    raw_rows,
    latest_run_dir,
    collect_rows,
    read_csv_output,
    read_json_output,
)


def parse_uploads(folder, *kinds):
    for upload in raw_rows(folder, "landing_files"):
        if not upload["file_name"].endswith(".csv") or (
            kinds and upload["file_kind"] not in kinds
        ):
            continue
        try:
            encoding, text = "utf-8", upload["file_bytes"].decode("utf-8-sig")
        except UnicodeDecodeError:
            encoding, text = "latin-1", upload["file_bytes"].decode("latin-1")
        header, *records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ] or [[]]
        valid = [record for record in records if len(record) <= len(header)]
        rejected = [record for record in records if len(record) > len(header)]
        yield {
            **upload,
            "encoding": encoding,
            "header": header,
            "kept": valid,
            "rejected": rejected,
        }


def value(record, index):
    return record[index] or None if index is not None and index < len(record) else None


def find_first_index(names, predicate):
    return next((index for index, name in enumerate(names) if predicate(name)), None)


def standard_column_indexes(file):
    required = headers.REQUIRED_COLUMNS[file["file_kind"]]
    return {
        column: find_first_index(file["header"], {column, *aliases}.__contains__)
        for column, aliases in required.items()
    }


def parse_external_sales_lines(file, column_indexes):
    for record_no, record in enumerate(file["kept"], 1):
        quantity = number(value(record, column_indexes["qty"]))
        yield {
            "file_id": file["file_id"],
            "record_no": record_no,
            "site_id": file["site_id"],
            "order_time": parse_timestamp(value(record, column_indexes["time"])),
            "item_name": value(record, column_indexes["item"]),
            "category": value(record, column_indexes["category"]),
            "qty": 1 if quantity is None else quantity,
            "price": number(value(record, column_indexes["price"])),
        }


def make_costed_row(key, price, default_cost_ratio, **extra_fields):
    cost_ratios = {
        "starters": "0.285",
        "mains": "0.32",
        "desserts": "0.25",
        "sides": "0.30",
        "drinks": "0.20",
    }
    cost = round(
        price
        * Fraction(
            next(
                (
                    ratio
                    for keyword, ratio in cost_ratios.items()
                    if keyword in key[2].lower()
                ),
                default_cost_ratio,
            )
        ),
        2,
    )
    amounts = {
        "sell_price": price,
        "cost_per_unit": cost,
        "gp_per_unit": round(price - cost, 2),
    }
    return {
        **dict(zip(("site_id", "item_name", "category"), key)),
        **amounts,
        **extra_fields,
    }


def test_csv_scan_counts_and_rejected_records_match_reference(spark, folder):
    expected = [
        {
            **{
                name: file[name]
                for name in ("file_id", "site_id", "file_kind", "encoding")
            },
            "headers": "|".join(file["header"]),
            "kept_records": len(file["kept"]),
            "rejected_records": len(file["rejected"]),
            "padded_records": sum(
                len(record) < len(file["header"]) for record in file["kept"]
            ),
        }
        for file in parse_uploads(folder)
    ]
    assert_same_rows(collect_rows(intake.csv_scan(spark, folder)), expected)
    rejected = [
        (row["file_id"], json.loads(row["fields"]))
        for row in collect_rows(intake.rejected_csv_records(spark, folder))
    ]
    assert sorted(rejected) == sorted(
        (file["file_id"], record)
        for file in parse_uploads(folder)
        for record in file["rejected"]
    )


def test_parses_edge_case_and_malformed_csv(spark):
    cases = {
        b'a,b\r\n"x\r\ny","say ""hi"", then"\r\n\r\n,\n""': [
            ["x\r\ny", 'say "hi", then'],
            ["", ""],
            [""],
        ],
        b'a,b\n12" pizza,1\nlone\rreturn,2\n': [
            ['12" pizza', "1"],
            ["lone\rreturn", "2"],
        ],
        b'a,b\n"never closed,1\nnext,2': [['"never closed', "1"], ["next", "2"]],
        b'a\n"' + b'long""\n' * 100_000 + b'"': [['long"\n' * 100_000]],
        b"a\n\x00\xff\xfe": [["\x00ÿþ"]],
    }
    uploads_df = make_df(
        spark,
        "landing_files",
        [{"file_kind": "menu", "file_bytes": content} for content in cases],
    )
    records_df = csv_records.kept_records(csv_records.decode_files(uploads_df)).orderBy(
        "file_id", "record_no"
    )
    rows_per_file = group_rows(collect_rows(records_df), "file_id").values()
    assert [[row["fields"] for row in rows] for rows in rows_per_file] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "query",
    [
        intake.csv_scan,
        intake.conform_headers,
        intake.pos_landing_scan,
        intake.prepare_foreign_strict,
    ],
)
def test_splitting_large_files_into_blocks_preserves_results(
    spark, cluster, tricky_folder, monkeypatch, query
):
    unsplit_rows = collect_rows(query(spark, tricky_folder))
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 2)
    monkeypatch.setattr(csv_records, "BLOCK_RECORDS", 4)
    assert_same_rows(collect_rows(query(cluster, tricky_folder)), unsplit_rows)


def test_maps_headers_to_required_columns(spark, folder):
    expected = [
        {
            "file_id": file["file_id"],
            "required_column": column,
            "source_header": None if index is None else file["header"][index],
            "source_ordinal": None if index is None else index + 1,
            "filled_values": (
                None
                if index is None
                else sum(value(record, index) is not None for record in file["kept"])
            ),
            "file_usable": None not in standard_column_indexes(file).values(),
        }
        for file in parse_uploads(folder, "menu", "sales", "waste")
        for column, index in standard_column_indexes(file).items()
    ]
    assert_same_rows(collect_rows(intake.conform_headers(spark, folder)), expected)


def test_custom_header_aliases_override_defaults(spark):
    uploads_df = make_df(
        spark,
        "landing_files",
        [{"file_kind": "waste", "file_bytes": b"Item,Chef's dish,Qty\nW-17,Pie,2\n"}],
    )
    resolved_df = headers.resolve_headers(
        csv_records.decode_files(uploads_df),
        {"waste": {"Item": "code", "Chef's dish": "item_name"}},
    )
    conformed_df = headers.conform_records(csv_records.split_records(resolved_df))
    assert collect_by_key(conformed_df, "item_name", "waste_qty") == {"Pie": "2"}


def test_combines_pos_exports_into_common_schema(spark, folder):
    expected = []
    for file in parse_uploads(folder, "pos"):
        normalized_headers = [trim(name).lower() for name in file["header"]]
        for record_no, record in enumerate(file["kept"], 1):
            columns = {
                column: value(
                    record, find_first_index(normalized_headers, header.__eq__)
                )
                for column, header in headers.TILL_HEADERS.items()
            }
            expected.append(
                {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    "site_id": file["site_id"],
                    **columns,
                }
            )
    assert_same_rows(collect_rows(intake.pos_landing_scan(spark, folder)), expected)


def reference_upload_audit(folder):
    files = {
        file["file_id"]: file
        for file in parse_uploads(folder, "menu", "sales", "waste")
    }
    latest_files = {
        (files[file_id]["site_id"], files[file_id]["file_kind"]): files[file_id]
        for file_id in sorted(files)
    }
    usable_files = {
        key: file
        for key, file in latest_files.items()
        if None not in standard_column_indexes(file).values()
    }

    def iter_valid_item_names(file):
        for record in file["kept"]:
            row = {
                column: value(record, index)
                for column, index in standard_column_indexes(file).items()
            }
            amounts = [
                re.sub("[£$€¥ ,USDGBPER]", "", row.get(name, "0") or "")
                for name in ("sell_price", "cost_per_unit")
            ]
            passes_sales_checks = "qty" not in row or (
                parse_timestamp(row["order_datetime"])
                and (number(row["qty"]) or 0) >= 1
            )
            if passes_sales_checks and None not in map(number, amounts):
                yield trim(row["item_name"])

    menus = {
        site: set(iter_valid_item_names(file)) - {""}
        for (site, kind), file in usable_files.items()
        if kind == "menu"
    }
    for upload in (
        row
        for row in raw_rows(folder, "landing_files")
        if row["file_kind"] in headers.REQUIRED_COLUMNS
    ):
        file, key, counts = (
            files.get(upload["file_id"]),
            (upload["site_id"], upload["file_kind"]),
            [],
        )
        status = (
            "ignored"
            if not file
            else "superseded" if latest_files[key] is not file else "missing_columns"
        )
        if file:
            counts = [len(file["kept"]) + len(file["rejected"]), len(file["rejected"])]
        if file and usable_files.get(key) is file:
            names = (
                menus[key[0]] if key[1] == "menu" else list(iter_valid_item_names(file))
            )
            loaded_count = sum(name in menus.get(key[0], ()) for name in names)
            status = "read"
            counts += [
                len(file["kept"]) - len(names),
                len(names) - loaded_count,
                loaded_count,
            ]
        yield (upload["file_id"], *key, status, *counts, *[None] * (5 - len(counts)))


def test_audit_trail_reconciles_record_counts(spark, folder, tmp_path):
    audit_rows = collect_rows(intake.upload_audit_trail(spark, folder, str(tmp_path)))
    assert sorted(tuple(row.values()) for row in audit_rows) == sorted(
        reference_upload_audit(folder)
    )

    run_dir = latest_run_dir(spark, tmp_path)
    skipped = group_rows(
        collect_rows(spark.read.parquet(str(run_dir / "skipped_records"))),
        "file_id",
        "outcome",
    )
    skipped_counts = {
        (row["file_id"], outcome): row[outcome]
        for row in audit_rows
        for outcome in ("over_long", "dropped", "unmatched")
    }
    skipped_counts = {key: count for key, count in skipped_counts.items() if count}
    assert {
        key: len({record["place"] for record in records})
        for key, records in skipped.items()
    } == skipped_counts
    assert {file_id for file_id, _ in skipped_counts} <= {
        row["file_id"] for row in read_json_output(run_dir / "warnings")
    }


@pytest.mark.parametrize(
    "query", [intake.csv_scan, intake.conform_headers, intake.uploaded_files_analysis]
)
def test_file_bytes_are_parsed_once(spark, tricky_folder, monkeypatch, query):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(explain_plan(df)) or original_write(df)),
    )
    plans.append(explain_plan(query(spark, tricky_folder)))
    assert sum("file_bytes" in plan for plan in plans) == 1


def write_file(path: Path, content: bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def test_landing_directory_and_uploads_table_give_same_results(
    spark, tricky_folder, tmp_path
):
    for upload in raw_rows(tricky_folder, "landing_files"):
        write_file(
            tmp_path
            / "landing/site_id={site_id}/file_kind={file_kind}/file_id={file_id}/{file_name}".format(
                **upload
            ),
            upload["file_bytes"],
        )
    for query in (
        intake.pos_landing_scan,
        intake.uploaded_files_analysis,
        intake.upload_audit_trail,
    ):
        assert_same_rows(
            collect_rows(query(spark, str(tmp_path))),
            collect_rows(query(spark, tricky_folder)),
        )

    report = collect_rows(
        scan_uploads(spark, str(tmp_path / "landing"), str(tmp_path / "scan"))
    )
    assert_same_rows(report, collect_rows(intake.csv_scan(spark, tricky_folder)))
    written_rows = collect_rows(
        spark.read.parquet(
            str(latest_run_dir(spark, tmp_path / "scan") / "kept_records")
        )
    )
    assert {
        (row["file_id"], row["record_no"]): row["fields"] for row in written_rows
    } == {
        (file["file_id"], record_no): [
            value(record, index) for index in range(len(file["header"]))
        ]
        for file in parse_uploads(tricky_folder)
        for record_no, record in enumerate(file["kept"], 1)
    }


def test_header_alias_overrides_incorrectly_inferred_column_role(spark, tmp_path):
    write_file(
        tmp_path / "in/till.csv", b"Order No,Time,Item,Total\n7,2024-05-01,Pie,4\n"
    )
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    assert foreign_files.prepare_strictly(spark, *folders).count() == 0
    settings = Settings(header_aliases={"foreign": {"Time": "time"}})
    assert foreign_files.prepare_strictly(spark, *folders, settings).count() == 1


def test_infers_column_roles_from_values_despite_misleading_headers(spark, tmp_path):
    records = b"7,2024-05-01,Mains,Pie,4,2\n8,2024-05-02,Mains,Tart,4.5,1\n9,soon,Mains,Pie,4,1\n"
    write_file(
        tmp_path / "in/till.csv",
        b"Order No,Time,Menu Type,Product Name,Amount,Sale Count\n" + records,
    )
    write_file(tmp_path / "in/staff.csv", b"Name,Date\nAl,2024-05-01\n")
    foreign_files.prepare_by_values(spark, str(tmp_path / "in"), str(tmp_path))
    assert read_csv_output(latest_run_dir(spark, tmp_path) / "sales/site_id=1") == [
        {
            "order_datetime": "2024-05-01",
            "item_name": "Pie",
            "category": "Mains",
            "qty": "2",
            "price": "4",
        },
        {
            "order_datetime": "2024-05-02",
            "item_name": "Tart",
            "category": "Mains",
            "qty": "1",
            "price": "4.5",
        },
    ]
    (rejected_file,) = read_json_output(
        latest_run_dir(spark, tmp_path) / "refused_files"
    )
    assert (rejected_file["missing_roles"], rejected_file["header"]) == (
        "price",
        ["Name", "Date"],
    )
