"""Tests for the file-writing jobs and the CLI. The restaurant files are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from menuledger import Analysis, InputError, Locations, Settings, Tables, cli
from menuledger.plans import till_export
from menuledger.plans.health_check import check_health
from menuledger.plans.insight_documents import export_insight_graphs
from menuledger.sinks.files import read_output, write_per_venue, write_table
from menuledger.sinks.runs import publish_run
from menuledger.sources.exports import read_complete_export, read_export
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    collect_by_key,
    latest_run_dir,
    collect_rows,
    query_duckdb_rows,
    read_csv_output,
    read_json_output,
)

MENU_CSV = "Item,Category,Price,Cost\nCrème brûlée,Sweets,£8.00,2\nBurger,Mains,10,4\n"
SALES_CSV = "Order Date,Item Name,Qty\n" + "".join(
    f"2024-03-{day:02d},Burger,2\n03/{day:02d}/2024,Crème brûlée,1\n" * 2
    for day in range(1, 31)
)


@pytest.fixture
def restaurant(tmp_path):
    """Write one restaurant's menu and sales CSVs (no IDs, different encodings) and return the CLI arguments."""
    (tmp_path / "menu.csv").write_text(MENU_CSV, encoding="latin-1")
    (tmp_path / "sales.csv").write_text(SALES_CSV, encoding="utf-8-sig")
    return [
        "--menu",
        str(tmp_path / "menu.csv"),
        "--sales",
        str(tmp_path / "sales.csv"),
        "--output",
        str(tmp_path / "out"),
    ]


def read_all_outputs(folder: Path) -> dict[str, list[str]]:
    return {
        table.name: sorted(map(str, read_csv_output(table) + read_json_output(table)))
        for table in folder.iterdir()
    }


def test_csv_exports_are_read_with_aliases_and_ragged_records(spark, tmp_path):
    (tmp_path / "waste.csv").write_text(
        'Dish,Waste Qty,site_id\n"Two\nLines",1,5\nToo,long,5,!\nShort\n"Say ""hi""",3,6\n'
    )
    export = read_export(
        spark,
        str(tmp_path),
        "waste_log",
        Settings(header_aliases={"waste": {"Dish": "item_name"}}),
    )
    assert collect_by_key(export.rows, "item_name", "waste_qty") == {
        "Two\nLines": "1",
        "Short": None,
        'Say "hi"': "3",
    }
    with pytest.raises(
        InputError, match="lacks the columns item_name; it has Dish, Waste Qty"
    ):
        read_complete_export(spark, str(tmp_path), "waste_log")


def test_csv_booking_timestamps_are_parsed_like_pos_timestamps(spark, tmp_path):
    (tmp_path / "bookings.csv").write_text(
        "booking_datetime,Source\n03/09/2024 19:30,Phone\nsoon,Door\n"
    )
    bookings_df = read_complete_export(
        spark, str(tmp_path), "bookings", Settings(day_first=True)
    )
    timestamps = collect_by_key(bookings_df, "booking_source", "booking_datetime")
    assert timestamps == {"Phone": datetime(2024, 9, 3, 19, 30), "Door": None}


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_special_characters_round_trip_through_output_files(
    spark, tmp_path, file_format
):
    names = [
        None,
        "",
        " ",
        " padded\t",
        'a,"b"',
        '"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "#1",
        "\\N",
        "null",
        "🍜",
        "\x00",
    ]
    df = spark.createDataFrame(
        list(zip(names, range(99), names)), "first string, no int, last string"
    )
    write_table(df, str(tmp_path / "names"), file_format)
    assert_same_rows(
        collect_rows(
            read_output(spark, str(tmp_path / "names"), df.schema, file_format)
        ),
        collect_rows(df),
    )


def test_large_venue_is_written_by_multiple_tasks_in_sort_order(cluster, tmp_path):
    lines_df = cluster.range(3000).selectExpr(
        "IF(id % 100 = 0, 2, 1) AS site_id", "pmod(id * 7, 3000) AS position"
    )
    write_per_venue(lines_df, str(tmp_path / "lines"), "csv", ["position"])
    positions = [
        int(row["position"]) for row in read_csv_output(tmp_path / "lines/site_id=1")
    ]
    assert len(positions) == 2970 and positions == sorted(positions)
    assert len(list((tmp_path / "lines/site_id=1").glob("part-*"))) > 1


def test_publish_run_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales/raw.csv").write_text(SALES_CSV)
    for count in (1, 2):
        publish_run(spark, str(tmp_path), "csv", sales=spark.range(count))
    assert len(read_csv_output(latest_run_dir(spark, tmp_path))) == 2
    assert (tmp_path / "sales/raw.csv").read_text() == SALES_CSV


def test_analyses_single_restaurant_from_menu_and_sales_csvs(
    spark, restaurant, tmp_path
):
    assert cli.main(["analyse", *restaurant]) == 0
    (document,) = read_json_output(
        latest_run_dir(spark, tmp_path / "out") / "documents"
    )
    assert (
        document["summary"]["total_revenue"],
        document["summary"]["days_of_data"],
    ) == (1680, 30)
    findings = {finding["check_name"] for finding in document["validation"]["findings"]}
    assert findings == {"few_lines", "short_span", "no_waste"}
    assert document["quality_profile"]["notes"] == "all_clear"
    assert document["insights"]["meta"]["reliability"] == 45
    classes = {
        row["item_name"]: row["menu_class"]
        for row in read_csv_output(
            latest_run_dir(spark, tmp_path / "out") / "item_performance"
        )
    }
    assert classes == {"Burger": "Plowhorse", "Crème brûlée": "Puzzle"}


def test_analysis_fails_when_sales_file_is_missing(spark, restaurant, tmp_path, capsys):
    assert (
        cli.main(["analyse", *restaurant, "--sales", str(tmp_path / "absent.csv")])
        == cli.BAD_INPUT
    )
    assert "absent.csv" in capsys.readouterr().err


def test_health_exit_code_reflects_pass_or_fail(spark, restaurant, tmp_path):
    assert cli.main(["health", *restaurant]) == 0
    assert cli.main(["health", *restaurant, "--min-score", "100.5"]) == cli.UNFIT
    assert [
        verdict["score"]
        for verdict in read_json_output(
            latest_run_dir(spark, tmp_path / "out") / "verdicts"
        )
    ] == [100]


@pytest.mark.parametrize("sales", ["absent.csv", "broken.parquet"])
def test_missing_or_unreadable_input_scores_zero(spark, restaurant, tmp_path, sales):
    (tmp_path / "broken.parquet").write_text("not Parquet")
    assert (
        cli.main(["health", *restaurant, "--sales", str(tmp_path / sales)]) == cli.UNFIT
    )
    (verdict,) = read_json_output(latest_run_dir(spark, tmp_path / "out") / "verdicts")
    assert (verdict["score"], verdict["health_level"], verdict["passed"]) == (
        0,
        "critical",
        False,
    )


def test_missing_column_suppresses_other_checks_for_that_source(
    spark, restaurant, tmp_path
):
    (tmp_path / "menu.csv").write_text(
        MENU_CSV.replace("Cost", "Outlay") + "Burger,,0,1\n"
    )
    (tmp_path / "sales.csv").write_text(SALES_CSV + "2024-03-01,Burger,-1\n")
    locations = Locations(str(tmp_path / "menu.csv"), str(tmp_path / "sales.csv"))
    (verdict,) = collect_rows(check_health(spark, locations, str(tmp_path / "out")))
    assert [
        verdict[name] for name in ("menu_score", "sales_score", "criticals", "passed")
    ] == [50, 85, 1, False]
    assert [
        "cost_per_unit" in recommendation
        for recommendation in verdict["recommendations"]
    ] == [True, False]
    findings = read_json_output(latest_run_dir(spark, tmp_path / "out") / "findings")
    assert [
        finding["check_name"] for finding in findings if finding["source"] == "menu"
    ] == ["missing_columns"]
    (flagged_item,) = read_json_output(
        latest_run_dir(spark, tmp_path / "out") / "finding_items"
    )
    assert (
        flagged_item["check_name"],
        flagged_item["item_name"],
        flagged_item["row_count"],
    ) == ("dominant_item", "Burger", 61)


def test_pos_output_is_sorted_by_time_and_replaced_on_rerun(
    spark, sample_folder, tricky_folder, tmp_path
):
    till_export.prepare_till_export(
        spark, f"{sample_folder}/pos_export.parquet", str(tmp_path)
    )
    items = collect_rows(
        till_export.analyse_till_export(
            spark, f"{tricky_folder}/pos_export.parquet", str(tmp_path)
        )
    )

    run_dir = latest_run_dir(spark, tmp_path)
    expected = group_rows(query_duckdb_rows(tricky_folder, "prepare_sales"), "site_id")
    assert {
        partition_dir.name for partition_dir in (run_dir / "sales").glob("site_id=*")
    } == {f"site_id={site}" for site in expected}
    for site, lines in expected.items():
        lines.sort(key=lambda line: (line["order_time"], line["pos_row_id"]))
        assert [
            tuple(row.values())
            for row in read_csv_output(run_dir / f"sales/site_id={site}")
        ] == [
            (
                str(line["order_time"]),
                line["item_name"],
                line["category"],
                str(line["qty"]),
                f"{line['price']:.2f}",
            )
            for line in lines
        ]
    assert list(read_csv_output(run_dir / "menu")[0]) == [
        "item_name",
        "category",
        "sell_price",
        "cost_per_unit",
        "gp_per_unit",
    ]
    assert [
        row["costs_estimated"] for row in read_csv_output(run_dir / "item_results")
    ] == ["true"] * len(items)
    rejected_sites = {
        int(row["site_id"]) for row in read_csv_output(run_dir / "rejected_venues")
    }
    assert rejected_sites and rejected_sites == set(expected) - {
        row["site_id"] for row in items
    }


def test_pos_export_is_read_from_csv_and_must_exist(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(InputError):
        till_export.prepare_till_export(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    (tmp_path / "in/till.csv").write_text(
        " ITEM ,Category,Price,Quantity,Order Total,Order Date\nPie,Mains,,2,9,2023-05-01\n"
    )
    (venue,) = collect_rows(
        till_export.prepare_till_export(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    )
    assert (venue["repaired_rows"], venue["max_price"]) == (1, 4.5)


def test_insight_documents_are_written_as_json_and_replaced_on_rerun(
    spark, tricky_folder, tmp_path
):
    rows = collect_rows(
        export_insight_graphs(
            Analysis.of_folder(spark, tricky_folder, Settings(folder_per_venue=True)),
            str(tmp_path),
        )
    )
    insights = group_rows(
        query_duckdb_rows(tricky_folder, "scored_insights"), "site_id", "kind"
    )
    for row in rows:
        (document,) = read_json_output(
            latest_run_dir(spark, tmp_path) / f"documents/site_id={row['site_id']}"
        )
        assert document == json.loads(row["document"]) == row["graph"]
        risks = sorted(
            insights[row["site_id"], "risk"], key=lambda risk: risk["ordinal"]
        )
        for field in ("item_name", "tags", "confidence"):
            assert [risk[field] for risk in document["risks"]] == [
                risk[field] for risk in risks
            ]
    notes = "".join(
        path.read_text()
        for path in (latest_run_dir(spark, tmp_path) / "reliability_notes").glob(
            "part-*"
        )
    )
    assert "site 3: No staff roster was supplied.\n" in notes

    export_insight_graphs(
        Analysis(Tables(spark, tricky_folder).of_sites([4])), str(tmp_path)
    )
    (rerun_document,) = read_json_output(latest_run_dir(spark, tmp_path) / "documents")
    assert (list(rerun_document), rerun_document["meta"]["site_id"]) == (
        ["meta", "opportunities", "risks"],
        4,
    )


def test_pos_files_with_different_schemas_are_merged_and_prepared(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "Item,Category,Price,Quantity,Order Date\nPie,Mains,4,1,2023-05-01\n"
    )
    (tmp_path / "in/b.csv").write_text(
        "order date,quantity,price,category,item\n2023-05-02,1,5,Mains,Pie\n"
    )
    (tmp_path / "in/c.xlsx").write_text("not read")
    assert (
        cli.main(
            [
                "gather-tills",
                "--input",
                str(tmp_path / "in"),
                "--output",
                str(tmp_path / "gathered"),
            ]
        )
        == 0
    )
    merged_dir = latest_run_dir(spark, tmp_path / "gathered") / "pos_export"
    read_status = {
        row["file_name"]: row["read"]
        for row in read_json_output(merged_dir.parent / "input_files")
    }
    assert read_status == {"a.csv": True, "b.csv": True, "c.xlsx": False}
    assert (
        cli.main(
            ["prepare-till", "--input", str(merged_dir), "--output", str(tmp_path)]
        )
        == 0
    )
    assert [
        row["sell_price"]
        for row in read_csv_output(latest_run_dir(spark, tmp_path) / "menu")
    ] == ["4.5"]


def test_cli_trains_and_applies_no_show_model(spark, tricky_folder, tmp_path):
    bookings_args = ["--bookings", f"{tricky_folder}/bookings.parquet"]
    model_dir = str(tmp_path / "model")
    assert (
        cli.main(
            [
                "train-no-shows",
                *bookings_args,
                "--test-from",
                "2024-10-01",
                "--output",
                model_dir,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "score-no-shows",
                *bookings_args,
                "--model",
                model_dir,
                "--output",
                str(tmp_path),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    scored = read_csv_output(latest_run_dir(spark, tmp_path) / "scored_bookings")
    assert scored and all(0 < float(row["probability"]) < 1 for row in scored)
    for output_dir in (tmp_path / "model", tmp_path):
        assert [
            row["source"]
            for row in read_json_output(
                latest_run_dir(spark, output_dir) / "input_files"
            )
        ] == ["bookings"]


def test_cli_trains_and_applies_item_label_model(spark, sample_folder, tmp_path):
    input_args = [
        f"--menu={sample_folder}/menu_rows.parquet",
        f"--sales={sample_folder}/order_lines.parquet",
    ]
    labels_arg = f"--labels={sample_folder}/item_labels.parquet"
    model_dir = tmp_path / "model"
    assert (
        cli.main(["train-labels", *input_args, labels_arg, f"--output={model_dir}"])
        == 0
    )
    assert (
        cli.main(
            [
                "score-labels",
                *input_args,
                f"--model={model_dir}",
                f"--output={tmp_path}",
                "--format=csv",
            ]
        )
        == 0
    )
    assert read_csv_output(latest_run_dir(spark, tmp_path) / "scored_dishes")
    for output_dir, sources in (
        (model_dir, {"menu", "sales", "item_labels"}),
        (tmp_path, {"menu", "sales"}),
    ):
        assert {
            row["source"]
            for row in read_json_output(
                latest_run_dir(spark, output_dir) / "input_files"
            )
        } == sources
