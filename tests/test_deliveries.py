"""Test that every command records its input files and no delivery is lost or duplicated. All files are synthetic."""

import gzip
import json

import pytest

from menuledger import cli
from menuledger.operators.fingerprints import compute_venue_fingerprints
from menuledger.plans.gated_publishing import PublicationStore
from menuledger.sinks.runs import read_run_metadata
from tests.support import (
    collect_by_key,
    latest_run_dir,
    sale_row,
    write_tables,
    read_json_output,
)

MENU_CSV = "Item,Category,Price,Cost\nPie,Mains,10,4\nTea,Drinks,2,1\n"
HEADER = "site_id,Date,Item,Qty\n"
MARCH_CSV = HEADER + "1,2024-03-01,Pie,2\n2,2024-03-02,Tea,3\n"
APRIL_CSV = HEADER + "1,2024-04-01,Pie,5\n"


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner for a menu file and a sales folder seeded with one month of sales and a non-CSV file."""
    (tmp_path / "sales").mkdir()
    (tmp_path / "menu.csv").write_text(MENU_CSV)
    (tmp_path / "sales/march.csv").write_text(MARCH_CSV)
    (tmp_path / "sales/notes.pdf").write_text("not a table")
    options = [
        f"--menu={tmp_path}/menu.csv",
        f"--sales={tmp_path}/sales",
        f"--output={tmp_path}/out",
    ]
    return lambda name, *extra_args: cli.main([name, *options, *extra_args])


def read_column_by_file_name(folder, column):
    return {
        row["file"].rpartition("/")[2]: row[column] for row in read_json_output(folder)
    }


def test_fingerprint_depends_on_column_position_but_not_row_order(spark):
    def compute_fingerprint(*rows):
        return compute_venue_fingerprints(
            spark.createDataFrame(rows, "site_id long, price string, cost string")
        ).first()

    price_row = (1, "5", None)
    cost_row = (1, None, "5")
    assert (
        compute_fingerprint(price_row, cost_row)
        == compute_fingerprint(cost_row, price_row)
        != compute_fingerprint(price_row, price_row)
    )


@pytest.mark.parametrize(
    ("name", "folder"), [("plan-prices", "out"), ("sheets", "out/inputs")]
)
def test_run_records_input_files_rejected_records_and_settings(
    spark, command, tmp_path, name, folder
):
    (tmp_path / "sales/april.csv").write_text(
        APRIL_CSV + "1,2024-04-02,Fish, chips,1\n"
    )
    (tmp_path / "settings.json").write_text(json.dumps({"elasticity": -0.5}))
    assert command(name, f"--settings={tmp_path}/settings.json") == 0
    run_dir = latest_run_dir(spark, tmp_path / folder)
    assert [
        file
        for file, was_read in read_column_by_file_name(
            run_dir / "input_files", "read"
        ).items()
        if not was_read
    ] == ["notes.pdf"]
    assert read_column_by_file_name(run_dir / "rejected_records", "problem") == {
        "april.csv": "too many fields"
    }
    assert read_run_metadata(spark, str(run_dir))["settings"]["elasticity"] == -0.5


def test_feed_job_records_menu_input_file(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "menu.csv").write_text(MENU_CSV)
    feed_dir = write_tables(tmp_path / "feed", order_lines=[sale_row("Pie", 2)])
    options = [
        f"--input={feed_dir}",
        f"--menu={tmp_path}/menu.csv",
        f"--output={tmp_path}/out",
    ]
    assert cli.main(["follow", "--job=takings", *options]) == 0
    assert read_column_by_file_name(
        latest_run_dir(spark, tmp_path / "out/inputs") / "input_files", "read"
    ) == {"menu.csv": True}


def test_venue_is_revalidated_after_invalid_file_is_removed(spark, command, tmp_path):
    def publish_and_get_status():
        assert command("publish", "--publish-from=0") == 0
        return collect_by_key(
            PublicationStore(spark, str(tmp_path / "out")).toplines(),
            "site_id",
            "status",
        )[1]

    (tmp_path / "sales/site_id=1").mkdir()
    error_page = tmp_path / "sales/site_id=1/export.csv"
    error_page.write_text("<html>502 Bad Gateway</html>\n")
    assert publish_and_get_status() == "blocked"
    error_page.unlink()
    assert publish_and_get_status() == "current"
