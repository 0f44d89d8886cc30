"""Test that publishing parses order lines once without shuffling them, and that shared aggregates match separate ones."""

from collections import Counter
from pathlib import Path

from menuledger import Analysis, Tables, workspace
from menuledger.operators.diagnostics import profile_sales_names
from menuledger.operators.fingerprints import compute_venue_fingerprints
from menuledger.plans import gated_publishing
from menuledger.plans.gated_publishing import PublicationStore
from menuledger.queries import reports
from menuledger.settings import Settings
from tests.support import (
    collect_by_key,
    menu_row,
    make_df,
    sale_row,
    waste_row,
    write_tables,
)


def test_run_scans_order_lines_once_for_change_detection_and_once_for_aggregation(
    cluster, tmp_path, monkeypatch
):
    lines = [sale_row("Pie", 1, f"2024-03-{1 + i % 28:02d}") for i in range(100)]
    # Site 2 is not in the venues table, so its lines are aggregated but must not be published.
    lines += [sale_row("Pie", 5, "2024-04-01", site_id=2)]
    folder = write_tables(
        tmp_path / "data", menu_rows=[menu_row("Pie")], order_lines=lines, venues=[{}]
    )
    original_write = workspace._written
    writes = []
    shuffle_partitions = {}

    def record_write(df, path, *args):
        dataset_name = Path(path).name.rpartition("-")[0]
        writes.append((dataset_name, {Path(file).name for file in df.inputFiles()}))
        shuffle_partitions[dataset_name] = cluster.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return original_write(df, path, *args)

    monkeypatch.setattr(workspace, "_written", record_write)
    monkeypatch.setattr(gated_publishing, "LINES_PER_TASK", 26, raising=False)
    store = PublicationStore(cluster, str(tmp_path / "store"))
    store.run(Tables(cluster, folder))

    assert [
        dataset_name for dataset_name, files in writes if "order_lines.parquet" in files
    ] == ["changed-venues", "tallies"]
    assert dict(writes)["tallies"] == {"order_lines.parquet"}
    assert "menu_rows.parquet" not in dict(writes)["menu"]
    assert (
        shuffle_partitions["tallies"],
        cluster.conf.get("spark.sql.shuffle.partitions"),
    ) == ("4", "3")
    assert collect_by_key(store.toplines(), "site_id", "total_revenue") == {1: 1000}


def test_each_replayed_run_scans_order_lines_once_and_filters_menu_once(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(
        tmp_path / "data",
        menu_rows=[menu_row("Pie")],
        order_lines=[sale_row("Pie")],
        venues=[{}],
    )
    original_write = workspace._written
    scan_counts = Counter()

    def record_write(df, *args):
        scan_counts.update(Path(file).name for file in df.inputFiles())
        return original_write(df, *args)

    monkeypatch.setattr(workspace, "_written", record_write)
    assert collect_by_key(
        reports.health_gated_publish(spark, folder), "site_id", "checked_run"
    ) == {1: 1}
    assert [
        scan_counts[f"{name}.parquet"]
        for name in ("order_lines", "menu_rows", "waste_log")
    ] == [3, 6, 6]


def test_single_pass_and_two_pass_fingerprints_match_on_malformed_rows(
    cluster, tmp_path
):
    # Synthetic bad records: duplicates, missing ids, names and sites, and a site that is not in the venues table.
    lines = [
        *[sale_row("Pie", line_id=7)] * 2,
        sale_row(" Pie", "many", None, line_id=None),
        sale_row(None),
        sale_row(""),
    ]
    lines += [sale_row("Pie", site_id=site_id) for site_id in (None, 2, 9)]
    venues = [{"site_id": site_id} for site_id in (1, 2, 3, 4)]
    waste = [waste_row(None, 1, site_id=3)]
    tables = Tables(
        cluster,
        write_tables(
            tmp_path, venues=venues, menu_rows=[{}], order_lines=lines, waste_log=waste
        ),
    )
    _, raw_name_aggregates = gated_publishing._aggregate_with_fingerprints(
        tables, Settings()
    )

    single_pass_df = gated_publishing._compute_fingerprints(tables, raw_name_aggregates)
    two_pass_df = gated_publishing._compute_fingerprints(tables)
    assert single_pass_df.dtypes == two_pass_df.dtypes
    assert collect_by_key(single_pass_df, "site_id") == collect_by_key(
        two_pass_df, "site_id"
    )
    assert collect_by_key(single_pass_df, "site_id", "row_count") == {
        1: 6,
        2: 1,
        3: 1,
        4: 0,
    }


def test_shared_aggregation_matches_separate_health_check_and_analysis(spark):
    # Synthetic bad records: name variants, fractional quantities that cleaning truncates to 0, and unparseable values.
    lines = [
        {"item_name": name, "qty": qty, "order_datetime": timestamp}
        for name in ("Pie", " Pie", "Pie ", "", None)
        for qty in ("2", "0", "-1", "0.5", "-0.5", "many", None)
        for timestamp in (
            "2024-03-01",
            f"2024-03-0{2 + len(name or '')} 12:30",
            "03/09/2024",
            "not a time",
            None,
        )
    ]
    menu = make_df(spark, "menu_rows", [menu_row("Pie"), menu_row("Tart")])
    order_lines = make_df(spark, "order_lines", lines * 2)
    shared_analysis, separate_analysis = (
        Analysis(Tables(spark, menu_rows=menu, order_lines=order_lines))
        for _ in range(2)
    )
    name_profiles = profile_sales_names(
        menu, order_lines, written=shared_analysis.keep_written_names()
    ).collect()

    assert Counter(name_profiles) == Counter(
        profile_sales_names(menu, order_lines).collect()
    )
    assert [
        (row.lines, row.untimed, row.negative, row.zero)
        for row in name_profiles
        if row.item_name == "Pie"
    ] == [(70, 28, 20, 10)]
    for grain in ("name", "day"):
        assert (
            shared_analysis.tally(grain).dtypes == separate_analysis.tally(grain).dtypes
        )
        assert Counter(shared_analysis.tally(grain).collect()) == Counter(
            separate_analysis.tally(grain).collect()
        )


def test_fingerprint_is_exact_sum_of_row_hashes(spark):
    df = spark.range(3000).selectExpr("id % 3 AS site_id", "id")
    expected_sums = Counter()
    for site_id, row_hash in df.selectExpr(
        "site_id", "xxhash64(site_id IS NULL, site_id, id IS NULL, id)"
    ).collect():
        expected_sums[site_id] += row_hash
    fingerprints = compute_venue_fingerprints(df)
    assert dict(fingerprints.dtypes)["fingerprint"] == "decimal(38,0)"
    assert collect_by_key(fingerprints, "site_id", "fingerprint") == expected_sums
