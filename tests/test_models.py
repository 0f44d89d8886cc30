"""Test models and forecasts for holdout performance, data leakage and determinism."""

import itertools
import math
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from menuledger import Analysis
from menuledger.models import archetypes, demand, item_labels, no_shows
from menuledger.operators.evaluation import LABELS, build_label_flags
from menuledger.queries import estate
from menuledger.sources.tables import read_table
from tests.brute_force import group_rows
from tests.support import (
    make_analysis,
    collect_by_key,
    make_df,
    latest_run_dir,
    collect_rows,
    sale_row,
    read_json_output,
)

TEST_START_DATE = date(2024, 10, 1)


@pytest.fixture(scope="module")
def large(spark, data_root):
    return (
        Analysis.of_folder(spark, str(data_root / "sf0.1"))
        .keep(tallies=("name", "day"))
        .keep("performance")
    )


def roc_area(rows, label_col):
    positive_scores, negative_scores = (
        np.array([row["probability"] for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def test_no_show_model(spark, sample_folder, tmp_path):
    bookings = read_table(spark, sample_folder, "bookings")
    scored = collect_rows(
        no_shows.train_and_test(bookings, TEST_START_DATE, str(tmp_path))
    )
    assert (
        len(scored)
        == bookings.filter("booking_datetime >= '2024-10-01'").distinct().count()
    )
    assert roc_area(scored, "lost") >= 0.65
    assert abs(np.mean([row["probability"] - row["lost"] for row in scored])) <= 0.06
    (reported_metrics,) = read_json_output(latest_run_dir(spark, tmp_path) / "quality")
    assert reported_metrics["roc_area"] == pytest.approx(
        roc_area(scored, "lost"), abs=1e-12
    )

    # Predictions must not depend on test-set labels or row order.
    overridden_status = F.expr(
        "IF(booking_datetime >= '2024-10-01', 'No-show', status)"
    )
    modified_bookings = bookings.withColumn("status", overridden_status).repartition(5)
    rerun_probabilities = collect_by_key(
        no_shows.train_and_test(
            modified_bookings, TEST_START_DATE, str(tmp_path / "again")
        ),
        "booking_id",
        "probability",
    )
    assert rerun_probabilities == {
        row["booking_id"]: row["probability"] for row in scored
    }

    new_bookings = make_df(
        spark,
        "bookings",
        [scored[0], {"booking_id": -1, "site_id": -1, "booking_source": "Pigeon"}],
    )
    probabilities = collect_by_key(
        no_shows.NoShowModel.load(spark, str(tmp_path)).score(new_bookings),
        "booking_id",
        "probability",
    )
    assert probabilities[scored[0]["booking_id"]] == scored[0]["probability"]
    assert 0 < probabilities[-1] < 1


@pytest.mark.parametrize("earlier", [[], ["Arrived"], ["Cancelled"] * 3])
def test_no_show_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, earlier
):
    training_rows = [
        {"booking_datetime": datetime(2024, 1, 1), "status": status}
        for status in earlier
    ]
    bookings = make_df(
        spark, "bookings", [*training_rows, {"booking_datetime": datetime(2024, 10, 1)}]
    )
    (scored,) = collect_rows(
        no_shows.train_and_test(bookings, TEST_START_DATE, str(tmp_path))
    )
    assert 0 <= scored["probability"] <= 1


def test_no_show_model_learns_rare_channel_effect_at_high_cardinality(
    cluster, tmp_path
):
    # Forty channels have 100 bookings each, the next has 30 that are all no-shows, and 5,000 more have one each.
    channel_expr = "CASE WHEN id < 4000 THEN id % 40 WHEN id < 4030 THEN 40 ELSE id END"
    train_df = cluster.range(9030).selectExpr(
        "id AS booking_id",
        "id % 3 AS site_id",
        "TIMESTAMP_NTZ '2024-05-01 19:00' AS booking_datetime",
        "2 + id % 7 AS covers",
        f"concat('channel ', {channel_expr}) AS booking_source",
        "IF(id DIV 40 % 10 = 3 OR booking_source = 'channel 40', 'No-show', 'Arrived') AS status",
    )
    test_df = train_df.withColumn(
        "booking_datetime", F.expr("TIMESTAMP_NTZ '2024-10-02 19:00'")
    )
    probabilities = collect_by_key(
        no_shows.train_and_test(
            train_df.union(test_df), TEST_START_DATE, str(tmp_path)
        ),
        "booking_id",
        "probability",
    )
    assert len(probabilities) == 9030 and all(
        0 < probability < 1 for probability in probabilities.values()
    )
    assert probabilities[4010] > 0.6 and probabilities[0] == pytest.approx(
        0.1, abs=0.03
    )


def test_label_model(spark, large, tmp_path):
    labels = large.tables["item_labels"]
    scored = collect_rows(
        item_labels.train_and_test(
            large.performance, build_label_flags(labels), str(tmp_path)
        )
    )
    assert len(scored) == len(LABELS) * large.performance.count()
    reported_auc = {
        row["label"]: row["roc_area"]
        for row in read_json_output(latest_run_dir(spark, tmp_path) / "quality")
    }
    for label, rows in group_rows(
        [row for row in scored if row["held_out"]], "label"
    ).items():
        assert roc_area(rows, "reviewed") >= (
            0.65 if label in ("high_waste", "risk") else 0.75
        )
        assert reported_auc[label] == pytest.approx(
            roc_area(rows, "reviewed"), abs=1e-12
        )

    def index_probabilities(rows):
        return {
            (row["site_id"], row["item_name"], row["label"]): row["probability"]
            for row in rows
        }

    training_labels = build_label_flags(labels.filter("site_id % 5 <> 0"))
    rerun_df = item_labels.train_and_test(
        large.performance.repartition(3), training_labels, str(tmp_path / "again")
    )
    assert index_probabilities(collect_rows(rerun_df)) == index_probabilities(scored)
    loaded_model = item_labels.LabelModel.load(spark, str(tmp_path))
    assert index_probabilities(
        collect_rows(
            loaded_model.score(item_labels.build_dish_features(large.performance))
        )
    ) == index_probabilities(scored)


@pytest.mark.parametrize("query", [estate.no_show_model, estate.item_label_model])
def test_edge_case_rows_get_valid_probabilities(spark, tricky_folder, query):
    rows = collect_rows(query(spark, tricky_folder))
    assert rows and all(0 <= row["probability"] <= 1 for row in rows)


def test_holdout_days_do_not_leak_into_forecast(large):
    def run_backtest(daily_sales):
        return {
            (row["site_id"], row["sale_date"]): row["forecast_units"]
            for row in collect_rows(demand.backtest(daily_sales))
        }

    is_holdout = (
        "row_number() OVER (PARTITION BY site_id ORDER BY sale_date DESC) <= 14"
    )
    modified_sales = (
        large.tally("day")
        .withColumn("units_sold", F.expr(f"IF({is_holdout}, 7777, units_sold)"))
        .repartition(5)
    )
    assert run_backtest(modified_sales) == run_backtest(large.tally("day"))


def test_forecast_follows_weekly_seasonality_and_ignores_outlier_dates(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(140)]
    units_by_weekday = [0, 10, 10, 10, 10, 40, 10]
    lines = [
        sale_row(
            "Pie", units_by_weekday[day.weekday()], day.isoformat(), site_id=site_id
        )
        for day in days
        for site_id in (1, 2)
    ]
    lines += [
        sale_row("Pie", 900, day, site_id=2)
        for day in ("1970-01-01", "2042-03-03", "2042-03-04", "2042-03-09")
    ]
    forecasts_by_site = group_rows(
        collect_rows(
            demand.forecast_ahead(make_analysis(spark, order_lines=lines).tally("day"))
        ),
        "site_id",
    )
    forecast_dates = [days[-1] + timedelta(days=n) for n in range(1, 15)]
    for site_id in (1, 2):
        forecasts = {
            row["sale_date"]: row["forecast_units"]
            for row in forecasts_by_site[site_id]
        }
        assert forecasts == {
            day: pytest.approx(units_by_weekday[day.weekday()])
            for day in forecast_dates
        }


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def validate_archetypes(assignments_df):
    rows = sorted(collect_rows(assignments_df), key=lambda row: row["site_id"])
    points = np.array(
        [[row[name] for name in archetypes.SHARE_COLUMNS] for row in rows]
    )
    labels = np.array([row["archetype"] for row in rows])
    assert points.sum(axis=1) == pytest.approx(1)
    assert list(dict.fromkeys(labels)) == list(range(1, labels.max() + 1))
    for point, row in zip(points, rows):
        assert row["distance"] == pytest.approx(
            math.dist(point, points[labels == row["archetype"]].mean(axis=0)), abs=1e-12
        )
    return points, labels


def test_archetype_clustering_is_near_optimal(spark, tricky_folder):
    shares = archetypes.compute_course_shares(
        Analysis.of_folder(spark, tricky_folder).performance.filter("site_id < 10")
    )
    points, labels = validate_archetypes(archetypes.assign_archetypes(shares))
    optimal_wcss = min(
        within_cluster_sum_of_squares(points, np.array((0, *other_labels)))
        for other_labels in itertools.product(range(4), repeat=len(points) - 1)
    )
    assert labels.max() == 4
    assert within_cluster_sum_of_squares(points, labels) <= 1.25 * optimal_wcss


def test_archetype_clustering_at_scale_matches_ground_truth_wcss_and_is_deterministic(
    spark,
):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(range(4), [2400, 500, 90, 10])
    sales_mixes = np.array(
        [rng.dirichlet(5 + 150 * np.eye(6)[label]) for label in true_labels]
    )
    shares = spark.createDataFrame(
        pa.table(
            {
                "site_id": range(len(true_labels)),
                **dict(zip(archetypes.SHARE_COLUMNS, sales_mixes.T)),
            }
        )
    )
    points, labels = validate_archetypes(archetypes.assign_archetypes(shares))
    _, repartitioned_labels = validate_archetypes(
        archetypes.assign_archetypes(shares.repartition(7))
    )
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= 1.01 * within_cluster_sum_of_squares(points, true_labels)
    assert (labels == repartitioned_labels).all()


def test_archetype_count_does_not_exceed_distinct_sales_mixes(spark):
    sales_df = spark.createDataFrame(
        [(1, "Mains", 3), (2, "Pies", 1), (3, "Mains", 9)],
        "site_id long, category string, units_sold long",
    )
    _, labels = validate_archetypes(
        archetypes.assign_archetypes(archetypes.compute_course_shares(sales_df))
    )
    assert list(labels) == [1, 2, 1]
