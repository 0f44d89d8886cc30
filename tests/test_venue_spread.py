"""Test that venue partitioning scales the task count with the number of order lines without changing aggregates."""

import pytest

from menuledger.operators.tallies import VenuePartitioning, tally, aggregate_by_grains
from menuledger.plans.analysis import REPORT_GRAINS, Analysis
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("lines_per_task", [100, 1_000_000])
def test_fine_grained_aggregates_are_independent_of_partitioning(
    spark, tricky_folder, lines_per_task
):
    analysis = Analysis.of_folder(spark, tricky_folder)
    partitioning = VenuePartitioning.of(analysis.tables["order_lines"], lines_per_task)
    assert partitioning.tasks * lines_per_task >= analysis.tables["order_lines"].count()
    assert bool(partitioning.large) == (lines_per_task == 100)
    for grain, agg_df in aggregate_by_grains(
        analysis.lines, REPORT_GRAINS, stored=True, spread=partitioning
    ).items():
        assert_same_rows(
            collect_rows(agg_df), collect_rows(tally(analysis.lines, grain))
        )


def test_fine_grained_aggregates_share_one_shuffle(spark, tricky_folder):
    lines_df = Analysis.of_folder(spark, tricky_folder).lines
    monthly_df = aggregate_by_grains(
        lines_df, REPORT_GRAINS, spread=VenuePartitioning(5, [])
    )["month"]
    assert (
        monthly_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
