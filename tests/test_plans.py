"""Test the physical plan properties that determine whether queries scale to large data."""

import contextlib
import io
import re
from unittest.mock import Mock

import pytest

from menuledger import Analysis, Tables, workspace
from menuledger.operators import spelling
from menuledger.queries import all_queries
from tests.support import explain_plan


def find_scan_nodes(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


def test_query_reads_only_required_tables_and_columns(cluster, sample_folder):
    plan = explain_plan(all_queries()["menu_engineering"](cluster, sample_folder))
    assert (
        "struct<site_id:bigint,order_datetime:string,item_name:string,qty:string>"
        in find_scan_nodes(plan, "order_lines")[0]
    )
    assert not find_scan_nodes(plan, "waste_log")
    assert "Python" not in plan
    # One shuffle each for the menu and the sales aggregate, and one shared by all window functions.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3


def find_shuffle_nodes(plan):
    return [
        node for node in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", node)
    ]


def test_fuzzy_match_shuffles_exclude_spelling_column(cluster):
    names = cluster.range(9).selectExpr(
        "id AS node", "concat('dish number ', id) AS spelling"
    )
    shuffle_nodes = find_shuffle_nodes(
        explain_plan(spelling._single_edit_edges(names, spelling.MIN_FUZZY_LENGTH))
    )
    assert shuffle_nodes and not any("spelling" in node for node in shuffle_nodes)


def test_site_filter_is_pushed_down_to_scan(cluster, sample_folder):
    plan = explain_plan(
        Analysis(Tables(cluster, sample_folder).of_sites([3, 4])).performance
    )
    assert "In(site_id, [3,4])" in find_scan_nodes(plan, "order_lines")[0]


def test_intermediate_tables_are_stored_in_shared_dir(spark):
    stored_df = workspace.store(spark.range(3), "numbers")
    assert all(
        workspace.get_shared_dir(spark).removeprefix("file:") in file
        for file in stored_df.inputFiles()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)
