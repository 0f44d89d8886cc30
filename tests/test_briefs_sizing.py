"""Test that the briefs export scales its shuffle partitions so data per task stays bounded as venues are added."""

import pytest

from menuledger.operators.tallies import VenuePartitioning
from menuledger.plans.analysis import Analysis
from menuledger.plans.briefs import export_briefs
from tests.support import SimulatedCrash


def test_shuffle_partitions_are_sized_for_order_line_volume(
    spark, tricky_folder, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    observed_values = []

    def record_conf_and_crash(*_, **__):
        observed_values.append(spark.conf.get(conf_key))
        raise SimulatedCrash

    original_value = spark.conf.get(conf_key)
    monkeypatch.setattr(Analysis, "spread", VenuePartitioning(900, []))
    monkeypatch.setattr(Analysis, "keep", record_conf_and_crash)
    with pytest.raises(SimulatedCrash):
        export_briefs(Analysis.of_folder(spark, tricky_folder), str(tmp_path))
    assert observed_values == ["900"]
    assert spark.conf.get(conf_key) == original_value
