from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from menuledger.llm import shards
from menuledger.workspace import session_settings
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return the edge-case rows as a Parquet table, with extra columns whose names collide with the operators' own."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def small_bundles(cluster, monkeypatch):
    """Yield a session that splits even small shards into many bundles, simulating a hot key in a large corpus."""
    monkeypatch.setattr(shards, "BUNDLE_BYTES", 300)
    with session_settings(
        cluster, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        yield cluster
