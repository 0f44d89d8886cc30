from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import build_large_data_session, build_test_session, write_tables
from tests.tricky_estate import generate_edge_case_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--compare-on",
        action="append",
        default=[],
        metavar="DATA_SET",
        help="also compare every query with its SQL on this data set of TEST_DATA_DIR, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_test_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    return build_large_data_session(spark, partitions=3)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tricky_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tricky"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "tricky"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over a realistic dataset and a small one with many ties and invalid records."""
    return request.getfixturevalue(f"{request.param}_folder")
