from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.skew import GROUP_ROWS_SETTING
from tallyhouse.session import local_session
from tests.awkward import build_edge_case_chain


def get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def hot_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tests exercise the skew handling used for large ledgers."""
    spark.conf.set(GROUP_ROWS_SETTING, "4")
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture(scope="session")
def small_ledger() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_ledger() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_ledger() -> str:
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_ledger(tmp_path_factory: pytest.TempPathFactory) -> str:
    return build_edge_case_chain().write(tmp_path_factory.mktemp("awkward"))
