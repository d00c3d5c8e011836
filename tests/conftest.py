"""Shared fixtures for the Spark session and sample data folders."""

import multiprocessing
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldsmith.session import session_settings
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import LARGE_DATA_SETTINGS, get_test_session, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_test_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def unlabelled_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """A data folder with only unlabelled reports and users, and no tag log, uploads, lexicon, keywords or vectors."""
    return write_tables(
        tmp_path_factory.mktemp("unlabelled"),
        hazard_reports=[
            row for row in EDGE_CASE_TABLES["hazard_reports"] if row[-1] is None
        ],
        user_profiles=[
            row for row in EDGE_CASE_TABLES["user_profiles"] if row[1] is None
        ],
        **{
            name: EDGE_CASE_TABLES[name]
            for name in ("report_scores", "user_scores", "saved_trees")
        },
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "as_if_large" else {}
    ):
        yield
