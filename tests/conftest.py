import os
from pathlib import Path

import pytest
from ludomine.runtime import build_local_session
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this data folder instead of the built and sample tables",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory, pytestconfig):
    """Small generated tables of edge cases; a third of the games are duplicates of a single game."""
    return Tables(
        spark,
        pytestconfig.getoption("tables")
        or write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
    )


@pytest.fixture(scope="session")
def sample(spark, pytestconfig):
    """A realistic catalogue of 2,500 games, large enough to evaluate model quality."""
    return Tables(
        spark,
        pytestconfig.getoption("tables")
        or Path(os.environ["TEST_DATA_DIR"]) / "sf0.01",
    )
