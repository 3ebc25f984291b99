import os
from pathlib import Path

import pytest

from starkeep.session import build_session
from starkeep.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.shop import FakeShopDatabase, create_seeded_shop


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_folder() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Run each query test against both the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shop(spark) -> FakeShopDatabase:
    return create_seeded_shop(spark)
