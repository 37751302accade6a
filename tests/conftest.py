import os
from pathlib import Path

import pytest

from policymill.operators.identities import IdentityGenerator
from policymill.session import build_session
from policymill.sources.scratch import Workspace
from tests.odd_rows import write_dataset_with_edge_cases


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        help="run the queries on this folder below TEST_DATA_DIR, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Jobs on tiny tables finish before the optimizing JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return the dataset path for end-to-end query tests. Defaults to the smallest dataset plus edge-case rows."""
    if dataset_name := request.config.getoption("--dataset", None):
        return str(data_root / dataset_name)
    dataset_dir = tmp_path_factory.mktemp("dataset")
    write_dataset_with_edge_cases(data_root / "sf0.001", dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def name_pool(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001" / "name_pool.parquet"))


@pytest.fixture(scope="session")
def identities(name_pool):
    return IdentityGenerator(name_pool)


@pytest.fixture
def workspace(spark):
    return Workspace(spark)
