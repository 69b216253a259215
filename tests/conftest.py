import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

from instep.session import build_session
from tests import servers
from tests.awkward_tables import generate_edge_case_tables
from tests.support import Workspace

cloudpickle.register_pickle_by_value(servers)

# The test tables are tiny, so compilation time outweighs execution time.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "instep-tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            # The UTC+05:45 offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return a function mapping a scale factor such as ``sf0.01`` to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory):
    return Workspace(spark, tmp_path_factory.mktemp("awkward")).land(**awkward).data_dir


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path)
