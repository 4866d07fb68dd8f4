"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

import warmjoin
from tests.awkward_tables import generate_edge_case_rows
from tests.support import LARGE_INPUT_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo_root = str(Path(warmjoin.__file__).parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = warmjoin.build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_input_plans(spark):
    """Force small inputs to use the salted and range-based plans normally used for large inputs."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small_input_plans", "large_input_plans"])
def both_plans(request, spark):
    with settings(
        spark, LARGE_INPUT_CONF if request.param == "large_input_plans" else {}
    ):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, spark) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, spark) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
