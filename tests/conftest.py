import os
from pathlib import Path

import pytest

from runlake.session import build_session
from runlake.storage.warehouse import Warehouse
from tests.support.awkward import write_edge_case_exports
from tests.support.build import LARGE_SCALE_CONF, settings, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_exports(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample exports, such as {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
