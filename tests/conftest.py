from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_dataset
from tests.odd_rows import write_edge_case_dataset
from triplake.lake import Lake
from triplake.scratch import CHECKPOINT_SETTING
from triplake.session import local_session
from triplake.sources.raw import RawFolder
from triplake.streaming.runner import StreamOptions

# Test jobs are so short that compilation and building plan descriptions would take up much of their runtime.
TEST_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A SparkSession in a non-UTC time zone with daylight saving, to catch results that depend on the time zone."""
    conf = {
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    with local_session("triplake tests", settings=TEST_SPARK_CONF | conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "odd_data"])
def data(request: pytest.FixtureRequest) -> str:
    """A dataset path, parametrised over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def raw(spark: SparkSession, lake: Lake) -> RawFolder:
    return RawFolder(spark, lake.raw)


@pytest.fixture
def database() -> str:
    """A unique name for a database that doesn't exist yet."""
    return f"test_{uuid.uuid4().hex[:12]}"


@pytest.fixture
def options(tmp_path: Path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoint"))
