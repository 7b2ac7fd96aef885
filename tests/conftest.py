import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.tables import LARGE_DATA_SETTINGS
from wattloom.session import build_session, temporary_settings

# Tests run many short jobs, so the JVM's optimising JIT compiler is not worth its overhead.
JIT_COMPILER_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JIT_COMPILER_OPTIONS,
            # Use a time zone with DST to catch unintended shifts of wall-clock timestamps.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield
