"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from jazida.session import build_session
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.schemas import RAW_SCHEMAS
from jazida.sources.versions import Version, VersionLog
from tests.builders import write_table
from tests.conditions import distant_time_zone, lowered_size_limits
from tests.odd_tables import write_edge_case_tables

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Inputs are tiny, so start-up costs matter more than throughput.
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("jazida-tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, duplicates, boundary values and hot keys."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every raw table exists but is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in RAW_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def inbox(spark, tmp_path) -> str:
    """Return an empty landing directory for the test's input files."""
    data_dir = tmp_path / "inbox"
    data_dir.mkdir()
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large():
    with lowered_size_limits():
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def far_from_utc(spark):
    with distant_time_zone(spark):
        yield


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a function that injects a one-time crash between writing and publishing a version."""
    original_publish = VersionLog.publish

    def inject_crash(table_dir: str, version_number: int) -> None:
        def publish_or_crash(log: VersionLog, version: Version) -> None:
            if (
                version.number == version_number
                and str(log.folder) == f"{table_dir}/versions"
            ):
                monkeypatch.setattr(VersionLog, "publish", original_publish)
                raise OSError("simulated crash")
            original_publish(log, version)

        monkeypatch.setattr(VersionLog, "publish", publish_or_crash)

    return inject_crash
