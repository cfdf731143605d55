"""Shared Spark session and test data fixtures."""

import os

import pytest

from millrace.session import build_session
from millrace.streaming.runner import StreamSettings

pytest.register_assert_rewrite("tests.compare")

# Tests run many short jobs, for which the optimizing JIT compiler costs more than it saves.
JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with a DST transition in March exposes code that depends on the session time zone.
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), parallelism=2)
