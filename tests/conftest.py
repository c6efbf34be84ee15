from __future__ import annotations

import os

import pytest

from tests.made_up import generate_edge_case_feeds, write_feeds
from tests.parallel import run_in_processes
from wattshed.session import build_session

# The tests run thousands of tiny queries, so the optimizing JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


def pytest_runtestloop(session):
    return run_in_processes(session)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={scratch_dir / 'derby.log'}",
    }
    # Allow failed tasks to be retried, as on a cluster.
    session = build_session("wattshed-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))
