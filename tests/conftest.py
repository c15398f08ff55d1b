"""Shared fixtures: a local Spark session, the sample tables and a small set of deliberately messy tables."""

import os

import pytest

from tests.support.messy import generate_messy_rows
from tests.support.tables import write_tables
from tillproof.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        "tillproof tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{jit_options} -Dderby.stream.error.file={scratch_dir}/derby.log",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy():
    return generate_messy_rows(seed=7)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)
