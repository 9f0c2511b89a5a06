"""Shared fixtures. Sample tables are read from the directory set in the TEST_DATA_DIR environment variable."""

import os

import pytest

from macropanel.operators.ordered import MAX_GROUP_ROWS_SETTING
from macropanel.session import build_session
from tests.hostile_tables import generate_adversarial_tables
from tests.support import write_tables


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # A large UTC offset and daylight saving time expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_groups(spark):
    """Lower the per-task group size limit so that small tables exercise the skew-handling code paths."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "40")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
