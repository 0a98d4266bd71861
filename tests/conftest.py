import os

import pytest
from hypothesis import HealthCheck, settings

from memtide.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import write_dataset

# Each Hypothesis example runs a Spark job, so use few examples with many cases in each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Use a time zone far from UTC to expose any dependence on local time.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("memtide tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark, request):
    """Return a function that overrides a Spark config value until the end of the test."""

    def set_conf(key, value):
        previous = spark.conf.get(key, None)
        request.addfinalizer(
            lambda: (
                spark.conf.unset(key)
                if previous is None
                else spark.conf.set(key, previous)
            )
        )
        spark.conf.set(key, value)

    return set_conf


def recorded_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return recorded_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return recorded_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return recorded_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
