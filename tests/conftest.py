"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from cupel import Lake, RunClock
from cupel.settings import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY
from tests.support.rows import TODAY
from tests.support.session import create_local_session

pytest.register_assert_rewrite("tests.support.sql")

# Every example runs Spark jobs, so property tests use a few large examples and no shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root():
    """Return the directory that contains the e-commerce test tables at several scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def clock(spark):
    return RunClock.now(spark, TODAY)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force large-table code paths on small data: no broadcast joins and aggressive salting."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            MAX_BROADCAST_BYTES.key: -1,
            MAX_ROWS_PER_KEY.key: 5,
        }
    )
