"""Fixtures that write the edge-case and empty datasets used by the query tests."""

import pytest

from tests.support.odd_shop import write_test_dataset


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory):
    return write_test_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_test_dataset(tmp_path_factory.mktemp("empty"), is_empty=True)
