"""Tests for materializing intermediate results to storage shared by all executors."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cupel.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    Workspace,
    materialize,
    new_scratch_path,
)
from tests.support.rows import bag


def mock_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_scratch_path(spark, "edges").startswith("hdfs:///shared/cupel-edges-")
    assert new_scratch_path(spark, "edges") != new_scratch_path(spark, "edges")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(mock_cluster_session({}), "edges")


def test_materialized_df_is_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(3).selectExpr("current_timestamp() AS now"), "test"
    )
    assert bag(materialized_df.select("now")) == bag(materialized_df.select("*"))


def test_workspace_deletes_only_its_own_tables(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with Workspace(spark, "test") as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.store(spark.range(3))
        result_df = materialize(second_df, "result")
        workspace.release(first_df, result_df)
        assert list(map(exists, (first_df, second_df, result_df))) == [
            False,
            True,
            True,
        ]
    assert list(map(exists, (second_df, result_df))) == [False, True]
