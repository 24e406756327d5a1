"""Test that intermediate results use the shared checkpoint directory, and never a local one on a cluster."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from airshed.plans.actions import run_concurrently
from airshed.plans.checkpoints import (
    CHECKPOINT_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    new_scratch_path,
    scratch_scope,
    working_tables,
    written,
)


def test_scratch_tables_are_written_to_checkpoint_directory(spark):
    files = written(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_only_scoped_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialise:
        working_df = materialise(spark.range(3))
        retained_df = written(working_df)
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: written(spark.range(3)))
    files = [
        df.inputFiles()[0]
        for df in (working_df, retained_df, scoped_df, written(retained_df))
    ]
    assert [Path(urlparse(file).path).exists() for file in files] == [
        False,
        True,
        False,
        True,
    ]


def test_overlapping_contexts_restore_session_config(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(working_tables(spark))
        second.enter_context(working_tables(spark))
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_cluster_without_checkpoint_directory_raises():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(session, "step")
