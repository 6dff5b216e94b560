"""Tests for the session's shared folder and parallel job execution."""

import time
from types import SimpleNamespace

import pytest

from aerostrata.session import run_in_parallel, get_shared_folder, new_work_folder


def test_work_folders_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_work_folder(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_waits_for_other_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2)))
    assert completed
