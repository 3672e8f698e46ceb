"""The shared folder: jobs find it from the session and never invent one on a
cluster."""

from __future__ import annotations

import os

from possum.session import CHECKPOINT_DIR_KEY, run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert shared_dir(spark) == configured.rstrip("/")


def test_run_dirs_are_new_folders_under_the_shared_dir(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert os.path.dirname(first) == os.path.join(shared_dir(spark), "job")


def test_checkpoint_writes_to_the_shared_dir(spark):
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10
    folder = spark.sparkContext.getCheckpointDir()
    assert folder.replace("file:", "").startswith(shared_dir(spark))
