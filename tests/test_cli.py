"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.mark.parametrize("name", ["sweets_by_weekday", "top_items_by_location"])
def test_query_command_writes_the_job_result(name):
    out = os.path.join(tempfile.mkdtemp(prefix="possum-cli-"), name)
    tables = os.path.join(data_root(), "sf0.001")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "possum", "query", name, tables, out],
        cwd=REPO, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert pq.read_table(out).num_rows > 0


def test_unknown_job_is_refused():
    tables = os.path.join(data_root(), "sf0.001")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "possum", "query", "no_such_job", tables, tempfile.mkdtemp()],
        cwd=REPO, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode != 0 and "unknown job" in done.stderr
