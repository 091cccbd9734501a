"""The command line runs a job over a landing folder."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_job_command_prints_rows():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = subprocess.run([sys.executable, "-m", "stockyard", "--master", "local[2]", "job",
                             "drop_unpriced", data_dir("sf0.001")],
                            cwd=scratch, env={**os.environ, "PYTHONPATH": ROOT},
                            capture_output=True, text=True, timeout=600)
    assert result.returncode == 0, result.stderr[-2000:]
    assert "|symbol|price|" in result.stdout


def test_unknown_job_is_refused():
    from stockyard.__main__ import find_job
    import pytest
    with pytest.raises(SystemExit):
        find_job("no_such_job")
