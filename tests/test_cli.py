"""The command-line runner runs a job in its own process and writes the result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_writes_job_result():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(work, "orders")
    env = dict(os.environ, PYTHONPATH=ROOT)
    subprocess.run([sys.executable, "-m", "crumbline", "plans.insights:normalized_payment_usage",
                    data_dir("sf0.001"), "--master", "local[2]", "--out", out],
                   cwd=work, env=env, check=True, capture_output=True, timeout=600)
    table = pq.read_table(out)
    assert table.num_rows > 0
    assert table.column_names == ["method_key", "orders", "revenue"]
