"""The command-line runner writes a job's result where asked."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_writes_job_output(sf0001, tmp_path):
    out = tmp_path / "national"
    env = dict(os.environ, PYTHONPATH=ROOT)
    run = subprocess.run(
        [sys.executable, "-m", "ratewatch", "national_control_chart", "--input", sf0001, "--output", str(out)],
        cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.column_names == ["period", "denominator", "numerator", "rate", "pbar_all", "ucl_all", "lcl_all"]
    assert table.num_rows > 0
