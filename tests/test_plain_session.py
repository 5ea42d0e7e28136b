"""Stream jobs run in a session and a folder that know nothing of this package."""

import os
import subprocess
import sys

import pytest

import streamkeel
from tests.conftest import folder

JOBS = ["resumable_sensor_stats", "streaming_dedup", "streaming_pv_uv", "streaming_inactivity_alerts",
        "streaming_spike_alerts", "streaming_order_timeouts", "streaming_login_alerts", "time_context_annotation"]

CODE = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from streamkeel.streaming import jobs
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
for name in sys.argv[4:]:
    print("rows", name, getattr(jobs, name)(spark, sys.argv[3]).count())
"""


@pytest.mark.parametrize("names", [JOBS[:4], JOBS[4:]])
def test_stateful_jobs_run_in_a_plain_session(tmp_path, names):
    package = os.path.dirname(os.path.dirname(os.path.abspath(streamkeel.__file__)))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run(
        [sys.executable, "-c", CODE, package, str(tmp_path / "shared"), folder("sf0.001"), *names],
        cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=600)
    rows = dict(line.split()[1:] for line in run.stdout.splitlines() if line.startswith("rows "))
    assert list(rows) == names, run.stderr[-2000:]
    assert all(int(count) > 0 for count in rows.values())
