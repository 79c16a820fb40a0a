"""Jobs run in any session, also one that the package did not build."""

from __future__ import annotations

import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from rollcast.plans import cohorts
folder, scratch = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", scratch).config("spark.sql.warehouse.dir", scratch).getOrCreate())
assert cohorts.loan_day_base(spark, folder).count() > 0
"""


def test_a_session_built_elsewhere(small_dir, tmp_path):
    run = subprocess.run([sys.executable, "-c", JOB, small_dir, str(tmp_path)], capture_output=True, text=True)
    assert run.returncode == 0, run.stderr
