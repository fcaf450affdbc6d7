"""Stored tables in a session of its own, without a shared folder set."""

import subprocess
import sys
from pathlib import Path

STORE_TWICE = """
from pyspark.sql import SparkSession
from ledgerspark.tables import materialize, shared_dir, write_table
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate())
first = shared_dir(spark)
assert materialize(spark.range(3)).count() == 3 == write_table(spark.range(3), "three").count()
assert shared_dir(spark.newSession()) == first
"""


def test_a_local_session_needs_no_setting():
    root = str(Path(__file__).resolve().parents[1])
    subprocess.run([sys.executable, "-c", STORE_TWICE], cwd=root, check=True, timeout=300)
