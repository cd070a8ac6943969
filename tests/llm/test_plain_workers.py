"""Text queries on workers that can't import this package."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # for this process only
from linecut.llm import queries
from linecut.session import build_session

spark = build_session("local[4]", shuffle_partitions=4)
missing = spark.sparkContext.parallelize([0], 1).map(lambda _: __import__("importlib").util.find_spec("linecut") is None).first()
assert missing, "workers can import the package"
jobs = [f for f in vars(queries).values() if getattr(f, "__module__", "") == queries.__name__]
for job in jobs:
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
print(len(jobs), "jobs ran")
"""


def test_text_queries_run_where_workers_lack_the_package(sf_small, tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, sf_small], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900)
    assert done.returncode == 0, done.stderr[-3000:]
    assert "12 jobs ran" in done.stdout
