"""Jobs survive failed tasks: a task that fails on its first attempt is retried
and the result is unchanged. Runs in its own process, since task retries in
local mode need a ``local[N,F]`` master."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import json, os, sys, tempfile
    MARKER = os.path.join(os.getcwd(), "failed-once")
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from linecut.operators.ordinal import with_row_index

    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "6")
             .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    @F.udf("string")
    def flaky(v):
        ctx = TaskContext.get()
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            open(MARKER, "w").close()
            raise RuntimeError("injected failure")
        return v

    rows = [(f"f{i % 7}", i % 50, f"v{i % 13}") for i in range(5000)]
    df = spark.createDataFrame(rows, "f string, n int, v string").repartition(4)
    df = df.withColumn("v", flaky("v"))
    got = with_row_index(df, ["f", "n", "v"]).select("row_index", "f", "n", "v").collect()
    ordered = sorted(got, key=lambda r: r.row_index)
    print(json.dumps({
        "gap_free": [r.row_index for r in ordered] == list(range(len(rows))),
        "in_order": [(r.f, r.n, r.v) for r in ordered] == sorted(rows),
    }))
    """
)


def test_row_numbering_survives_a_failed_task(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT], cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-3000:]
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result == {"gap_free": True, "in_order": True}
    assert (tmp_path / "failed-once").exists()
