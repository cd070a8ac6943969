"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import uuid

from linecut.__main__ import main


def test_run_writes_the_result(spark, sf_small, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert main(["run", "state_counts", "--tables", sf_small, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["state", "lines", "customers"] and written.count() > 0
    assert main(["list"]) == 0
    assert "malformed_lines" in capsys.readouterr().out
