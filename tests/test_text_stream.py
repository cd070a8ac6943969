"""Text files taken in as a stream: two outputs, one commit, restarts after a crash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linecut.functions.checks import misfit_reason
from linecut.functions.text import clean_line
from linecut.layout import STANDARD
from linecut.streaming import text


def test_every_line_lands_once_across_a_crash_and_a_restart(spark, sf_small, tmp_path, monkeypatch):
    feed = spark.read.parquet(f"{sf_small}/feed_lines.parquet").limit(1500)
    values = [r.value for r in feed.select("value").collect()]
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(name, rows):
        (landing / name).write_bytes("".join(v + "\n" for v in rows).encode())

    def run(**more):
        return text.stream_text_files(spark, str(landing), STANDARD, str(tmp_path / "out"), str(tmp_path / "progress"), **more)

    land("a.txt", values[:600])
    land("b.txt", values[600:900])
    whole = text.judged_lines

    def failing(lines, layout):
        # Fails on the second file, after the first one is committed.
        stop = F.when(F.col("file_name") == "b.txt", F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("reason"))
        return whole(lines, layout).withColumn("reason", stop)

    monkeypatch.setattr(text, "judged_lines", failing)
    with pytest.raises(Exception, match="stopped on purpose"):
        run(max_files_per_trigger=1)
    monkeypatch.undo()
    assert {r.file_name for r in text.fitting_lines(spark, str(tmp_path / "out"), STANDARD).select("file_name").distinct().collect()} <= {"a.txt"}
    land("c.txt", values[900:])
    good = run()
    assert run().count() == good.count()

    reason = misfit_reason(clean_line("value"), STANDARD)
    want = sorted((r.value, r.reason) for r in spark.createDataFrame([(v,) for v in values], "value string").select("value", reason.alias("reason")).where("reason IS NOT NULL").collect())
    bad = text.quarantined_lines(spark, str(tmp_path / "out"), STANDARD)
    assert sorted((r.value, r.reason) for r in bad.collect()) == want
    assert good.count() + len(want) == len(values)
