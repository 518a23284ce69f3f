"""The command-line launcher."""

from __future__ import annotations

import os
import tempfile

from ridgeline.__main__ import available_jobs, main


def test_lists_every_batch_job():
    jobs = available_jobs()
    assert "trip_duration_report" in jobs and "evaluate_item_cosine" in jobs
    assert "solar_windows" not in jobs  # needs a landing folder, not a tables folder


def test_runs_a_job_and_writes_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["births_total", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
