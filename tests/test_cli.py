"""The command-line runner lists the jobs and runs one to Parquet."""

import os

import pyarrow.parquet as pq
import pytest

from shoplens.__main__ import jobs, main
from shoplens.session import scratch_path


def test_runs_a_job_to_parquet(spark, tiny_dir):
    out = os.path.join(scratch_path(spark, "test-cli"), "hourly")
    assert main(["hourly_metrics", tiny_dir, out]) == 0
    expected = jobs()["hourly_metrics"](spark, tiny_dir).count()
    assert pq.read_table(out).num_rows == expected


def test_live_job_resumes_from_its_checkpoint(spark, tiny_dir, capfd):
    folder = scratch_path(spark, "test-cli")
    run = ["live_audiences", tiny_dir, f"{folder}/out", "--checkpoint", f"{folder}/checkpoint"]
    assert main(run) == 0
    first = spark.read.parquet(f"{folder}/out").count()
    assert first > 0 and main(run) == 0
    assert spark.read.parquet(f"{folder}/out").count() == first


def test_live_job_needs_a_checkpoint(capsys):
    with pytest.raises(SystemExit):
        main(["dashboard", "in", "out"])
    assert "--checkpoint" in capsys.readouterr().err
