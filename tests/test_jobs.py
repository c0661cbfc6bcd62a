"""The command-line entry runs a job and stores its rows."""

import os

from tessera.jobs import JOBS, main


def test_jobs_cli_writes_rows(spark, data_root, scratch):
    assert "answers_per_question" in JOBS
    main(["route_runs_by_value", os.path.join(data_root, "sf0.001"), "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["run_id", "pushed_value", "route"]
