"""The command line lists the jobs and writes a job's result."""

import os

from streamtally.__main__ import all_jobs, main


def test_cli_lists_and_runs_a_job(spark, sf0001, scratch, capsys):
    main(["jobs"])
    listed = capsys.readouterr().out
    assert "daily_course_clicks:" in listed and "click_stats_job:" in listed
    assert "run_click_stats" not in all_jobs()
    out = os.path.join(scratch, "daily")
    main(["run", "daily_course_clicks", sf0001, out])
    assert spark.read.parquet(out).count() == all_jobs()["daily_course_clicks"](spark, sf0001).count()
