"""The command-line runner."""

from __future__ import annotations

import os

from weblens.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "access_report " in listed and "daily_traffic " in listed
    assert set(jobs()) >= {"access_report", "group_top3_salted", "word_counts_to_cells", "salary_sql_report"}
    assert "track_log" not in jobs()


def test_run_writes_the_result(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    assert main(["run", "top_endpoints", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
