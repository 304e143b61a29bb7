"""The command line lists the runnable reports and jobs and runs one."""

from __future__ import annotations

import os

from ledgerline.__main__ import main


def test_runs_a_report_to_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "monthly")
    main(["monthly_trend", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and written.columns[0] == "year_month"
