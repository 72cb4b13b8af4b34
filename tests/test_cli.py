"""The command-line runner runs a job with parameters and writes its result."""

import os
import tempfile

from feedlens import cli
from tests.helpers import sf_dir


def test_cli_writes_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="feedlens-cli-"), "kpis")
    assert cli.main(["kpi_trend", "--data-dir", sf_dir("0.001"), "--param", "as_of=2024-03-28T12:00:00",
                     "--param", "days=3", "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and {r.day.isoformat() for r in rows} == {"2024-03-25", "2024-03-26", "2024-03-27"}


def test_cli_lists_every_job():
    assert {"daily_slice_etl", "alert_run", "stream_alerts", "week_over_week_csv"} <= set(cli.job_names())
