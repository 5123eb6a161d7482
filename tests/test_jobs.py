"""The daily job, backfill restarts, rebuilds, publishing and the upsert."""

import os

import pytest
from pyspark.sql import functions as F
from roadlog.operators.state import current_state
from roadlog.plans import archive, daily
from roadlog.sources import feed as rawfeed
from tests.test_refine_quality import EDGE


def _feed(spark, days):
    """Built landed lines: ``days`` maps a run date to a list of bodies."""
    rows = []
    for d, bodies in days.items():
        for i, b in enumerate(bodies):
            rows.append((d, f"raw/{d.replace('-', '')}/incidents_000.json", i + 1, f"{d} 06:00:00", b))
    return spark.createDataFrame(rows, "run_date string, file_path string, line_no bigint, landed_at string, body string") \
        .select(F.col("run_date").cast("date"), "file_path", "line_no", F.col("landed_at").cast("timestamp"), "body")


GOOD = '{"traffic_report_id":"G%d","published_date":"2024-01-01T10:00:00Z","issue_reported":"CRASH","latitude":"30.5","longitude":"-97.5","address":"A ST","traffic_report_status":"ACTIVE","traffic_report_status_date_time":"2024-01-01T11:00:00Z"}'
NO_ADDRESS = '{"traffic_report_id":"N1","published_date":"2024-01-01T10:00:00Z","issue_reported":"CRASH","latitude":"30.5","longitude":"-97.5","traffic_report_status":"ACTIVE","traffic_report_status_date_time":"2024-01-01T11:00:00Z"}'
NO_TIME = '{"traffic_report_id":"T1","published_date":"N/A","issue_reported":"CRASH","latitude":"30.5","longitude":"-97.5","address":"B ST","traffic_report_status":"ACTIVE","traffic_report_status_date_time":"2024-01-01T11:00:00Z"}'


def _first_days(spark, small_dir, n):
    feed = rawfeed.read_feed(spark, os.path.join(small_dir, "feed_lines.parquet"))
    days = [r[0] for r in feed.select("run_date").distinct().orderBy("run_date").limit(n).collect()]
    return feed.where(F.col("run_date").isin(days))


def test_counts_keep_the_unnamed_issue(spark):
    from roadlog.operators.reports import daily_counts_rolling

    rows = [("2024-01-01", "Crash"), ("2024-01-03", None), ("2024-01-03", None), (None, None)]
    state = spark.createDataFrame(rows, "d string, issue_reported string").select(F.col("d").cast("timestamp").alias("published_date"), "issue_reported")
    got = {(str(r.day), r.issue): r.incident_count for r in daily_counts_rolling(state).collect()}
    assert got == {("2024-01-01", "CRASH"): 1, ("2024-01-02", "CRASH"): 0, ("2024-01-03", "CRASH"): 0,
                   ("2024-01-01", None): 0, ("2024-01-02", None): 0, ("2024-01-03", None): 2}


def _plans_seen(monkeypatch, module, name):
    """Plans of the rows that a function of ``module`` gets from now on."""
    seen, real = [], getattr(module, name)

    def watched(df, *args, **kwargs):
        seen.append(df._jdf.queryExecution().analyzed().toString())
        return real(df, *args, **kwargs)

    monkeypatch.setattr(module, name, watched)
    return seen


def test_archive_does_not_shuffle_lines_to_find_snapshots(spark, tmp_path, monkeypatch):
    seen = _plans_seen(monkeypatch, archive, "write_snapshot")
    archive.fold_in(spark, _feed(spark, {"2024-01-02": [GOOD % 1, GOOD % 1]}), str(tmp_path / "archive"))
    assert archive.contents(spark, str(tmp_path / "archive")).first().lines == 2
    assert "strategy=broadcast" in seen[0]
