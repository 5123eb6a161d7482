"""Revisions of monthly counts and repaired report times against plain Python."""

import json
from datetime import date, datetime, timezone

from roadlog.operators import report_times, reports
from roadlog.plans import queries as Q


def test_count_revisions_match_plain_python(spark, small_dir):
    first = {}
    rows = Q.state.refined_snapshot_rows(Q.feed_table(spark, small_dir)).select("traffic_report_id", "run_date", "published_date").collect()
    for r in rows:
        if r.traffic_report_id is not None:
            days, times = first.setdefault(r.traffic_report_id, (set(), set()))
            days.add(r.run_date)
            times.update({r.published_date} - {None})
    ids = [(min(times).strftime("%Y-%m"), min(days).strftime("%Y-%m")) for days, times in first.values() if times]
    last = max(r.run_date for r in Q.feed_table(spark, small_dir).select("run_date").distinct().collect()).strftime("%Y-%m")
    every = [f"{y}-{m:02}" for y in range(2022, 2026) for m in range(1, 13)]
    expected = {}
    for published in {p for p, _ in ids}:
        seen = [s for p, s in ids if p == published]
        for month in every:
            if published <= month <= last:
                n = sum(s <= month for s in seen)
                expected[published, month] = (n, n / len(seen))
    got = Q.monthly_count_revisions(spark, small_dir).collect()
    assert {(f"{r.published_month:%Y-%m}", f"{r.as_of_month:%Y-%m}"): (r.incidents, r.share) for r in got} == expected
    assert len(got) == len(expected)


def test_months_without_reports_are_filled(spark):
    rows = [("a", date(2024, 3, 2), datetime(2024, 1, 5)), ("b", date(2024, 1, 1), datetime(2024, 2, 9)), ("c", date(2024, 1, 1), datetime(2024, 9, 9)),
            ("d", date(2024, 3, 2), None), (None, date(2024, 3, 2), datetime(2024, 1, 5))]
    refined = spark.createDataFrame(rows, "traffic_report_id string, run_date date, published_date timestamp")
    got = sorted((r.published_month.month, r.as_of_month.month, r.incidents, r.share) for r in reports.monthly_count_revisions(refined, date(2024, 4, 1)).collect())
    assert got == [(1, 1, 0, 0.0), (1, 2, 0, 0.0), (1, 3, 1, 1.0), (1, 4, 1, 1.0), (2, 2, 1, 1.0), (2, 3, 1, 1.0), (2, 4, 1, 1.0)]


def test_times_come_from_the_best_source(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=timezone.utc).timestamp()

    # Made-up reports: id, published text, status text, and the times and sources they give.
    cases = [
        ("A_1704067200", "2024-01-02T03:04:05Z", " 12/31/2023 12:05:00 am\t", utc(2024, 1, 2, 3, 4, 5), "reported", utc(2023, 12, 31, 0, 5), "us_form"),
        ("B_1704067200", "02/29/2024 12:00:01 PM", "N/A", utc(2024, 2, 29, 12, 0, 1), "us_form", None, "none"),
        ("C_1704067200", "02/30/2024 01:00:00 PM", "1/02/2024 01:00:00 PM", utc(2024, 1, 1), "id", None, "none"),
        ("D_17040672001", "13:00", "01/02/2024 13:00:00 PM", None, "none", None, "none"),
        ("E1704067200", "01/02/2024 01:60:00 PM", None, None, "none", None, "none"),
        ("F_1704067200\n", None, "01/02/2024 11:59:59 pm", None, "none", utc(2024, 1, 2, 23, 59, 59), "us_form"),
    ]
    lines = [(date(2024, 1, 2), "f", i, datetime(2024, 1, 2), json.dumps(
        {"traffic_report_id": c[0], "published_date": c[1], "traffic_report_status_date_time": c[2]})) for i, c in enumerate(cases)]
    feed = spark.createDataFrame(lines, "run_date date, file_path string, line_no bigint, landed_at timestamp, body string")
    rows = report_times.repaired_times(feed).selectExpr(
        "traffic_report_id", "cast(published_date as double)", "published_source", "cast(traffic_report_status_date_time as double)", "status_source")
    assert sorted(map(tuple, rows.collect())) == sorted((c[0], *c[3:]) for c in cases)
