"""From fetched pages to the warehouse. All page responses are made up."""

import datetime as dt
import glob
import json
import os

import pytest

from roadlog.__main__ import main
from roadlog.plans import queries
from tests import plain as ref

GOOD = '{"traffic_report_id":"G%s", "published_date":"2024-01-01T10:00:00Z","issue_reported":"CRASH","latitude":30.50,"longitude":"-97.5","address":"A \\"B\\" ST","traffic_report_status":"ACTIVE","traffic_report_status_date_time":"2024-01-01T11:00:00Z","location":{"coordinates":[-97.50, 30.50]}}'
NO_ADDRESS = GOOD.replace('"address":"A \\"B\\" ST",', "")


def response(day, segment, page, body, status=200, attempt=0):
    url = f"https://feed.example.invalid/incidents.json?segment={segment}&$offset={1000 * page}"
    return dt.date(2024, 1, day), url, page, dt.datetime(2024, 1, day, 6, attempt, page, tzinfo=dt.timezone.utc), status, body


def array(*records):
    return "[" + ",\n ".join(records) + "]"


RESPONSES = [
    # Two whole pulls, one of them after a retry, over several pages.
    response(2, 0, 0, array(GOOD % 1, GOOD % 2)), response(2, 0, 1, array(GOOD % 3)), response(2, 0, 2, "[]"),
    response(2, 1, 0, "<html>503</html>", 503), response(2, 1, 0, array(GOOD % 1), attempt=1), response(2, 1, 1, " [ ] "),
    # One whole pull beside one whose last attempt is cut off.
    response(3, 0, 0, array(GOOD % 4)), response(3, 0, 1, "[]"),
    response(3, 1, 0, array(GOOD % 5)), response(3, 1, 0, array(GOOD % 5)[:-9], attempt=1), response(3, 1, 1, "[]"),
    # No closing empty page; no record at all; a failing rule; then a good day.
    response(4, 0, 0, array(GOOD % 6)),
    response(5, 0, 0, "[]"),
    response(6, 0, 0, array(GOOD % 7, NO_ADDRESS % 8)), response(6, 0, 1, "[]"),
    response(7, 0, 0, array(GOOD % 9)), response(7, 0, 1, "[]"),
]
EXPECTED = [
    (2, 2, 4, 0, "published", 4), (3, 2, 1, None, "fetch_failed", 0), (4, 1, 0, None, "fetch_failed", 0),
    (5, 1, 0, None, "empty_input", 0), (6, 1, 2, 1, "gate_failed", 0), (7, 1, 1, 0, "published", 1),
]
PAGES = "run_date date, url string, page_no int, requested_at timestamp, status_code int, body string"


def rows(reports):
    return [(r["run_date"].day, r["pulls"], r["records"], r["rules_failed"], r["outcome"], r["published_rows"]) for r in reports]


def landed(root):
    """The lines of every landed file, by day and segment."""
    found = {}
    for path in sorted(glob.glob(f"{root}/raw/*/*/*.txt")):
        with open(path, encoding="utf-8") as f:
            found.setdefault(tuple(path.split("/")[-3:-1]), []).extend(f.read().splitlines())
    return found


def test_command_line_tells_failure(spark, small_dir, tmp_path, capsys):
    spark.createDataFrame(RESPONSES, PAGES).write.parquet(f"{tmp_path}/pages")
    command = [f"{tmp_path}/pages", os.path.join(small_dir, "quality_rules.parquet"), f"{tmp_path}/layers"]
    assert main([*command, "--first", "2024-01-07"]) == 0
    assert main([*command, "--first", "2024-01-06", "--last", "2024-01-07"]) == 1
    assert main([*command, "--first", "2025-01-01"]) == 1
    assert "2024-01-06 gate_failed 1 pulls, 2 records, 0 rows published" in capsys.readouterr().out


def plain_pulls(responses):
    """Records of each pull, or None for an incomplete one."""
    latest = {}
    for r in sorted(responses, key=lambda r: r["requested_at"]):
        segment = int(r["url"].split("segment=")[1].split("&")[0])
        latest.setdefault((r["run_date"], segment), {})[r["page_no"]] = r
    pulls = {}
    for key, counted in latest.items():
        found = [ref.parse_body(r["body"]) if r["status_code"] == 200 and r["body"].strip().startswith("[") else None for _, r in sorted(counted.items())]
        whole = all(isinstance(f, list) for f in found) and found[-1] == [] and sorted(counted) == list(range(len(counted)))
        pulls[key] = found if whole else None
    return pulls
