"""Line parsing and snapshots against a plain-Python reading of the lines."""

import json
import os

from pyspark.sql import functions as F

from roadlog.sources import feed as rawfeed
from tests import plain as ref


def _lines(spark, path):
    return [r.asDict() for r in spark.read.parquet(path).collect()]


def test_parse_lines_matches_python(spark, odd_dir):
    path = os.path.join(odd_dir, "feed_lines.parquet")
    got = rawfeed.parse_lines(rawfeed.read_feed(spark, path), keep=()).collect()
    by_key = {(r.file_path, r.landed_at, r.line_no, r.element_no): r for r in got}
    expected = {}
    for l in _lines(spark, path):
        p = ref.parse_body(l["body"])
        if p == "blank":
            continue
        if p == "malformed":
            expected[(l["file_path"], l["landed_at"], l["line_no"], 1)] = None
            continue
        for i, rec in enumerate(p, 1):
            expected[(l["file_path"], l["landed_at"], l["line_no"], i)] = rec
    assert set(by_key) == set(expected)
    for k, rec in expected.items():
        row = by_key[k]
        if rec is None:
            assert row.malformed and all(row[f] is None for f in ref.KNOWN)
            continue
        assert not row.malformed
        for f in ref.FIELDS:
            want = ref.text(rec.get(f))
            assert row[f] == want, (k, f, row[f], want)
        loc = rec.get("location")
        if loc is None:
            assert row.location is None
        elif isinstance(loc, dict):
            assert json.loads(row.location, parse_float=str, parse_int=str) == loc
        else:
            assert row.location == loc


def test_edge_bodies(spark):
    # Made-up bodies covering the line shapes the feed can deliver.
    bodies = ['{"traffic_report_id":"A","address":"x"}', '[{"traffic_report_id":"B"},{"traffic_report_id":"C"}]',
              "[]", "   ", "", '{"traffic_report_id":"D",', "<html><body>502</body></html>", "123",
              '[{"a":1}, 2]', '{"Traffic_Report_Id":"E","traffic_report_id":"F"}', '{"latitude":-97.25}']
    df = spark.createDataFrame([("f", 1, i, b) for i, b in enumerate(bodies)],
                               "file_path string, landed_at int, line_no bigint, body string")
    rows = rawfeed.parse_lines(df, keep=()).orderBy("line_no", "element_no").collect()
    got = [(r.line_no, r.element_no, r.traffic_report_id, r.malformed) for r in rows]
    assert got == [(0, 1, "A", False), (1, 1, "B", False), (1, 2, "C", False), (5, 1, None, True),
                   (6, 1, None, True), (7, 1, None, True), (8, 1, None, True), (9, 1, "F", False),
                   (10, 1, None, False)]
    assert rows[-1].latitude == "-97.25"


def test_snapshot_keeps_latest_landing(spark, odd_dir):
    path = os.path.join(odd_dir, "feed_lines.parquet")
    feed = rawfeed.read_feed(spark, path)
    got = {(r.file_path, r.line_no, r.landed_at) for r in rawfeed.snapshot_lines(feed).collect()}
    lines = _lines(spark, path)
    want = {(l["file_path"], l["line_no"], l["landed_at"]) for l in ref.snapshot(lines)}
    assert got == want
    assert len({(f, n) for f, n, _ in got}) == len(got)


def test_snapshot_for_one_date(spark, small_dir):
    feed = rawfeed.read_feed(spark, os.path.join(small_dir, "feed_lines.parquet"))
    d = feed.agg(F.max("run_date")).first()[0]
    rows = rawfeed.snapshot_lines(feed, d).collect()
    assert rows and all(r.run_date == d for r in rows)


def test_only_whole_json_lines_are_records(spark):
    """Lines made up for the test: each kind that must be refused, and numbers
    that must keep their digits."""
    good = ['{"latitude":31.007690}', '[{"latitude":31.007690},{"longitude":-97.10}]', ' {"latitude":"31.007690"} ']
    bad = ['{"latitude":"1"} x', '{"latitude":"1"}{"latitude":"2"}', "{'latitude':'1'}", '{"latitude":NaN}', '{"latitude":"1"', "<html>", "7"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "i int, body string")
    got = {r.i: r.recs for r in df.select("i", rawfeed.parse_line(df.body).alias("recs")).collect()}
    assert [[x.latitude or x.longitude for x in got[i]] for i in range(3)] == [["31.007690"], ["31.007690", "-97.10"], ["31.007690"]]
    assert [i for i in range(3, len(good + bad)) if got[i] is not None] == []
