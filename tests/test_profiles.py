"""Raw-layer profiles against plain-Python versions on the odd table."""

import json
import os
from collections import Counter

import pytest

from roadlog.plans import queries as Q
from tests import plain as ref


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return [r.asDict() for r in spark.read.parquet(os.path.join(odd_dir, "feed_lines.parquet")).collect()]


def test_roads_add_up_over_crossings(spark):
    from roadlog.operators.reports import incidents_by_road

    rows = ["5th st / Main St", "MAIN ST / 5TH  ST", "12 main st", "Main St / main st", " / ", None, "A / 7 Main St / B"]
    df = spark.createDataFrame([(a,) for a in rows], "address string")
    got = {r.road: tuple(r)[1:] for r in incidents_by_road(df).collect()}
    assert got == {"5TH ST": (2, 2, 1), "MAIN ST": (5, 3, 3), "A": (1, 1, 2), "B": (1, 1, 2), "/": (1, 0, 0)}


def test_capped_pull(spark, odd_dir, odd_lines):
    recs = ref.records(ref.snapshot(odd_lines))
    day, n = Counter(r["run_date"] for r in recs).most_common(1)[0]
    ids = [(r["file_path"], r["line_no"], r["element_no"], ref.text(r["rec"].get("traffic_report_id"))) for r in recs if r["run_date"] == day]
    ids.sort(key=lambda r: (r[3] is None, (r[3] or "").encode(), *r[:3]))
    for cap in (n - 1, n):
        got = [tuple(r) for r in Q.capped_pull(spark, odd_dir, day, cap).collect()]
        assert sorted(got, key=str) == sorted(((*r, cap < n) for r in ids[:cap]), key=str)
