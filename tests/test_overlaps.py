"""Following events, the line archive and rolling distinct counts against plain
Python."""

import math
import os
import random
from datetime import date, datetime, timedelta

import pytest

from roadlog.operators import following, sketches
from roadlog.plans import archive
from roadlog.plans import queries as Q
from roadlog.sources import feed as rawfeed


def _metres(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


def test_preceding_events_match_all_pairs(spark):
    rng = random.Random(5)
    start = datetime(2024, 3, 1, 22)
    events = []
    for i in range(500):
        # A crowded junction, a wide area, the date line and the pole.
        lat, lon = rng.choice([(30.25, -97.75), (30.25 + rng.random() / 20, -97.75 + rng.random() / 20), (10.0, rng.choice([179.999, -179.999])), (89.9999, rng.uniform(-180, 180))])
        events.append((f"C{i:03d}", start + timedelta(minutes=rng.choice([0, 20, 120, rng.uniform(0, 600)])), lat, lon))
    events += [(None, start, 30.25, -97.75), ("no time", None, 30.25, -97.75), ("no place", start, None, -97.75), ("far off", start, 999.0, float("nan"))]
    expected = {}
    whole = [e for e in events if None not in e and e[3] == e[3]]
    for e in whole:
        before = [(e[1] - p[1], p[0], _metres(p, e)) for p in whole if timedelta(minutes=20) < e[1] - p[1] <= timedelta(minutes=120) and _metres(p, e) <= 1000]
        if before:
            expected[e[0]] = min(before)
    rows = following.preceding_events(spark.createDataFrame(events, "id string, at timestamp, lat double, lon double")).collect()
    assert len(rows) == len(expected) > 200
    for r in rows:
        apart, primary, metres = expected[r.id]
        assert r.primary_id == primary
        assert r.minutes_after == pytest.approx(apart.total_seconds() / 60) and r.distance_m == pytest.approx(metres, abs=1e-3)


def test_archive_restores_every_snapshot(spark, tmp_path):
    def landing(day, hour, bodies):
        return [(date(2024, 1, day), f"raw/2024010{day}/incidents_001.json", i, datetime(2024, 1, day, hour), b) for i, b in enumerate(bodies, 1)]

    schema = "run_date date, file_path string, line_no bigint, landed_at timestamp, body string"
    rows = landing(1, 5, ["a", "b", "b", ""]) + landing(2, 5, ["cut"]) + landing(2, 6, ["b", "A", "a "]) + landing(3, 5, ["b", "c"])
    feed, root = spark.createDataFrame(rows, schema), str(tmp_path)
    archive.fold_in(spark, feed, root, [date(2024, 1, 1), date(2024, 1, 2)])
    archive.fold_in(spark, feed, root, ["2024-01-03"])
    archive.fold_in(spark, feed, root, ["2024-01-03"])

    def check(feed):
        for day in (1, 2, 3):
            lines = rawfeed.snapshot_lines(feed, date(2024, 1, day)).select("run_date", "file_path", "line_no", "landed_at", "body")
            assert sorted(archive.restore(spark, root, date(2024, 1, day)).collect()) == sorted(lines.collect())

    check(feed)
    got = {r.body: tuple(r)[1:] for r in archive.contents(spark, root).collect()}
    assert got["b"] == (4, 3, date(2024, 1, 1), date(2024, 1, 3)) and got[""] == (1, 1, date(2024, 1, 1), date(2024, 1, 1))
    assert set(got) == {"a", "b", "", "A", "a ", "c"} and sum(v[0] for v in got.values()) == 9
    assert spark.read.parquet(f"{root}/lines").count() == 6

    # A later landing replaces its run date alone; one whose lines are gone is emptied.
    later = feed.union(spark.createDataFrame(landing(3, 9, ["d"]), schema)).where("run_date <> '2024-01-01'")
    archive.fold_in(spark, later, root, ["2024-01-01", "2024-01-03"])
    check(later)


def test_rolling_distinct_ids(spark, tmp_path):
    rng = random.Random(9)
    first = date(2023, 12, 20)
    ids = {first + timedelta(days=d): [f"id{rng.randrange(40 * d, 40 * d + 400)}" for _ in range(300)] for d in range(45) if d not in (3, 4, 30)}
    ids[first + timedelta(days=5)] = [None]
    records = spark.createDataFrame([(d, i) for d, found in ids.items() for i in found], "run_date date, id string")
    stored = sketches.daily_sketches(records, "run_date", "id")
    rows = sketches.rolling_distinct(stored, stored.select("run_date"), "run_date", (1, 7, 28)).collect()
    assert len(rows) == 3 * len(ids)
    for r in rows:
        exact = {i for d, found in ids.items() if timedelta(0) <= r.run_date - d < timedelta(days=r.window_days) for i in found if i}
        assert abs(r.est_distinct - len(exact)) <= 0.05 * len(exact)


def test_secondary_crashes_are_crashes(spark, small_dir):
    crashes = {r.traffic_report_id: r for r in Q.current_incident_state(spark, small_dir).collect()}
    rows = Q.secondary_crashes(spark, small_dir).collect()
    for r in rows:
        later, earlier = crashes[r.traffic_report_id], crashes[r.primary_id]
        assert all("crash" in c.issue_reported.lower() or "collision" in c.issue_reported.lower() for c in (later, earlier))
        assert 20 < (later.published_date - earlier.published_date).total_seconds() / 60 <= 120 and r.distance_m <= 1000
    assert len({r.traffic_report_id for r in rows}) == len(rows)
