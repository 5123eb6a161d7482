"""Approximate aggregates against exact counts, and near-duplicate grouping
against an all-pairs check on rows the test builds."""

import math
import os
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadlog.operators import grouping, sketches


def test_heavy_hitters_bounds(spark):
    random.seed(3)
    # A skewed column: one key with a third of the rows, a few heavy ones, a long tail.
    keys = ["HOT"] * 3000 + ["A"] * 150 + ["B"] * 95 + ["C"] * 80
    keys += [f"tail{random.randint(0, 30000)}" for _ in range(5675)]
    keys += [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "address string").repartition(7)
    exact = Counter(k for k in keys if k is not None)
    n = sum(exact.values())
    for tracked in (1000, 10_000):
        got = {r.address: r.est_count for r in sketches.heavy_hitters(df, "address", 0.01, tracked).collect()}
        error = 3.5 / tracked * n
        assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
        assert all(abs(est - exact[k]) <= error and exact[k] >= 0.01 * n - 2 * error for k, est in got.items())


def test_approx_distinct_and_quantiles(spark):
    rows = [(i % 3, f"id{i % 700}", float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, id string, v double")
    for r in sketches.approx_distinct(df, ["g"], "id").collect():
        exact = len({x[1] for x in rows if x[0] == r.g})
        assert abs(r.est_distinct - exact) <= 0.05 * exact
    q = sketches.approx_quantiles(df, "g", "v").collect()
    for r in q:
        vals = sorted(x[2] for x in rows if x[0] == r.g)
        n = len(vals)
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert any(abs(k - math.ceil(p * n)) <= max(1, 0.01 * n) for k in ranks)


def _brute_groups(points):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(points):
        for b in points[i + 1:]:
            if a[1] != b[1] or abs((a[2] - b[2]).total_seconds()) > 1200:
                continue
            p1, p2 = math.radians(a[3]), math.radians(b[3])
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
            if 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h))) <= 150:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for p in points:
        comps.setdefault(find(p[0]), []).append(p[0])
    out = {}
    for members in comps.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_near_duplicates_match_all_pairs(spark):
    random.seed(11)
    t0 = datetime(2024, 3, 1, 8, 0, 0)
    pts = []
    for i in range(400):
        lat = 30.25 + random.choice([0, 0.0005, 0.001, 0.002, 0.01]) + random.random() * 0.0008
        lon = -97.75 + random.choice([0, 0.0007, 0.0015]) + random.random() * 0.0008
        t = t0 + timedelta(minutes=random.choice([0, 5, 15, 19, 21, 40]) + random.random() * 3)
        pts.append((f"R{i:04d}", random.choice(["CRASH", "DEBRIS"]), t, lat, lon))
    df = spark.createDataFrame(pts, "traffic_report_id string, issue string, published_date timestamp, lat double, lon double")
    got = {r.traffic_report_id: (r.group_id, r.group_size) for r in grouping.near_duplicate_groups(df).collect()}
    assert got == _brute_groups(pts)


def test_few_points_are_copied_on_the_grid(spark):
    random.seed(5)
    t0 = datetime(2024, 3, 1)
    pts = []
    for i in range(600):
        lat, lon = random.choice([(31.0, -97.3), (-69.0, 18.0)])
        moved = lat + random.random() * 0.02, lon + random.random() * 0.02
        pts.append((f"R{i:04d}", "CRASH", t0 + timedelta(minutes=random.random() * 300), *moved))
    df = spark.createDataFrame(pts, "traffic_report_id string, issue string, published_date timestamp, lat double, lon double")
    named = df.withColumnRenamed("traffic_report_id", "id")
    home, copies = grouping.on_grid(named, "issue", "published_date", 1200, 150)
    assert home.count() == 600 and copies.count() < 5 * 600
    got = {r.traffic_report_id: (r.group_id, r.group_size) for r in grouping.near_duplicate_groups(df).collect()}
    assert len(got) > 20 and got == _brute_groups(pts)
