"""Incident state, positions and reports against plain-Python versions on the odd table
(nulls, repeated rows, repeated keys)."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from roadlog.operators import positions, reports, state
from roadlog.sources import feed as rawfeed
from tests import plain as ref


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    path = os.path.join(odd_dir, "feed_lines.parquet")
    feed = rawfeed.read_feed(spark, path)
    lines = [r.asDict() for r in feed.collect()]
    recs = ref.records(ref.snapshot(lines))
    for r in recs:
        r["ref"] = ref.refine_record(r["rec"])
    return feed, recs


def _order(r):
    return (r["run_date"], r["landed_at"], r["line_no"], r["element_no"])


def py_current_state(recs):
    best, count = {}, Counter()
    for r in recs:
        i = r["ref"]["traffic_report_id"]
        if i is None:
            continue
        count[i] += 1
        if i not in best or _order(r) > _order(best[i]):
            best[i] = r
    return best, count


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-4 * max(1, abs(a))
    return a == b


def test_current_state(spark, odd):
    feed, recs = odd
    best, count = py_current_state(recs)
    got = {r.traffic_report_id: r for r in state.current_state(feed).collect()}
    assert set(got) == set(best)
    for i, r in best.items():
        g = got[i]
        assert g.last_run_date == r["run_date"] and g.appearances == count[i]
        for c, v in r["ref"].items():
            gv = g[c]
            if hasattr(gv, "tzinfo") and gv is not None and v is not None:
                assert gv.replace(tzinfo=None) == v.replace(tzinfo=None), (i, c)
            else:
                assert _eq(gv, v), (i, c, gv, v)


def test_monthly_counts_sum_to_state(spark, odd):
    feed, _ = odd
    cur = state.current_state(feed)
    total = sum(r.incident_count for r in reports.monthly_issue_counts(cur).collect())
    assert total == cur.count()


def test_cube_laws(spark, odd):
    feed, _ = odd
    cur = state.current_state(feed)
    n = cur.count()
    sums = defaultdict(int)
    for r in reports.incident_cube(cur).collect():
        sums[tuple(r.grouped_dims)] += r.incident_count
    assert len(sums) == 16 and set(sums.values()) == {n}


def test_first_last_seen(spark, odd):
    feed, recs = odd
    seen = defaultdict(list)
    for r in recs:
        i = ref.text(r["rec"].get("traffic_report_id"))
        if i is not None:
            seen[i].append(r["run_date"])
    got = {r.traffic_report_id: r for r in state.first_last_seen(feed).collect()}
    assert set(got) == set(seen)
    for i, ds in seen.items():
        g = got[i]
        assert (g.first_run_date, g.last_run_date, g.run_dates, g.records) == (min(ds), max(ds), len(set(ds)), len(ds))


def test_snapshot_diff(spark, odd):
    feed, recs = odd
    dates = sorted({l.run_date for l in feed.select("run_date").distinct().collect()})
    day = {}
    for r in recs:
        i = r["ref"]["traffic_report_id"]
        if i is None:
            continue
        k = (r["run_date"], i)
        if k not in day or _order(r) > _order(day[k]):
            day[k] = r
    ids = defaultdict(dict)
    for (d, i), r in day.items():
        ids[d][i] = r["ref"]
    want = {}
    for p, d in zip(dates, dates[1:]):
        cur, prev = ids.get(d, {}), ids.get(p, {})
        for i in set(cur) | set(prev):
            if i not in prev:
                c = "new"
            elif i not in cur:
                c = "dropped"
            else:
                c = "unchanged" if all(ref.same(cur[i][k], prev[i][k]) for k in cur[i]) else "changed"
            want[(d, i)] = (p, c)
    got = {(r.run_date, r.traffic_report_id): (r.previous_run_date, r.change) for r in state.snapshot_diff(feed).collect()}
    assert got == want


def test_status_history_versions(spark, odd):
    feed, recs = odd
    by_id = defaultdict(list)
    for r in recs:
        if r["ref"]["traffic_report_id"] is not None:
            by_id[r["ref"]["traffic_report_id"]].append(r)
    want = {}
    for i, rows in by_id.items():
        rows.sort(key=_order)
        versions = []
        for r in rows:
            s = tuple(r["ref"][f] for f in state.STATE_FIELDS)
            if not versions or not all(ref.same(a, b) for a, b in zip(versions[-1][0], s)):
                versions.append((s, r["run_date"]))
        want[i] = [v[1] for v in versions]
    got = defaultdict(list)
    for r in state.status_history(feed).orderBy("traffic_report_id", "version_no").collect():
        got[r.traffic_report_id].append(r.valid_from)
    assert dict(got) == want


def test_top_addresses_and_shares(spark, odd):
    feed, _ = odd
    cur = state.current_state(feed)
    rows = cur.select("address").collect()
    counts = Counter(ref.canonical_address(r.address) for r in rows)
    counts.pop(None, None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = reports.top_addresses(cur).orderBy("rank").collect()
    assert [(r.address, r.incident_count) for r in got] == top
    assert [r.rank for r in got] == list(range(1, len(top) + 1))
    prof = reports.hourly_weekday_profile(cur).collect()
    assert abs(sum(r.share for r in prof) - 1) < 1e-9


def test_clearance_and_status_mix(spark, odd):
    feed, _ = odd
    cur = state.current_state(feed)
    ct = reports.clearance_times(cur).collect()
    for r in ct[:200]:
        assert abs(r.clearance_minutes - (r.archived_at - r.published_date).total_seconds() / 60) < 1e-6
    for r in reports.status_mix_by_month(cur).collect():
        assert r.active + r.archived + r.undefined + r.other == r.total


def test_year_over_year(spark, odd):
    feed, _ = odd
    rows = {(r.year, r.month_num): r for r in reports.year_over_year_monthly(state.current_state(feed)).collect()}
    lo = min(y for y, _ in rows)
    for (y, m), r in rows.items():
        if y - 1 < lo:
            assert r.prior_year_count is None
        else:
            prior = rows.get((y - 1, m))
            assert r.prior_year_count == (prior.incident_count if prior else 0)


@pytest.fixture(scope="module")
def current(spark, odd):
    """The current state as a stored table, and its plain-Python version."""
    feed, recs = odd
    rows = [dict(r["ref"], last=r["run_date"], issue=ref.canonical_issue(r["ref"]["issue_reported"])) for r in py_current_state(recs)[0].values()]
    return state.current_state(feed).checkpoint(), rows


def test_daily_and_weekly_counts(current):
    table, rows = current
    days = Counter((r["published_date"].date(), r["issue"]) for r in rows if r["published_date"])
    lo, hi = min(d for d, _ in days), max(d for d, _ in days)
    span = [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]
    want = {}
    for issue in {i for _, i in days}:
        counts = [days[(d, issue)] for d in span]
        for i, d in enumerate(span):
            last = counts[max(0, i - 6) : i + 1]
            want[(d, issue)] = (counts[i], round(sum(last) / len(last), 9))
    got = {(r.day, r.issue): (r.incident_count, round(r.avg_7d, 9)) for r in reports.daily_counts_rolling(table).collect()}
    assert got == want
    monday = lambda d: d - timedelta(days=d.weekday())
    weeks = Counter()
    for (d, issue), n in days.items():
        weeks[(issue, monday(d))] += n
    # Weeks span the incidents that have an issue.
    starts = [w for i, w in weeks if i is not None]
    want, n_weeks = {}, (max(starts) - min(starts)).days // 7 + 1
    for issue in {i for i, _ in weeks if i is not None}:
        before = None
        for w in (min(starts) + timedelta(weeks=i) for i in range(n_weeks)):
            n = weeks[(issue, w)]
            want[(issue, w)] = (n, before, None if before is None else n - before)
            before = n
    got = {(r.issue, r.week_start): (r.incident_count, r.prev_week_count, r.change) for r in reports.weekly_trend_by_issue(table).collect()}
    assert got == want


def test_issue_ranks(current):
    table, rows = current
    counts = Counter((r["year"], r["month"], r["issue"]) for r in rows if r["year"] and r["issue"])
    want = {k: (n, 1 + len({m for j, m in counts.items() if j[:2] == k[:2] and m > n})) for k, n in counts.items()}
    got = {(r.year, r.month, r.issue): (r.incident_count, r.issue_rank) for r in reports.issue_rank_by_month(table).collect()}
    assert got == want


def test_outliers_and_density(current):
    table, rows = current
    reasons, cells = {}, defaultdict(list)
    for r in rows:
        lat, lon = r["latitude"], r["longitude"]
        if lat == 0 or lon == 0:
            reasons[r["traffic_report_id"]] = "zero"
        elif math.isnan(lat) or math.isnan(lon):
            reasons[r["traffic_report_id"]] = "nan"
        elif not (30.5 <= lat <= 31.7 and -97.9 <= lon <= -96.7):
            reasons[r["traffic_report_id"]] = "outside"
        else:
            cells[(math.floor(lat * 100), math.floor(lon * 100))].append(ref.canonical_address(r["address"]))
    assert {r.traffic_report_id: r.reason for r in reports.coordinate_outliers(table).collect()} == reasons
    got = {(r.cell_row, r.cell_col): (r.incident_count, r.distinct_addresses) for r in reports.density_grid_cells(table).collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in cells.items()}


def test_clearance_by_issue(current):
    table, rows = current
    minutes = defaultdict(list)
    for r in rows:
        start, end = r["published_date"], r["traffic_report_status_date_time"]
        if r["traffic_report_status"] == "Archived" and start and end:
            minutes[r["issue"]].append((end - start).total_seconds() / 60)
    got = {r.issue: tuple(r)[1:] for r in reports.clearance_by_issue(reports.clearance_times(table)).collect()}
    assert set(got) == set(minutes)
    for issue, m in minutes.items():
        assert got[issue] == pytest.approx((len(m), sum(m) / len(m), min(m), max(m)))


def test_stale_incidents(current, odd):
    table, rows = current
    last = max(r.run_date for r in odd[0].select("run_date").distinct().collect())
    as_of = datetime(last.year, last.month, last.day, tzinfo=timezone.utc)
    want = {r["traffic_report_id"]: (r["last"], (as_of - r["published_date"]).days) for r in rows
            if r["traffic_report_status"] == "Active" and r["published_date"] and r["published_date"] < as_of - timedelta(days=7)}
    got = {r.traffic_report_id: (r.last_run_date, r.age_days) for r in reports.stale_active_incidents(table, last).collect()}
    assert got == want


def test_reports_over_all_snapshots(spark, odd):
    feed, recs = odd
    rows = state.refined_snapshot_rows(feed).checkpoint()
    by_id, months = defaultdict(list), defaultdict(list)
    for r in recs:
        if r["ref"]["traffic_report_id"] is not None:
            by_id[r["ref"]["traffic_report_id"]].append(r)
        if r["ref"]["year"]:
            months[(r["ref"]["year"], r["ref"]["month"])].append(r["ref"]["traffic_report_id"])
    late, reused = {}, {}
    for i, seen in by_id.items():
        published = {r["ref"]["published_date"] for r in seen} - {None}
        addresses = {r["ref"]["address"] for r in seen} - {None}
        first = min(r["run_date"] for r in seen)
        if published and (first - min(published).date()).days >= 2:
            late[i] = (first, (first - min(published).date()).days)
        if len(published) > 1 or len(addresses) > 1:
            reused[i] = (len(published), len(addresses), len(seen))
    assert {r.traffic_report_id: (r.first_run_date, r.lag_days) for r in reports.late_arrivals(rows).collect()} == late
    assert {r.traffic_report_id: tuple(r)[1:] for r in reports.reused_report_ids(rows).collect()} == reused
    want = {}
    for k, ids in months.items():
        none, distinct = ids.count(None), len(set(ids) - {None})
        want[k] = (len(ids), none, distinct, len(ids) - none - distinct)
    assert {(r.year, r.month): tuple(r)[2:] for r in reports.snapshot_overcount_by_month(rows).collect()} == want


def test_peak_of_open_incidents(spark):
    """Overlaps across midnight, handovers at one instant, and equal peaks."""
    at = lambda d, h, m=0: datetime(2024, 5, d, h, m, tzinfo=timezone.utc)
    spans = [
        (at(1, 8), at(1, 9)), (at(1, 9), at(1, 10)), (at(1, 12), at(1, 13)), (at(1, 22), at(2, 3)), (at(1, 23), at(4, 1)),
        (at(2, 5), at(2, 5)), (at(2, 6), at(2, 4)), (at(2, 7), at(2, 8)), (at(4, 0), at(4, 2)), (at(4, 1), at(4, 2)), (at(4, 1), at(4, 2)),
    ]
    rows = [(a, b, (b - a).total_seconds() / 60) for a, b in spans]
    table = spark.createDataFrame(rows, "published_date timestamp, archived_at timestamp, clearance_minutes double")
    spans = [(a, b) for a, b in spans if b > a]
    want = {}
    for day in {a.date() for a, _ in spans}:
        midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        today = [a for a, _ in spans if a.date() == day]
        n, when = max((sum(a <= t < b for a, b in spans), -t.timestamp()) for t in [midnight, *today])
        want[day] = (len(today), n, -when)
    got = {r.day: (r.incidents, r.peak_open, r.at) for r in reports.peak_open_by_day(table).selectExpr("*", "unix_micros(peak_at) / 1e6 as at").collect()}
    assert got == want
    assert reports.peak_open_by_day(table.limit(0)).count() == 0


def _inside(lat, lon):
    return 30.5 <= lat <= 31.7 and -97.9 <= lon <= -96.7


def _point(location):
    """Latitude and longitude of a record's location point inside the area."""
    lon, lat = map(float, location["coordinates"]) if location else (math.nan, math.nan)
    return [lat, lon] if _inside(lat, lon) else None


def test_repaired_positions(spark, odd):
    feed, recs = odd
    best, _ = py_current_state(recs)
    own, places = {}, defaultdict(list)
    for i, r in best.items():
        lat, lon = r["ref"]["latitude"], r["ref"]["longitude"]
        if _inside(lat, lon):
            own[i] = [lat, lon]
            places[ref.canonical_address(r["ref"]["address"])].append(own[i])
    places.pop(None, None)
    want = {}
    for i, r in best.items():
        near = places.get(ref.canonical_address(r["ref"]["address"]))
        mean = near and [sum(x) / len(near) for x in zip(*near)]
        point = _point(r["rec"].get("location"))
        want[i] = next(((s, p) for s, p in [("reported", own.get(i)), ("point", point), ("address", mean)] if p), ("none", None))
    got = {r.traffic_report_id: r for r in positions.repaired_positions(feed).collect()}
    assert {i: r.source for i, r in got.items()} == {i: s for i, (s, _) in want.items()}
    for i, (_, p) in want.items():
        assert [got[i].latitude, got[i].longitude] == (pytest.approx(p, abs=1e-5) if p else [None, None])
    assert len({s for s, _ in want.values()}) > 2
