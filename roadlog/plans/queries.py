"""Named queries over a folder of tables.

Every function takes a SparkSession and the folder holding the tables
(``feed_lines``, ``api_pages``, ``quality_rules`` as Parquet) and returns a
DataFrame. Queries over one run date take ``run_date``; by default it is the
latest run date in ``feed_lines``, the day a daily schedule would run. Jobs
that write layers (refined snapshots, validation history, warehouse table)
write under ``root``, by default a fresh folder under the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.functions import canonical_address, canonical_issue, calendar_year, month_label, month_number
from roadlog.functions import parse_coordinate, parse_report_time, title_case, coordinate_is_readable
from roadlog.operators import following, grouping, positions, report_times, reports, sketches, state
from roadlog.operators.refine import REFINED_COLUMNS, refine
from roadlog.plans import archive, daily, files
from roadlog.session import new_work_dir, prepare
from roadlog.sources import feed as rawfeed
from roadlog.sources.layers import layer_path, move_to_day_folders

SERVICE_AREA = reports.SERVICE_AREA


def feed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare(spark)
    return rawfeed.read_feed(spark, f"{sf_dir}/feed_lines.parquet")


def pages_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{sf_dir}/api_pages.parquet")


def latest_run_date(feed: DataFrame):
    return feed.agg(F.max("run_date")).first()[0]


def _run_date(feed, run_date):
    return latest_run_date(feed) if run_date is None else run_date


def _root(spark, root, name):
    return root or new_work_dir(spark, name)


# --- raw layer --------------------------------------------------------------------

def parse_json_lines(spark, sf_dir):
    """Every landed line as raw records with a fixed all-text schema."""
    recs = rawfeed.parse_lines(feed_table(spark, sf_dir), keep=())
    return recs


def snapshot_for_run_date(spark, sf_dir, run_date=None):
    """Lines of D's snapshot: each file of D at its latest landing."""
    feed = feed_table(spark, sf_dir)
    d = _run_date(feed, run_date)
    return rawfeed.snapshot_lines(feed, d).select("run_date", "file_path", "line_no", "landed_at", "body")


def _all_records(spark, sf_dir):
    return rawfeed.parse_lines(feed_table(spark, sf_dir), keep=()).where(~F.col("malformed"))


def parse_coordinates(spark, sf_dir):
    recs = _all_records(spark, sf_dir)
    return recs.select(
        *rawfeed.RECORD_ID,
        parse_coordinate(F.col("latitude")).alias("latitude"),
        parse_coordinate(F.col("longitude")).alias("longitude"),
        (~coordinate_is_readable(F.col("latitude"))).alias("lat_defaulted"),
        (~coordinate_is_readable(F.col("longitude"))).alias("lon_defaulted"),
    )


def title_case_text(spark, sf_dir):
    recs = _all_records(spark, sf_dir)
    return recs.select(*rawfeed.RECORD_ID, *[title_case(F.col(c)).alias(c) for c in
                                            ["issue_reported", "address", "traffic_report_status"]])


def parse_report_times(spark, sf_dir):
    recs = _all_records(spark, sf_dir)
    return recs.select(*rawfeed.RECORD_ID, *[parse_report_time(F.col(c)).alias(c) for c in
                                            ["published_date", "traffic_report_status_date_time"]])


def calendar_fields(spark, sf_dir):
    recs = _all_records(spark, sf_dir)
    ts = parse_report_time(F.col("published_date"))
    return recs.select(*rawfeed.RECORD_ID, calendar_year(ts).alias("year"), month_label(ts).alias("month"),
                       month_number(ts).alias("month_num"))


def first_last_seen(spark, sf_dir):
    return state.first_last_seen(feed_table(spark, sf_dir))


def capped_pull(spark, sf_dir, run_date=None, cap=500_000):
    """D's readable records in report-id order (nulls last), at most ``cap``,
    flagged when the cap cut records off."""
    feed = feed_table(spark, sf_dir)
    recs = rawfeed.snapshot_records(feed, _run_date(feed, run_date)).select(
        "file_path", "line_no", "element_no", "traffic_report_id"
    )
    from roadlog.operators.ordering import first_n

    order = [F.col("traffic_report_id").asc_nulls_last(), "file_path", "line_no", "element_no"]
    kept, capped = first_n(recs, order, cap)
    return kept.withColumn("capped", F.lit(capped))


# --- paged pulls ----------------------------------------------------------------------


# --- one run date -------------------------------------------------------------------


# --- all run dates -------------------------------------------------------------------


# --- incident state ---------------------------------------------------------------------

def current_incident_state(spark, sf_dir):
    return state.current_state(feed_table(spark, sf_dir))


def status_change_history(spark, sf_dir):
    return state.status_history(feed_table(spark, sf_dir))


def snapshot_diff(spark, sf_dir):
    return state.snapshot_diff(feed_table(spark, sf_dir))


def late_arrivals(spark, sf_dir):
    return reports.late_arrivals(state.refined_snapshot_rows(feed_table(spark, sf_dir)))


def stale_active_incidents(spark, sf_dir, days=7):
    feed = feed_table(spark, sf_dir)
    as_of = feed.agg(F.max("run_date")).scalar()
    return reports.stale_active_incidents(state.current_state(feed), as_of, days)


def reused_report_ids(spark, sf_dir):
    return reports.reused_report_ids(state.refined_snapshot_rows(feed_table(spark, sf_dir)))


def snapshot_overcount_by_month(spark, sf_dir):
    return reports.snapshot_overcount_by_month(state.refined_snapshot_rows(feed_table(spark, sf_dir)))


def _current(spark, sf_dir):
    return state.current_state(feed_table(spark, sf_dir))


def monthly_issue_counts(spark, sf_dir):
    """Incidents of each kind per month over the current state: the flagship
    dashboard figure."""
    return reports.monthly_issue_counts(_current(spark, sf_dir))


def incident_cube(spark, sf_dir):
    return reports.incident_cube(_current(spark, sf_dir))


def daily_counts_rolling(spark, sf_dir):
    return reports.daily_counts_rolling(_current(spark, sf_dir))


def hourly_weekday_profile(spark, sf_dir):
    return reports.hourly_weekday_profile(_current(spark, sf_dir))


def top_addresses(spark, sf_dir, k=20):
    return reports.top_addresses(_current(spark, sf_dir), k)


def issue_rank_by_month(spark, sf_dir):
    return reports.issue_rank_by_month(_current(spark, sf_dir))


def year_over_year_monthly(spark, sf_dir):
    return reports.year_over_year_monthly(_current(spark, sf_dir))


def status_mix_by_month(spark, sf_dir):
    return reports.status_mix_by_month(_current(spark, sf_dir))


def density_grid_cells(spark, sf_dir):
    return reports.density_grid_cells(_current(spark, sf_dir))


def weekly_trend_by_issue(spark, sf_dir):
    return reports.weekly_trend_by_issue(_current(spark, sf_dir))


def coordinate_outliers(spark, sf_dir):
    return reports.coordinate_outliers(_current(spark, sf_dir))


def clearance_times(spark, sf_dir):
    return reports.clearance_times(_current(spark, sf_dir))


def clearance_by_issue(spark, sf_dir):
    return reports.clearance_by_issue(clearance_times(spark, sf_dir))


# --- approximate and grouping ----------------------------------------------------------

def approx_distinct_ids_by_month(spark, sf_dir):
    rows = state.refined_snapshot_rows(feed_table(spark, sf_dir)).where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("traffic_report_id").isNotNull()
    )
    return sketches.approx_distinct(rows, ["year", "month"], "traffic_report_id").withColumnRenamed(
        "est_distinct", "est_distinct_ids"
    )


def approx_clearance_quantiles(spark, sf_dir):
    ct = clearance_times(spark, sf_dir).withColumn("issue", canonical_issue(F.col("issue_reported"))).where(
        F.col("issue").isNotNull()
    )
    return sketches.approx_quantiles(ct, "issue", "clearance_minutes")


def approx_heavy_addresses(spark, sf_dir, support=0.01):
    recs = rawfeed.snapshot_records(feed_table(spark, sf_dir))
    addr = recs.select(canonical_address(F.col("address")).alias("address"))
    hh = sketches.heavy_hitters(addr, "address", support)
    return hh.withColumnRenamed("est_count", "est_records")


def _dedup_points(spark, sf_dir):
    cur = _current(spark, sf_dir)
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    return cur.select(
        "traffic_report_id", canonical_issue(F.col("issue_reported")).alias("issue"), "published_date",
        lat.alias("lat"), lon.alias("lon"),
    ).where(
        F.col("published_date").isNotNull() & F.col("issue").isNotNull()
        & (F.col("lat") != 0) & (F.col("lon") != 0) & ~F.isnan("lat") & ~F.isnan("lon")
    )


def near_duplicate_groups(spark, sf_dir):
    return grouping.near_duplicate_groups(_dedup_points(spark, sf_dir).checkpoint())


def hotspot_clusters(spark, sf_dir, k=12):
    cur = _current(spark, sf_dir)
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    pts = cur.where(reports.outlier_reason(lat, lon).isNull()).select(lat.alias("lat"), lon.alias("lon"))
    return grouping.hotspot_clusters(pts.checkpoint(), k=k)


def incidents_by_road(spark, sf_dir):
    return reports.incidents_by_road(state.current_state(feed_table(spark, sf_dir)))


def peak_open_incidents_by_day(spark, sf_dir):
    """The most incidents open at once on each day, for planning crews."""
    return reports.peak_open_by_day(clearance_times(spark, sf_dir))


def repair_coordinates(spark, sf_dir):
    """A map position for every incident, from the best source it has."""
    return positions.repaired_positions(feed_table(spark, sf_dir))


def secondary_crashes(spark, sf_dir, after_minutes=20, within_minutes=120, max_metres=1_000):
    """Crashes that followed an earlier one nearby, each with the latest of
    those before it. Closer reports may describe one and the same crash."""
    crashes = _dedup_points(spark, sf_dir).where(F.col("issue").contains("CRASH") | F.col("issue").contains("COLLISION"))
    points = crashes.select(F.col("traffic_report_id").alias("id"), F.col("published_date").alias("at"), "lat", "lon").checkpoint()
    return following.preceding_events(points, after_minutes, within_minutes, max_metres).withColumnRenamed("id", "traffic_report_id")


def raw_record_archive(spark, sf_dir, root=None, run_dates=None):
    """Every distinct line of the snapshots, stored once, with the run dates
    that hold it. ``archive.restore`` gives back any run date's snapshot."""
    root = _root(spark, root, "archive")
    archive.fold_in(spark, feed_table(spark, sf_dir), root, run_dates)
    return archive.contents(spark, root)


def monthly_count_revisions(spark, sf_dir):
    """How each month's incident count grew as late reports came in."""
    feed = feed_table(spark, sf_dir)
    return reports.monthly_count_revisions(state.refined_snapshot_rows(feed), latest_run_date(feed))


def repair_report_times(spark, sf_dir):
    """Publication and status times of every incident, from the best source."""
    return report_times.repaired_times(feed_table(spark, sf_dir))
