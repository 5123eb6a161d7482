"""Dashboard reports over the current state of all incidents.

Each report is a grouped aggregation with map-side combining. Windows appear
only after aggregation, over results whose size grows with calendar days or
labels, not with records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlog.functions import canonical_address, canonical_issue, month_number

#: Default service area, bounds included.
SERVICE_AREA = {"lat_min": 30.5, "lat_max": 31.7, "lon_min": -97.9, "lon_max": -96.7}
CUBE_DIMS = ["year", "month", "issue_reported", "traffic_report_status"]


def monthly_issue_counts(state: DataFrame) -> DataFrame:
    """Incidents per (year, month, issue); nulls form their own groups."""
    return state.groupBy("year", "month", "issue_reported").agg(F.count(F.lit(1)).alias("incident_count"))


def incident_cube(state: DataFrame) -> DataFrame:
    """Counts for all 16 subsets of year, month, issue and status, with the
    grouped dimension names (sorted) telling subsets apart from data nulls.
    Incidents are counted once; the subsets come from those few counts."""
    counts = state.groupBy(*CUBE_DIMS).agg(F.count(F.lit(1)).alias("n"))
    cube = counts.cube(*CUBE_DIMS).agg(F.sum("n").alias("incident_count"), F.grouping_id().alias("_gid"))
    n = len(CUBE_DIMS)
    names = F.array(*[
        F.when((F.col("_gid").bitwiseAND(1 << (n - 1 - i))) == 0, F.lit(d)) for i, d in enumerate(CUBE_DIMS)
    ])
    dims = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return cube.select(dims.alias("grouped_dims"), *CUBE_DIMS, "incident_count")


def _with_issue(state: DataFrame) -> DataFrame:
    return state.withColumn("issue", canonical_issue(F.col("issue_reported")))


def daily_counts_rolling(state: DataFrame) -> DataFrame:
    """Daily counts per canonical issue over the whole publication date range
    (zero-filled), with the trailing seven-day mean."""
    rows = _with_issue(state).where(F.col("published_date").isNotNull())
    # Kept, since the range of days must be known before days without incidents can be filled in.
    counts = rows.groupBy("issue", F.to_date("published_date").alias("day")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    none = counts.select("issue").distinct().select(
        "issue", F.explode(F.sequence(F.lit(span.lo).cast("date"), F.lit(span.hi).cast("date"))).alias("day"), F.lit(0).alias("n")
    )
    dense = counts.unionByName(none).groupBy("issue", "day").agg(F.sum("n").alias("incident_count"))
    w = Window.partitionBy("issue").orderBy("day").rowsBetween(-6, 0)
    return dense.select("day", "issue", "incident_count", F.avg("incident_count").over(w).alias("avg_7d"))


def hourly_weekday_profile(state: DataFrame) -> DataFrame:
    rows = state.where(F.col("published_date").isNotNull())
    weekday = ((F.dayofweek("published_date") + 5) % 7 + 1).cast("int")
    counts = rows.groupBy(weekday.alias("weekday"), F.hour("published_date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )
    total = F.sum("incident_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("incident_count") / total)


def top_addresses(state: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` canonical addresses with the most incidents; ties broken by
    address, so ranks never repeat."""
    rows = state.withColumn("address", canonical_address(F.col("address"))).where(F.col("address").isNotNull())
    counts = rows.groupBy("address").agg(F.count(F.lit(1)).alias("incident_count"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("incident_count"), F.asc("address")).limit(k)
    w = Window.orderBy(F.desc("incident_count"), F.asc("address"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "address", "incident_count",
        (F.col("incident_count") / total).alias("share"),
    )


def issue_rank_by_month(state: DataFrame) -> DataFrame:
    rows = _with_issue(state).where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("issue").isNotNull()
    )
    counts = rows.groupBy("year", "month", "issue").agg(F.count(F.lit(1)).alias("incident_count"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("incident_count"))
    return counts.withColumn("issue_rank", F.dense_rank().over(w).cast("int"))


def year_over_year_monthly(state: DataFrame) -> DataFrame:
    rows = state.where(F.col("year").isNotNull()).withColumn("month_num", month_number(F.col("published_date")))
    counts = rows.groupBy("year", "month", "month_num").agg(F.count(F.lit(1)).alias("incident_count"))
    min_year = counts.agg(F.min("year")).scalar()
    prior = counts.select((F.col("year") + 1).alias("year"), "month_num", F.col("incident_count").alias("_prior"))
    joined = counts.join(prior, ["year", "month_num"], "left")
    prior_count = F.when((F.col("year") - 1) < min_year, F.lit(None)).otherwise(F.coalesce("_prior", F.lit(0)))
    out = joined.withColumn("prior_year_count", prior_count.cast("bigint"))
    change = F.when(
        F.col("prior_year_count").isNull() | (F.col("prior_year_count") == 0), F.lit(None)
    ).otherwise(100.0 * (F.col("incident_count") - F.col("prior_year_count")) / F.col("prior_year_count"))
    return out.select("year", "month", "month_num", "incident_count", "prior_year_count",
                      change.cast("double").alias("change_pct"))


def status_mix_by_month(state: DataFrame) -> DataFrame:
    s = F.col("traffic_report_status")
    rows = state.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    out = rows.groupBy("year", "month").agg(
        F.count_if(s == "Active").alias("active"),
        F.count_if(s == "Archived").alias("archived"),
        F.count_if(s == "Undefine").alias("undefined"),
        F.count_if(~F.coalesce(s.isin("Active", "Archived", "Undefine"), F.lit(False))).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.withColumn("archived_share", F.col("archived") / F.col("total"))


def in_area(lat, lon, area=SERVICE_AREA):
    return lat.between(area["lat_min"], area["lat_max"]) & lon.between(area["lon_min"], area["lon_max"])


def outlier_reason(lat, lon, area=SERVICE_AREA):
    return (
        F.when((lat == 0) | (lon == 0), "zero")
        .when(F.isnan(lat) | F.isnan(lon), "nan")
        .when(~in_area(lat, lon, area), "outside")
    )


def coordinate_outliers(state: DataFrame, area=SERVICE_AREA) -> DataFrame:
    reason = outlier_reason(F.col("latitude").cast("double"), F.col("longitude").cast("double"), area)
    return state.select("traffic_report_id", "latitude", "longitude", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def density_grid_cells(state: DataFrame, area=SERVICE_AREA) -> DataFrame:
    lat = F.col("latitude").cast("double")
    lon = F.col("longitude").cast("double")
    rows = state.where(outlier_reason(lat, lon, area).isNull()).select(
        F.floor(lat * 100).cast("bigint").alias("cell_row"),
        F.floor(lon * 100).cast("bigint").alias("cell_col"),
        canonical_address(F.col("address")).alias("_addr"),
    )
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("cell_row", "cell_col").agg(
        F.count(F.lit(1)).alias("incident_count"), F.count_distinct("_addr").alias("distinct_addresses")
    )
    return counts.withColumn("share", F.col("incident_count") / total)


def weekly_trend_by_issue(state: DataFrame) -> DataFrame:
    rows = _with_issue(state).where(F.col("published_date").isNotNull() & F.col("issue").isNotNull())
    rows = rows.withColumn("week_start", F.to_date(F.date_trunc("week", "published_date")))
    counts = rows.groupBy("issue", "week_start").agg(F.count(F.lit(1)).alias("incident_count"))
    lo = rows.agg(F.min("week_start")).scalar()
    hi = rows.agg(F.max("week_start")).scalar()
    grid = counts.select("issue").distinct().select(
        "issue", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    dense = grid.join(counts, ["issue", "week_start"], "left").withColumn(
        "incident_count", F.coalesce("incident_count", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("issue").orderBy("week_start")
    prev = F.lag("incident_count").over(w)
    return dense.select("issue", "week_start", "incident_count", prev.alias("prev_week_count")).withColumn(
        "change", F.col("incident_count") - F.col("prev_week_count")
    )


def clearance_times(state: DataFrame) -> DataFrame:
    rows = state.where(
        (F.col("traffic_report_status") == "Archived")
        & F.col("published_date").isNotNull()
        & F.col("traffic_report_status_date_time").isNotNull()
    )
    minutes = (F.unix_micros("traffic_report_status_date_time") - F.unix_micros("published_date")) / 60e6
    return rows.select(
        "traffic_report_id", "issue_reported", "published_date",
        F.col("traffic_report_status_date_time").alias("archived_at"),
        minutes.cast("double").alias("clearance_minutes"),
    )


def peak_open_by_day(clearance: DataFrame) -> DataFrame:
    """Per day with published incidents: how many, the most that were open at
    one instant, and the earliest such instant.

    An incident is open from its publication until just before its archiving;
    those archived no later than published are left out. Changes are summed per
    instant and per hour first, so the windows run over the calendar's hours
    and over the instants of one hour, however many incidents there are.
    """
    change = lambda at, opened, closed: F.struct(at.alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    published = F.col("published_date")
    changes = clearance.where("clearance_minutes > 0").select(F.inline(F.array(
        change(published, 1, 0), change(F.col("archived_at"), 0, 1), change(F.date_trunc("day", published), 0, 0)
    )))
    instants = changes.groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")).withColumn(
        "hour", F.date_trunc("hour", "at")
    )
    more = F.sum(F.col("opened") - F.col("closed"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("hour").agg(more.alias("more")).select(
        "hour", F.coalesce(F.sum("more").over(earlier), F.lit(0)).alias("before")
    )
    counted = instants.join(hours, "hour").withColumn("open", F.col("before") + more.over(Window.partitionBy("hour").orderBy("at")))
    peak = F.max(F.struct("open", (-F.unix_micros("at")).alias("earliest")))
    days = counted.groupBy(F.to_date("at").alias("day")).agg(F.sum("opened").alias("incidents"), peak.alias("peak"))
    return days.where("incidents > 0").select(
        "day", "incidents", F.col("peak.open").alias("peak_open"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at")
    )


def clearance_by_issue(clearance: DataFrame) -> DataFrame:
    return clearance.withColumn("issue", canonical_issue(F.col("issue_reported"))).groupBy("issue").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("clearance_minutes").alias("avg_minutes"),
        F.min("clearance_minutes").alias("min_minutes"),
        F.max("clearance_minutes").alias("max_minutes"),
    )


def stale_active_incidents(state: DataFrame, as_of_date, days: int = 7) -> DataFrame:
    """Active incidents published more than ``days`` before ``as_of_date``
    (a date column or value, midnight UTC)."""
    as_of = F.to_timestamp(F.lit(as_of_date).cast("date") if not hasattr(as_of_date, "_jc") else as_of_date)
    limit = as_of - F.make_interval(days=F.lit(days))
    rows = state.where(
        (F.col("traffic_report_status") == "Active") & F.col("published_date").isNotNull()
        & (F.col("published_date") < limit)
    )
    age = F.floor((F.unix_micros(as_of) - F.unix_micros("published_date")) / 86_400_000_000)
    return rows.select("traffic_report_id", "published_date", "last_run_date", age.cast("int").alias("age_days"))


def _first_reports(refined_rows: DataFrame) -> DataFrame:
    """Per id with a publication time: its earliest one and its first run date."""
    rows = refined_rows.where(F.col("traffic_report_id").isNotNull())
    per_id = rows.groupBy("traffic_report_id").agg(
        F.min("run_date").alias("first_run_date"), F.min("published_date").alias("published_date")
    )
    return per_id.where(F.col("published_date").isNotNull())


def monthly_count_revisions(refined_rows: DataFrame, last_run_date) -> DataFrame:
    """How many of each month's incidents were known at the end of that month
    and of every later one, up to the month of ``last_run_date``.

    Incidents are counted by their two months first; only these few counts are
    filled up with months that brought none and summed over time.
    """
    month = lambda day: F.trunc(day, "month")
    counts = _first_reports(refined_rows).groupBy(
        month("published_date").alias("published_month"), month("first_run_date").alias("seen")
    ).agg(F.count(F.lit(1)).alias("n")).withColumn("as_of_month", F.greatest("seen", "published_month")).drop("seen")
    end = month(F.lit(last_run_date).cast("date"))
    none = counts.select("published_month").distinct().where(F.col("published_month") <= end).select(
        "published_month", F.lit(0).cast("bigint").alias("n"),
        F.explode(F.sequence("published_month", end, F.expr("interval 1 month"))).alias("as_of_month"),
    )
    known = counts.where(F.col("published_month") <= end).unionByName(none).groupBy("published_month", "as_of_month").agg(F.sum("n").alias("n"))
    months = Window.partitionBy("published_month")
    so_far = F.sum("n").over(months.orderBy("as_of_month"))
    return known.select("published_month", "as_of_month", so_far.alias("incidents"), (so_far / F.sum("n").over(months)).alias("share"))


def late_arrivals(refined_rows: DataFrame, min_lag_days: int = 2) -> DataFrame:
    lag = F.datediff("first_run_date", F.to_date("published_date"))
    return _first_reports(refined_rows).select(
        "traffic_report_id", "published_date", "first_run_date", lag.cast("int").alias("lag_days")
    ).where(F.col("lag_days") >= min_lag_days)


def snapshot_overcount_by_month(refined_rows: DataFrame) -> DataFrame:
    rows = refined_rows.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    out = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count_if(F.col("traffic_report_id").isNull()).alias("null_id_rows"),
        F.count_distinct("traffic_report_id").alias("distinct_ids"),
    )
    return out.withColumn("overcount", F.col("snapshot_rows") - F.col("null_id_rows") - F.col("distinct_ids"))


def reused_report_ids(refined_rows: DataFrame) -> DataFrame:
    rows = refined_rows.where(F.col("traffic_report_id").isNotNull())
    out = rows.groupBy("traffic_report_id").agg(
        F.count_distinct("published_date").alias("published_dates"),
        F.count_distinct("address").alias("addresses"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where((F.col("published_dates") > 1) | (F.col("addresses") > 1))


def incidents_by_road(state: DataFrame) -> DataFrame:
    """Incidents of each road, whether named alone, with a house number or in
    a crossing such as ``A ST / B ST``: incidents naming the road, those of them
    that name another road too, and the number of such other roads."""
    parts = F.transform(
        F.split(canonical_address(F.col("address")), " / "), lambda p: F.trim(F.regexp_replace(F.trim(p), "^[0-9]+ ", ""))
    )
    rows = state.select(F.array_distinct(F.filter(parts, lambda p: p != "")).alias("roads"))
    named = rows.select("roads", F.explode("roads").alias("road"))
    counts = named.groupBy("road").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.size("roads") > 1).alias("at_crossings")
    )
    crossed = named.select("road", F.explode(F.array_except("roads", F.array("road"))).alias("other")).groupBy("road").agg(
        F.count_distinct("other").alias("n")
    )
    return counts.join(crossed, "road", "left").select(
        "road", "incidents", "at_crossings", F.coalesce("n", F.lit(0)).cast("bigint").alias("crossing_roads")
    )
