"""Incident state across daily snapshots.

Each day's snapshot is a full pull, so an incident appears on many run dates.
The latest state of an id is its row with the greatest
``(run_date, landed_at, line_no, element_no)``. It is found with a grouped
``max`` over a struct whose leading fields are that order: a plain
aggregation, combined map-side, so a hot id costs one partial row per task
rather than a whole partition in one task, as a window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.operators.refine import REFINED_COLUMNS, refine
from roadlog.sources import feed as rawfeed

ORDER = ["run_date", "landed_at", "line_no", "element_no"]
STATE_COLUMNS = REFINED_COLUMNS + ["last_run_date", "appearances"]
#: The fields that make up a state for the change history.
STATE_FIELDS = [
    "traffic_report_status",
    "traffic_report_status_date_time",
    "issue_reported",
    "address",
    "latitude",
    "longitude",
    "published_date",
]


def refined_snapshot_rows(feed: DataFrame) -> DataFrame:
    """Refined rows of every run date's snapshot, malformed lines ignored,
    with run_date and the record identity kept."""
    recs = rawfeed.snapshot_records(feed)
    return refine(recs, keep=["run_date", "file_path", "landed_at", "line_no", "element_no"])


def latest_by_id(rows: DataFrame, key="traffic_report_id", order=ORDER, payload=REFINED_COLUMNS,
                 count_as: str | None = "appearances") -> DataFrame:
    """One row per non-null ``key``: the payload of its row with the greatest
    ``order``, plus the row count when ``count_as`` is given."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in payload if c not in keys]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_l")
    aggs = [latest] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    g = rows.where(F.col(keys[-1]).isNotNull()).groupBy(*keys).agg(*aggs)
    return g.select(*keys, *[F.col("_l")[c].alias(c) for c in order + payload], *([count_as] if count_as else []))


def current_state(feed: DataFrame) -> DataFrame:
    """Latest known state of every incident: the 10 refined columns,
    last_run_date and appearances (refined rows carrying the id)."""
    latest = latest_by_id(refined_snapshot_rows(feed))
    return latest.select(*REFINED_COLUMNS, F.col("run_date").alias("last_run_date"), "appearances")


def _same(a, b):
    """Null-safe equality where NaN equals NaN (Spark's float semantics)."""
    return a.eqNullSafe(b)


def status_history(feed: DataFrame) -> DataFrame:
    """Every distinct consecutive state of each incident with its validity.

    Rows that repeat the state before them are dropped within each run date
    first, and then across run dates. An id with very many rows is thereby
    sorted in as many parts as it has run dates.
    """
    from pyspark.sql.window import Window

    changed = refined_snapshot_rows(feed).where(F.col("traffic_report_id").isNotNull()).withColumn("_state", F.struct(*STATE_FIELDS))
    for keys in (["traffic_report_id", "run_date"], ["traffic_report_id"]):
        before = F.lag("_state").over(Window.partitionBy(*keys).orderBy(*ORDER))
        changed = changed.withColumn("_repeats", _same(F.col("_state"), before)).where(~F.col("_repeats"))
    w = Window.partitionBy("traffic_report_id").orderBy(*ORDER)
    versions = changed.select(
        "traffic_report_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        *[F.col(c) for c in STATE_FIELDS],
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(w).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(
        "traffic_report_id", "version_no", *STATE_FIELDS, "valid_from", "valid_to", "is_current"
    )


def snapshot_diff(feed: DataFrame) -> DataFrame:
    """Classify each run date's ids against the previous run date's.

    Rather than a full outer join of consecutive days, each day's rows are
    tagged as ``current`` for their own date and ``previous`` for the next run
    date, unioned and grouped by (run_date, id); the grouping combines
    map-side, so a backlog day costs no single oversized task.
    """
    rows = refined_snapshot_rows(feed)
    daily = latest_by_id(rows, key=["run_date", "traffic_report_id"], order=["landed_at", "line_no", "element_no"],
                         count_as=None)
    value = F.struct(*[F.col(c) for c in REFINED_COLUMNS if c != "traffic_report_id"])
    dates = rawfeed.landings(feed).select("run_date").distinct()
    from pyspark.sql.window import Window

    nxt = dates.withColumn("next_run_date", F.lead("run_date").over(Window.orderBy("run_date")))
    day = daily.select("run_date", "traffic_report_id", value.alias("v"))
    cur = day.select("run_date", "traffic_report_id", F.col("v").alias("cur"), F.lit(None).cast(day.schema["v"].dataType).alias("prev"))
    prev = day.join(nxt, "run_date").where(F.col("next_run_date").isNotNull()).select(
        F.col("next_run_date").alias("run_date"), "traffic_report_id",
        F.lit(None).cast(day.schema["v"].dataType).alias("cur"), F.col("v").alias("prev"),
    )
    both = cur.unionByName(prev).groupBy("run_date", "traffic_report_id").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev")
    )
    prev_date = nxt.select(F.col("next_run_date").alias("run_date"), F.col("run_date").alias("previous_run_date"))
    # The earliest run date has no previous date, so the inner join drops it.
    out = both.join(prev_date, "run_date")
    change = (
        F.when(F.col("prev").isNull(), "new")
        .when(F.col("cur").isNull(), "dropped")
        .when(_same(F.col("cur"), F.col("prev")), "unchanged")
        .otherwise("changed")
    )
    return out.select("run_date", "previous_run_date", "traffic_report_id", change.alias("change"))


def first_last_seen(feed: DataFrame) -> DataFrame:
    recs = rawfeed.snapshot_records(feed).where(F.col("traffic_report_id").isNotNull())
    return recs.groupBy("traffic_report_id").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count_distinct("run_date").cast("int").alias("run_dates"),
        F.count(F.lit(1)).alias("records"),
    )


def merge_state(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert refined rows (with run_date and record identity) into a state
    table keyed by report id. The later row by run date, landing, line and
    element wins, so merging is order-independent and merging the same run
    date twice is harmless when the caller skips dates already merged."""
    fresh = latest_by_id(rows).withColumnRenamed("run_date", "last_run_date").withColumnRenamed(
        "appearances", "_n"
    )
    fresh = fresh.select(*REFINED_COLUMNS, "last_run_date", F.col("landed_at").alias("_landed_at"),
                         F.col("line_no").alias("_line_no"), F.col("element_no").alias("_element_no"), "_n")
    if state is None:
        merged = fresh
    else:
        merged = state.unionByName(fresh)
    order = ["last_run_date", "_landed_at", "_line_no", "_element_no"]
    payload = [c for c in REFINED_COLUMNS if c != "traffic_report_id"]
    g = merged.groupBy("traffic_report_id").agg(
        F.max(F.struct(*order, *payload)).alias("_l"), F.sum("_n").alias("_n")
    )
    return g.select("traffic_report_id", *[F.col("_l")[c].alias(c) for c in payload + order], "_n")
