"""The daily job and its set-oriented backfill.

For each run date the job reads the date's snapshot (each file at its latest
landing), refuses it when a line is malformed or a raw field is lost, writes
the refined snapshot (replacing only that date), evaluates the rule suite on
the refined rows read back from the refined layer, stores the results, and
publishes the warehouse table when every check passes.

Many run dates are processed together in chunks: one scan, one refine write,
one validation pass and one report write per chunk, each grouped by run date,
instead of a loop of small jobs per date. Reports are stored per chunk in
ascending date order, so a stopped backfill resumes at the first run date
without a report, and every write replaces its own partitions, so nothing is
stored twice after a restart.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlog.operators import quality, warehouse
from roadlog.operators.refine import REFINED_COLUMNS, refine
from roadlog.sources import feed as rawfeed
from roadlog.sources import pages as api
from roadlog.sources.layers import layer_path, path_exists, read_layer, write_clustered, write_partitions

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("rules_failed", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("published_rows", T.LongType()),
    ]
)
FETCH_FAILED = "fetch_failed"
SCAN_FAILED = "scan_failed"
EMPTY_INPUT = "empty_input"
GATE_FAILED = "gate_failed"
PUBLISH_REFUSED = "publish_refused"
PUBLISHED = "published"

SUITE = "traffic_incidents"


class RunFailed(RuntimeError):
    """A run date ended without publishing; carries its report row."""

    def __init__(self, report):
        self.report = report
        super().__init__(f"run {report['run_date']} ended with {report['outcome']}")


class Layout:
    """Where a job keeps its layers under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw"
        self.refined = "refined"
        self.history = f"{self.root}/validation_history"
        self.reports = f"{self.root}/reports"
        self.warehouse = f"{self.root}/warehouse/traffic_incidents_report"
        self.quarantine = f"{self.root}/quarantine"
        self.state = f"{self.root}/state"


def run_dates(feed: DataFrame) -> list[_dt.date]:
    """Distinct run dates in ascending order (one value per day of feed)."""
    return [r[0] for r in feed.select("run_date").distinct().orderBy("run_date").collect()]


def snapshot_stats(lines: DataFrame) -> DataFrame:
    """Per run date, in one pass over the snapshot lines without exploding
    them: lines, malformed lines, records and, per raw field, the records
    holding a non-null value."""
    lines = lines.select("run_date", rawfeed.parse_line(F.col("body")).alias("_recs"), rawfeed.is_blank(F.col("body")).alias("_blank"))
    recs, blank = F.col("_recs"), F.col("_blank")
    good = (~blank) & recs.isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if((~blank) & recs.isNull()).alias("malformed_lines"),
        F.sum(F.when(good, F.size(recs)).otherwise(0)).cast("bigint").alias("records"),
    ]
    for f in rawfeed.RAW_FIELDS:
        held = F.size(F.filter(recs, lambda x: x[f].isNotNull()))
        aggs.append(F.sum(F.when(good, held).otherwise(0)).cast("bigint").alias(f"_held_{f}"))
    return lines.groupBy("run_date").agg(*aggs)


def _outcomes(stats_rows, results_rows):
    """Decide each run date's outcome from its stats and rule results."""
    by_date = {r["run_date"]: r for r in results_rows}
    reports = []
    for s in stats_rows:
        d = s["run_date"]
        rep = {"run_date": d, "lines": int(s["lines"]), "records": int(s["records"]),
               "rules_failed": None, "published_rows": 0}
        lost = [f for f in rawfeed.RAW_FIELDS if int(s[f"_held_{f}"]) == 0]
        if int(s["malformed_lines"]) > 0:
            rep["records"] = None
            rep["outcome"] = SCAN_FAILED
        elif rep["records"] == 0 or lost:
            rep["outcome"] = EMPTY_INPUT
        else:
            res = by_date[d]
            rep["rules_failed"] = int(res["rules_failed"])
            if rep["rules_failed"] > 0:
                rep["outcome"] = GATE_FAILED
            elif int(res["rows_with_null"]) > 0:
                rep["outcome"] = PUBLISH_REFUSED
            else:
                rep["outcome"] = PUBLISHED
                rep["published_rows"] = int(res["rows"])
        reports.append(rep)
    return reports


def process_chunk(spark: SparkSession, feed: DataFrame, rules, layout: Layout,
                  dates: list, run_id: str) -> list[dict]:
    """Run the daily job for ``dates`` together; returns one report per date.

    Stage order per date is that of the daily job. Every published date is
    written to the warehouse and counted there; the last one is the table that
    a date-by-date run leaves behind.
    """
    date_lit = [F.lit(d).cast("date") for d in dates]
    chunk = feed.where(F.col("run_date").isin(*date_lit))
    lines = rawfeed.snapshot_lines(chunk)
    stats = snapshot_stats(lines).collect()

    eligible = []
    for s in stats:
        lost = any(int(s[f"_held_{f}"]) == 0 for f in rawfeed.RAW_FIELDS)
        if int(s["malformed_lines"]) == 0 and int(s["records"]) > 0 and not lost:
            eligible.append(s["run_date"])

    results_rows = []
    if eligible:
        elig_lit = [F.lit(d).cast("date") for d in eligible]
        kept = spark.createDataFrame([(d,) for d in eligible], "run_date date")
        recs = rawfeed.parse_lines(rawfeed.snapshot_lines_by_date(chunk, only=kept))
        write_clustered(refine(recs, keep=["run_date"]), layer_path(layout.root, layout.refined), ["run_date"])
        refined = read_layer(spark, layout.root, layout.refined).where(
            F.col("run_date").isin(*elig_lit)
        )
        any_null = F.lit(False)
        for c in REFINED_COLUMNS:
            any_null = any_null | F.col(c).isNull()
        results = quality.validate(
            refined, rules, group_by=["run_date"],
            extra_aggs=[F.count_if(any_null).alias("rows_with_null"), F.count(F.lit(1)).alias("rows")],
        ).checkpoint()
        quality.record_history(results.drop("rows_with_null", "rows"), layout.history, run_id, SUITE)
        results_rows = results.groupBy("run_date").agg(
            F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("rules_failed"),
            F.first("rows").alias("rows"),
            F.first("rows_with_null").alias("rows_with_null"),
        ).collect()

    reports = _outcomes(stats, results_rows)
    published = {r["run_date"]: r for r in reports if r["outcome"] == PUBLISHED}
    if published:
        rows = read_layer(spark, layout.root, layout.refined).where(F.col("run_date").isin(*map(F.lit, published)))
        stored = warehouse.publish_in_turn(rows, layout.warehouse)
        for d, report in published.items():
            if stored.get(d) != report["published_rows"]:
                raise warehouse.PublishCountMismatch(f"{d}: stored {stored.get(d)} rows, input had {report['published_rows']}")
    report_df = spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA) for r in reports], REPORT_SCHEMA)
    write_partitions(report_df, layout.reports, ["run_date"], cluster=False)
    return reports


def stored_reports(spark: SparkSession, layout: Layout) -> DataFrame | None:
    if not path_exists(spark, layout.reports):
        return None
    return spark.read.schema(REPORT_SCHEMA).parquet(layout.reports).select(*REPORT_SCHEMA.fieldNames())


def _stable_run_id(spark: SparkSession, layout: Layout) -> str:
    """One run id per backfill, kept under its root so a restart reuses it."""
    path = f"{layout.root}/_run_id"
    if path_exists(spark, path):
        return spark.read.text(path).first()[0]
    rid = f"backfill-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(rid,)], "value string").coalesce(1).write.text(path)
    return rid


def backfill(spark: SparkSession, feed: DataFrame, rules, root: str, chunk_days: int = 366,
             stop_after_chunks: int | None = None) -> DataFrame:
    """Run the daily job for every run date in ascending order, resuming at
    the first run date without a stored report. Returns the stored reports.

    ``stop_after_chunks`` ends the run early, as a stop would, which lets a
    restart be exercised.
    """
    layout = Layout(root)
    run_id = _stable_run_id(spark, layout)
    dates = run_dates(feed)
    done = stored_reports(spark, layout)
    if done is not None:
        reported = {r[0] for r in done.select("run_date").collect()}
        first_missing = next((d for d in dates if d not in reported), None)
        dates = [] if first_missing is None else [d for d in dates if d >= first_missing]
    for i in range(0, len(dates), chunk_days):
        if stop_after_chunks is not None and i // chunk_days >= stop_after_chunks:
            break
        process_chunk(spark, feed, rules, layout, dates[i:i + chunk_days], run_id)
    return stored_reports(spark, layout)


def _store_unread(spark: SparkSession, layout: Layout, outcomes: dict) -> list[dict]:
    """Store and return reports of run dates that had no lines to process."""
    reports = [{"run_date": d, "lines": 0, "records": 0, "rules_failed": None, "outcome": o, "published_rows": 0} for d, o in outcomes.items()]
    if reports:
        df = spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA) for r in reports], REPORT_SCHEMA)
        write_partitions(df, layout.reports, ["run_date"], cluster=False)
    return reports


def feed_to_warehouse(spark: SparkSession, pages: DataFrame, rules, root: str, first=None, last=None, chunk_days: int = 366) -> list[dict]:
    """The whole daily job from fetched pages, for each run date from ``first``
    to ``last`` (by default all of ``pages``), in ascending order.

    Complete pulls are landed under ``<root>/raw``. A run date with an incomplete
    pull ends there, as ``fetch_failed``. All others are refined from the landed
    files, validated and published as in :func:`daily_run`. Run dates that fail do
    not stop later ones. Running a date again replaces what it landed, refined
    and reported. Returns a report for each run date, with its number of
    ``pulls`` and the ``records`` landed for it.
    """
    layout, run_id = Layout(root), f"run-{uuid.uuid4().hex[:12]}"
    if first is not None:
        pages = pages.where(F.col("run_date") >= F.lit(str(first)).cast("date"))
    if last is not None:
        pages = pages.where(F.col("run_date") <= F.lit(str(last)).cast("date"))
    api.extract(pages, layout.raw)
    landed = F.when(F.col("complete"), F.least("records", F.lit(api.RECORD_CAP))).otherwise(0)
    fetched = api.pull_status(pages).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("pulls"), F.bool_and("complete").alias("complete"), F.sum(landed).alias("records")
    ).orderBy("run_date").collect()
    whole = [f.run_date for f in fetched if f.complete]
    reports = []
    for i in range(0, len(whole), chunk_days):
        dates = whole[i:i + chunk_days]
        reports += process_chunk(spark, api.read_landed(spark, layout.raw, dates), rules, layout, dates, run_id)
    of = {r["run_date"]: r for r in reports}
    unread = {f.run_date: EMPTY_INPUT if f.complete else FETCH_FAILED for f in fetched if f.run_date not in of}
    of |= {r["run_date"]: r for r in _store_unread(spark, layout, unread)}
    return [{**of[f.run_date], "pulls": f.pulls, "records": f.records} for f in fetched]


def daily_run(spark: SparkSession, feed: DataFrame, rules, root: str, run_date,
              raise_on_failure: bool = True) -> dict:
    """Run one run date end to end and return its report. Any outcome but
    ``published`` raises :class:`RunFailed` after the report and history are
    stored, unless ``raise_on_failure`` is false."""
    layout = Layout(root)
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    run_date = _dt.date.fromisoformat(str(run_date))
    reports = process_chunk(spark, feed, rules, layout, [run_date], run_id) or _store_unread(spark, layout, {run_date: EMPTY_INPUT})
    rep = reports[0]
    if raise_on_failure and rep["outcome"] != PUBLISHED:
        raise RunFailed(rep)
    return rep
