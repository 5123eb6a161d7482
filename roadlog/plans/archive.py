"""An archive of the daily snapshots that stores each distinct line once.

Daily pulls overlap, so most lines of a snapshot stood in earlier ones already.
The archive has two parts: ``lines`` holds every distinct line under its SHA-256
digest, and ``places``, partitioned by run date, holds where each snapshot line
stood and its digest. Any run date's snapshot comes back from the two by a join.

Folding in run dates first adds the lines that the archive does not have, and
then replaces the places of these run dates alone. A fold that stops in between
leaves lines without a place, which no result shows, and can be run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.sources import feed as rawfeed
from roadlog.sources.layers import layer_path, list_subdirs, read_layer, write_run_date, write_snapshot

LINES = "digest binary, body string"
PLACES = "digest binary, file_path string, line_no bigint, landed_at timestamp, run_date date"


def fold_in(spark: SparkSession, feed: DataFrame, root: str, run_dates: Sequence | None = None) -> None:
    """Add the snapshots of ``run_dates`` (all by default) to the archive under
    ``root``, or replace what it holds for them. The feed is only read.

    The digests of the archive are compared by an anti-join; one line that
    stands in the snapshots over and over is cut to one row before the shuffle.
    """
    if run_dates is not None:
        feed = feed.where(F.col("run_date").isin([F.lit(str(d)).cast("date") for d in run_dates]))
    placed = rawfeed.snapshot_lines_in_place(feed).withColumn("digest", F.unhex(F.sha2("body", 256)))
    known = read_layer(spark, root, "lines", LINES).select("digest")
    fresh = placed.select("digest", "body").join(known, "digest", "left_anti").groupBy("digest").agg(F.min("body").alias("body"))
    fresh.write.mode("append").parquet(layer_path(root, "lines"))
    places = placed.select("digest", "file_path", "line_no", "landed_at", "run_date")
    write_snapshot(places, root, "places")
    if run_dates is not None:
        held = {f"run_date={d}" for d in run_dates} & set(list_subdirs(spark, layer_path(root, "places")))
        filled = {f"run_date={r.run_date}" for r in placed.select("run_date").distinct().collect()}
        for gone in held - filled:
            write_run_date(places.limit(0), root, "places", gone.removeprefix("run_date="))


def restore(spark: SparkSession, root: str, run_date) -> DataFrame:
    """A run date's snapshot lines, from the archive alone."""
    places = read_layer(spark, root, "places", PLACES).where(F.col("run_date") == F.lit(str(run_date)).cast("date"))
    return places.join(_lines(spark, root), "digest").select("run_date", "file_path", "line_no", "landed_at", "body")


def contents(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct line that some snapshot holds: the snapshot lines
    and run dates holding it, and the first and last of these run dates."""
    days = read_layer(spark, root, "places", PLACES).groupBy("digest", "run_date").agg(F.count(F.lit(1)).alias("n"))
    use = days.groupBy("digest").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).cast("int").alias("run_dates"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"),
    )
    return _lines(spark, root).join(use, "digest").drop("digest")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored lines. Two folds at the same time, or a fold whose tasks were
    repeated after its output was written, may have stored a line twice."""
    return read_layer(spark, root, "lines", LINES).dropDuplicates(["digest"])
