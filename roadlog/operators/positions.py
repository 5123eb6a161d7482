"""Map positions for incidents whose own coordinates are missing or impossible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.functions import canonical_address
from roadlog.operators.profiles import location_point
from roadlog.operators.refine import REFINED_COLUMNS, refine
from roadlog.operators.reports import SERVICE_AREA, in_area, outlier_reason
from roadlog.operators.state import ORDER, latest_by_id
from roadlog.sources import feed as rawfeed


def repaired_positions(feed: DataFrame, area=SERVICE_AREA) -> DataFrame:
    """``(traffic_report_id, latitude, longitude, source)`` for every incident
    of the current state.

    ``source`` tells where the position comes from: the incident's own
    coordinates (``reported``), its record's location point (``point``), the
    mean of the reported positions at the same address (``address``), or
    nowhere (``none``, both null). The means are one row per address, so a busy
    address is only the large side of a join.
    """
    rows = refine(rawfeed.snapshot_records(feed), keep=[*ORDER, "location"])
    latest = latest_by_id(rows, payload=[*REFINED_COLUMNS, "location"], count_as=None)
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    point_lon, point_lat = location_point(F.col("location"))
    placed = latest.select(
        "traffic_report_id",
        canonical_address(F.col("address")).alias("place"),
        F.when(outlier_reason(lat, lon, area).isNull(), F.struct(lat.alias("lat"), lon.alias("lon"))).alias("reported"),
        F.when(in_area(point_lat, point_lon, area), F.struct(point_lat.alias("lat"), point_lon.alias("lon"))).alias("point"),
    )
    means = placed.where("place is not null and reported is not null").groupBy("place").agg(
        F.struct(F.avg("reported.lat").alias("lat"), F.avg("reported.lon").alias("lon")).alias("address")
    )
    sources = ("reported", "point", "address")
    best = F.coalesce(*sources)
    name = F.coalesce(*[F.when(F.col(s).isNotNull(), s) for s in sources], F.lit("none"))
    return placed.join(means, "place", "left").select(
        "traffic_report_id", best["lat"].alias("latitude"), best["lon"].alias("longitude"), name.alias("source")
    )
