"""Events that follow an earlier event nearby: an as-of join over time and place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.operators.grouping import EARTH_RADIUS_M, haversine_m


def preceding_events(events: DataFrame, after_minutes: float = 20, within_minutes: float = 120, max_metres: float = 1_000) -> DataFrame:
    """The latest earlier event near each event, if there is one.

    ``events`` has id, at (timestamp), lat and lon (double). An event precedes
    another if it lies more than ``after_minutes`` and at most
    ``within_minutes`` before it and at most ``max_metres`` away. Returns id,
    primary_id (on a tie the smallest id), minutes_after and distance_m. Null
    ids, times or positions match nothing.

    Events that share time and place exactly are answered together, and only
    the smallest id of them can be a primary. Candidates come from an equi-join
    on time slots and on cubes around the Earth's surface, twice as wide as the
    reach, so that an event looks into two cubes along each axis, at the poles
    and the date line too. The latest candidate is a grouped minimum, combined
    before the shuffle.
    """
    points = events.where("id is not null and at is not null and lat is not null and lon is not null").select(
        "id", F.unix_micros("at").alias("us"), "lat", "lon"
    )
    spots = points.groupBy("us", "lat", "lon").agg(F.min("id").alias("primary_id"))
    longest, shortest = int(within_minutes * 60_000_000), int(after_minutes * 60_000_000)
    reach = 2 * math.sin(max_metres / (2 * EARTH_RADIUS_M)) * 1.001
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cell = lambda place: F.floor(place / (2 * reach))
    earlier = spots.select(
        F.floor(F.col("us") / longest).alias("slot"), *[cell(a).alias(n) for n, a in axes.items()],
        F.col("us").alias("us0"), F.col("lat").alias("lat0"), F.col("lon").alias("lon0"), "primary_id",
    )
    later = spots.select("us", "lat", "lon", F.explode(F.sequence(
        F.floor((F.col("us") - longest) / longest), F.floor((F.col("us") - shortest) / longest)
    )).alias("slot"))
    for name, place in axes.items():
        later = later.withColumn(name, F.explode(F.sequence(cell(place - reach), cell(place + reach))))
    apart = F.col("us") - F.col("us0")
    found = later.join(earlier, ["slot", *axes]).where((apart > shortest) & (apart <= longest)).withColumn(
        "distance_m", haversine_m(F.col("lat0"), F.col("lon0"), F.col("lat"), F.col("lon"))
    )
    latest = found.where(F.col("distance_m") <= max_metres).groupBy("us", "lat", "lon").agg(
        F.min(F.struct(apart.alias("apart"), "primary_id", "distance_m")).alias("latest")
    )
    return points.join(latest, ["us", "lat", "lon"]).select(
        "id", "latest.primary_id", (F.col("latest.apart") / 60_000_000).alias("minutes_after"), "latest.distance_m"
    )
