"""Grouping incidents by place and time.

* :func:`near_duplicate_groups` links reports of the same kind that are close
  in time and place and returns the connected components of those links.
  Candidate pairs come from an equi-join on a space-time grid (each row meets
  only rows of its own cell and those near its border), never from a cross join.
* :func:`hotspot_clusters` clusters locations with Spark ML's k-means.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.operators.components import connected_components

EARTH_RADIUS_M = 6_371_008.8
#: Width of a grid cell in reaches. Wider cells need fewer copies of the points
#: near their borders, but compare more points with each other.
CELL_REACHES = 3


def haversine_m(lat1, lon1, lat2, lon2, radius=EARTH_RADIUS_M):
    """Great-circle distance in metres between points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def on_grid(points: DataFrame, key: str, time_col: str, max_seconds: float, max_metres: float) -> tuple[DataFrame, DataFrame]:
    """Points under the grid cell they lie in, and copies of them under every
    cell that holds a spot within reach of them, at the same time or later.

    Cells are ``CELL_REACHES`` times as wide as ``max_seconds`` and
    ``max_metres``, so most points are copied to few cells. In degrees of
    longitude they widen towards the poles, each row of cells by itself.
    """
    span = int(max_seconds * 1_000_000)
    reach = math.degrees(max_metres / EARTH_RADIUS_M) * 1.001
    long, tall = CELL_REACHES * span, CELL_REACHES * reach

    def reach_lon(row):
        far = F.greatest(F.abs(row), F.abs(row + 1)) * tall + reach
        return F.lit(reach) / F.greatest(F.cos(F.radians(far)), F.lit(0.01))

    def cells(low, high):
        return F.explode(F.sequence(F.floor(low), F.floor(high)))

    p = points.select("id", F.col(key).alias("_k"), F.unix_micros(time_col).alias("_t"), "lat", "lon")
    time, lat, lon = F.col("_t"), F.col("lat"), F.col("lon")
    row = F.floor(lat / tall)
    home = p.select("*", F.xxhash64(F.floor(time / long), row, F.floor(lon / (reach_lon(row) * CELL_REACHES))).alias("_cell"))
    near = reach_lon(F.col("_row"))
    wide = near * CELL_REACHES
    copies = (
        p.withColumn("_row", cells((lat - reach) / tall, (lat + reach) / tall))
        .withColumn("_column", cells((lon - near) / wide, (lon + near) / wide))
        .withColumn("_time", cells(time / long, (time + span) / long))
    )
    return home, copies.select(*p.columns, F.xxhash64("_time", "_row", "_column").alias("_cell"))


def proximity_links(points: DataFrame, key: str, time_col: str, max_seconds: float, max_metres: float) -> DataFrame:
    """Undirected links ``(src, dst)`` with ``src < dst`` between points of
    the same ``key`` whose times differ by at most ``max_seconds`` and whose
    distance is at most ``max_metres``.

    ``points`` has id, key, time_col (timestamp), lat and lon (double). Each
    point is joined with the copies of earlier ones in its grid cell only.
    """
    home, copies = on_grid(points, key, time_col, max_seconds, max_metres)
    earlier = copies.select("_k", "_cell", F.col("id").alias("id2"), F.col("_t").alias("_t2"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    pairs = home.join(earlier, ["_k", "_cell"]).where(F.col("id") != F.col("id2"))
    close = (F.col("_t") - F.col("_t2")).between(0, int(max_seconds * 1_000_000)) & (
        haversine_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= max_metres
    )
    return pairs.where(close).select(
        F.least("id", "id2").alias("src"), F.greatest("id", "id2").alias("dst")
    ).distinct()


def near_duplicate_groups(points: DataFrame, max_minutes: float = 20, max_metres: float = 150) -> DataFrame:
    """Report ids in groups of two or more, with the group's smallest id and
    its size. ``points``: traffic_report_id, issue, published_date, lat, lon."""
    pts = points.select(F.col("traffic_report_id").alias("id"), "issue", "published_date", "lat", "lon")
    links = proximity_links(pts, "issue", "published_date", max_minutes * 60, max_metres)
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("traffic_report_id"), F.col("component").alias("group_id"), "group_size"
    )


def hotspot_clusters(points: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster (lat, lon) points with k-means (k-means|| start, Lloyd
    refinement). One row per cluster: centre, incidents, share of all points
    and mean distance to the centre in metres."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(vec)
    centres = model.clusterCenters()
    spark = points.sparkSession
    cdf = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)], "cluster_id int, center_lat double, center_lon double"
    )
    assigned = model.transform(vec).select("cluster_id", "lat", "lon").join(F.broadcast(cdf), "cluster_id")
    total = points.agg(F.count(F.lit(1))).scalar()
    out = assigned.groupBy("cluster_id", "center_lat", "center_lon").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg(haversine_m(F.col("lat"), F.col("lon"), F.col("center_lat"), F.col("center_lon"))).alias("mean_distance_m"),
    )
    return out.withColumn("share", F.col("incidents") / total).select(
        "cluster_id", "center_lat", "center_lon", "incidents", "share", "mean_distance_m"
    )
