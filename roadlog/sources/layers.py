"""Dated layers on any Hadoop file system.

A layer is a folder of Parquet (or JSON Lines) data partitioned by run date,
``<root>/<layer>/run_date=YYYY-MM-DD/``. Writing one run date replaces only
that date's partition (dynamic partition overwrite), so reruns are idempotent
and other days are untouched. Readers select dates by partition filter, which
Spark prunes before listing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def layer_path(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}"


def cluster_by_partition(df: DataFrame, partition_by) -> DataFrame:
    """Range-partition rows by the partition columns, then by a hash of the
    whole row. Each task then writes files for a short run of partitions
    (few files per partition folder), and a partition holding a large share
    of the rows (a backlog day) is still split over many tasks."""
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(*[F.col(c) for c in partition_by], spread)


def write_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet", cluster: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df``. Small inputs (reports, rule results) pass
    ``cluster=False`` and are written from one task."""
    write_clustered(cluster_by_partition(df, partition_by) if cluster else df.coalesce(1), path, partition_by, fmt)


def write_clustered(df: DataFrame, path: str, partition_by, fmt: str = "parquet") -> None:
    """:func:`write_partitions` for rows that went through
    :func:`cluster_by_partition` before they were computed. Range partitioning
    runs its input twice, first for a sample: costly steps belong after it."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_snapshot(df: DataFrame, root: str, layer: str) -> None:
    """Write rows carrying ``run_date`` into the dated layer, replacing only
    the run dates present."""
    write_partitions(df, layer_path(root, layer), ["run_date"])


def write_run_date(df: DataFrame, root: str, layer: str, run_date) -> None:
    """Replace one run date's snapshot with the rows of ``df``, none included."""
    df.drop("run_date").write.mode("overwrite").parquet(f"{layer_path(root, layer)}/run_date={run_date}")


def read_layer(spark: SparkSession, root: str, layer: str, schema=None) -> DataFrame:
    """Read a whole dated layer; ``run_date`` comes from the folder names. With
    a schema (``run_date`` included) a layer that was never written is empty."""
    path = layer_path(root, layer)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, root: str, layer: str, run_date, schema) -> DataFrame:
    """One run date's snapshot, without the ``run_date`` column; empty if it
    was never written."""
    path = f"{layer_path(root, layer)}/run_date={run_date}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def find_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``(path, relative)`` of every file at any depth under ``root`` whose path
    relative to it starts with ``prefix``. Only the listing is read."""
    fs, hpath = _fs(spark, root)
    start = hpath.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString().rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    return files.select("path", F.substring("path", len(start) + 1, 1 << 20).alias("relative")).where(F.col("relative").startswith(prefix))


def move_to_day_folders(spark: SparkSession, path: str, target: str, name: str) -> None:
    """Move the run dates of a layer that this run has written to
    ``<target>/YYYYMMDD/<name>``. Fails if a run date is there already."""
    for folder in list_subdirs(spark, path):
        day = folder.removeprefix("run_date=").replace("-", "")
        fs, old = _fs(spark, f"{path}/{folder}")
        _, new = _fs(spark, f"{target}/{day}/{name}")
        fs.mkdirs(new.getParent())
        if fs.exists(new) or not fs.rename(old, new):
            raise FileExistsError(f"{new} cannot be written")
