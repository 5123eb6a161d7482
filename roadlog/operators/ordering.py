"""The first N rows of a DataFrame in a total order, without one task
holding every candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_n(df: DataFrame, order, n: int) -> tuple[DataFrame, bool]:
    """``(rows, cut)``: the first ``n`` rows of ``df`` by ``order`` and whether
    rows were cut off.

    When everything fits no sort is needed. Otherwise the rows are
    range-partitioned and sorted by a distributed sort, checkpointed, counted
    per partition, and each partition keeps the rows that fall before the
    cut-off given by the partition offsets (a small table, one row per
    partition).
    """
    total = df.count()
    if total <= n:
        return df, False
    sorted_ = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    ).checkpoint()
    sizes = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    ranked = sorted_.join(F.broadcast(offsets), "_pid").withColumn(
        "_rank", F.col("_offset") + (F.col("_pos") - F.col("_first"))
    )
    return ranked.where(F.col("_rank") < n).drop("_pid", "_pos", "_n", "_first", "_offset", "_rank"), True
