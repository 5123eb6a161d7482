"""One-pass approximate aggregates with bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``),
* quantiles: Greenwald-Khanna summaries (``percentile_approx``),
* heavy hitters: frequent-items sketches (``approx_top_k``),
* distinct counts over ranges of days: stored sketches that merge
  (``hll_sketch_agg``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys, col: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``col`` values per group (relative standard error
    ``rsd``) and the exact row count."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(col, rsd).cast("double").alias("est_distinct"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles(df: DataFrame, key: str, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``col`` (each a
    value of the group, rank error about n / accuracy)."""
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(col, list(qs), accuracy).alias("_q")
    )
    names = ["p" + str(q).split(".")[1].ljust(2, "0")[:2] if q < 1 else "p100" for q in qs]
    return g.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``support`` of the non-null rows, with estimated
    counts, in one pass.

    Each task keeps a frequent-items sketch of about ``tracked`` keys, whatever
    the number of distinct ones. An estimate is off by at most
    ``3.5 / tracked`` of the rows; keys are reported from that much below
    ``support``, so none at ``support`` is missed.
    """
    slack = 3.5 / tracked
    most = min(tracked, int(1 / max(support - 2 * slack, 1 / tracked)) + 1)
    key = F.col(col).cast("string")
    found = df.where(key.isNotNull()).agg(F.call_function("approx_top_k", key, F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("n", F.inline("top")).where(F.col("count") >= (support - slack) * F.col("n")).select(
        F.col("item").alias(col), F.col("count").alias("est_count"), (F.col("count") / F.col("n")).alias("est_share")
    )


def daily_sketches(df: DataFrame, day: str, col: str, lg_k: int = 13) -> DataFrame:
    """``(day, sketch)``: the distinct values of ``col`` on each day as a sketch
    of at most about ``2 ** lg_k`` bytes; nulls do not count. The relative
    standard error is near ``0.8 / sqrt(2 ** lg_k)``: 0.9% by default."""
    return df.groupBy(day).agg(F.hll_sketch_agg(col, F.lit(lg_k)).alias("sketch"))


def rolling_distinct(sketches: DataFrame, days: DataFrame, day: str, windows=(7, 28, 365)) -> DataFrame:
    """Estimated distinct values over the ``window_days`` days that end with
    each of ``days``, from :func:`daily_sketches` alone. 0 where there are none.

    Every day's sketch is merged into aligned blocks of 2, 4, 8 and more days
    first. A window is put together from the few blocks that tile it, so that a
    year needs some 15 sketches instead of 365.
    """
    spans = [1 << i for i in range(max(windows).bit_length())]
    number = F.unix_date(day)
    blocks = None
    level = sketches.select(number.cast("bigint").alias("block"), "sketch")
    for span in spans:
        if span > 1:
            level = level.groupBy(F.floor(F.col("block") / 2).alias("block")).agg(F.hll_union_agg("sketch").alias("sketch"))
        level = level.checkpoint()
        named = level.select(F.lit(span).cast("bigint").alias("span"), "block", "sketch")
        blocks = named if blocks is None else blocks.unionByName(named)
    ends = days.select(day, F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days"))
    # A block of 2 * span days replaces its two halves wherever it fits whole.
    first, end = F.expr(f"unix_date({day}) - window_days + 1L"), F.expr(f"unix_date({day}) + 1L")
    tiles = []
    for span in spans:
        low, high = F.ceil(first / span), F.floor(end / span)
        fits = low < high
        left, right = F.when(fits & (F.pmod(low, F.lit(2)) == 1), low), F.when(fits & (F.pmod(high, F.lit(2)) == 1), high - 1)
        tiles += [F.struct(F.lit(span).cast("bigint").alias("span"), b.cast("bigint").alias("block")) for b in (left, right)]
    needed = ends.select(day, "window_days", F.explode(F.array_distinct(F.array(*tiles))).alias("tile")).where("tile.block is not null")
    found = needed.select(day, "window_days", "tile.span", "tile.block").join(blocks, ["span", "block"]).groupBy(day, "window_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("est_distinct")
    )
    return ends.join(found, [day, "window_days"], "left").fillna(0.0, ["est_distinct"])
