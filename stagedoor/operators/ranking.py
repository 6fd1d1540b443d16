"""Global ranks and dense positions without funnelling a table into one task.

``rank()`` over an unpartitioned window moves every row into a single
partition. The helpers here split the ordered domain into buckets instead,
number rows inside each bucket in parallel, and add the running total of the
buckets before it. Only the per-bucket totals, whose count is bounded by the
bucket count, are broadcast.

* ``rank_values`` ranks a frame by a non-negative integer count. It ranks the
  histogram of distinct counts, which has at most about ``sqrt(2 * total)``
  rows, and joins the ranks back. Buckets come from the bit length and leading
  bits of the count, so no pass over the data is needed to place them.
* ``dense_positions`` numbers rows 1..N by a unique key. Bucket bounds are
  quantiles of the key, taken from the frame or from a cheaper superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAD_BITS = 7


def _bucket_expr(value_name: str) -> Column:
    """Order-preserving bucket number of a non-negative long column, below 2**14."""
    bits = f"if({value_name} <= 0, 0, length(bin({value_name})))"
    shift = f"greatest({bits} - {_LEAD_BITS}, 0)"
    return F.expr(f"{bits} * 128 + shiftright({value_name}, {shift})")


def _before_in_order(frame: DataFrame, bucket: Column, order: Column, weight: Column) -> DataFrame:
    """Add ``_before``: total ``weight`` of rows earlier in (bucket, order); buckets ascend."""
    keyed = frame.withColumn("_b", bucket).withColumn("_w", weight)
    totals = keyed.groupBy("_b").agg(F.sum("_w").alias("_t"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_in", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    # offsets has one row per bucket, at most 2**14 rows, so broadcasting it is bounded.
    return (
        within.join(F.broadcast(offsets), "_b")
        .withColumn("_before", (F.col("_off") + F.col("_in")).cast("bigint"))
        .drop("_b", "_w", "_t", "_off", "_in")
    )


def rank_values(
    frame: DataFrame, value_col: str, out_col: str, *, descending: bool = True, dense: bool = False
) -> DataFrame:
    """Add ``out_col``: ``rank()`` (or ``dense_rank()``) of ``frame`` ordered by ``value_col``.

    ``value_col`` must be a non-NULL, non-negative integer. rank is 1 + the number
    of rows with a strictly better value; dense rank is 1 + the number of distinct
    strictly better values. Ties share a rank.
    """
    value = F.col(value_col).cast("bigint")
    hist = frame.groupBy(value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    bucket = _bucket_expr("_v")
    if descending:
        bucket, order = F.lit(1 << 14) - bucket, F.col("_v").desc()
    else:
        order = F.col("_v").asc()
    weight = F.lit(1).cast("bigint") if dense else F.col("_n")
    ranked = _before_in_order(hist, bucket, order, weight).select(
        "_v", (F.col("_before") + 1).cast("int").alias(out_col)
    )
    return frame.join(ranked, value == F.col("_v")).drop("_v")


def _quantile_bucket(key: Column, bounds: list[float]) -> Column:
    """Index of the first bound at or above ``key``, as a balanced comparison tree."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def rank_real(frame: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: ``rank()`` of ``frame`` by the real number ``value_col``, largest first; NULL has no rank.

    Equal values share a rank. Values are counted first, and quantiles deal the
    distinct ones to tasks.
    """
    parts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hist = frame.where(F.col(value_col).isNotNull()).groupBy(F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    bounds = sorted(set(frame.approxQuantile(value_col, [i / parts for i in range(1, parts)], 1 / (4 * parts)))) if parts > 1 else []
    ranked = _before_in_order(hist, -_quantile_bucket(F.col("_v"), bounds), F.col("_v").desc(), F.col("_n"))
    return frame.join(ranked.select("_v", (F.col("_before") + 1).cast("int").alias(out_col)),
                      F.col(value_col) == F.col("_v"), "left").drop("_v")


def dense_positions(
    frame: DataFrame,
    key_col: str,
    out_col: str,
    *,
    bounds_from: DataFrame | None = None,
    num_buckets: int | None = None,
    counted: Column | None = None,
    first_by: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: 1-based position of each row in ascending ``key_col`` order.

    ``key_col`` must be unique and non-NULL. Positions are 1..N without gaps and do
    not depend on partitioning. Bucket bounds are approximate quantiles of
    ``key_col`` in ``bounds_from`` (default ``frame``), which may be any superset
    of the keys; they only balance the work, the positions are exact.

    With ``first_by``, an expression of few distinct values, rows are ordered by it
    before ``key_col``. With ``counted``, only rows where it is true are numbered, 1..M among
    themselves; other rows get NULL.
    """
    spark = frame.sparkSession
    buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = bounds_from if bounds_from is not None else frame
    if buckets > 1:
        probes = [i / buckets for i in range(1, buckets)]
        bounds = sorted(set(source.approxQuantile(key_col, probes, 1.0 / (4 * buckets))))
    else:
        bounds = []
    key = F.col(key_col)
    bucket = _quantile_bucket(key, bounds) if bounds else F.lit(0)
    if first_by is not None:
        bucket = F.struct(first_by, bucket)
    if counted is None:
        placed = _before_in_order(frame, bucket, key.asc(), F.lit(1).cast("bigint"))
        return placed.withColumn(out_col, F.col("_before") + 1).drop("_before")
    flagged = frame.withColumn("_counted", F.coalesce(counted, F.lit(False)))
    weight = F.when(F.col("_counted"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    placed = _before_in_order(flagged, bucket, key.asc(), weight)
    return placed.withColumn(out_col, F.when(F.col("_counted"), F.col("_before") + 1)).drop("_before", "_counted")
