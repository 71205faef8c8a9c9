"""Counting distinct listeners from summaries that can be merged.

A summary is a HyperLogLog sketch of a few kilobytes. It is stored for each delivery, so that the listeners of any set
of deliveries can be counted together without reading their lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.session import materialize

SKETCH_BITS = 14  # standard error of about 0.8 per cent, 16 KB at most


def summarise(rows: DataFrame, key: str, who: str) -> DataFrame:
    """``key, sketch``: one summary of the distinct non-null ``who`` for each ``key``."""
    return rows.groupBy(key).agg(F.hll_sketch_agg(who, SKETCH_BITS).alias("sketch"))


def _estimate(sketch: Column) -> Column:
    """The distinct count. Fresh and merged sketches are estimated in two ways, so every one is merged, if only with itself."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def reach(summaries: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """``key, reached, reached_so_far``: the distinct count of each key, and of all keys up to it in ascending order.

    Several summaries of one key are merged first. The running count is taken within ranges of keys and set off by the
    merged ranges before, so no task sees all summaries.
    """
    merged = summaries.groupBy(key).agg(F.hll_union_agg("sketch").alias("sketch"))
    parts = parts or int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # range bounds are sampled, so the ranges are fixed before they are read twice
    ranged = materialize(merged.repartitionByRange(parts, key).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    before = ranged.groupBy("part").agg(F.hll_union_agg("sketch").alias("sketch")).select(
        "part", F.when(F.count("sketch").over(earlier) > 0, F.hll_union_agg("sketch").over(earlier)).alias("before"))
    own = F.hll_union_agg("sketch").over(Window.partitionBy("part").orderBy(key))
    so_far = F.when(F.col("before").isNull(), F.col("own")).otherwise(F.hll_union("before", "own"))
    return ranged.withColumn("own", own).join(before, "part").select(
        key, _estimate(F.col("sketch")).alias("reached"), _estimate(so_far).alias("reached_so_far"))
