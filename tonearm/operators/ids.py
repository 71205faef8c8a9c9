"""Dense integer ids for string keys, assigned in key order without a single-task sort.

A global ``row_number()`` window runs in one task and ``StringIndexer`` collects every
key on the driver, so neither survives a catalogue of hundreds of millions of keys.
Instead the distinct keys are range-partitioned and sorted inside each partition; each
key's id is its position in its partition plus the number of keys in all earlier
partitions. Range bounds are sampled, so the partitioned keys are checkpointed before
the positions are read: a recomputation after a lost executor then reuses the same
bounds and ids stay stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition row number here


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of one key column (partial aggregation before the shuffle)."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def dense_ids(df: DataFrame, key: str, id_col: str, num_partitions: int | None = None, id_type: str = "int") -> DataFrame:
    """Map each distinct ``key`` one-to-one onto 0..n-1 in ascending code-point order.

    Returns ``key, id_col``, of ``id_type`` int or long. The result is materialised, so later joins read a
    fixed dictionary.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        distinct_keys(df, key)
        .repartitionByRange(parts, F.col(key))
        .sortWithinPartitions(key)
        .select(
            key,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    ranged = materialize(ranged)
    local_pos = F.col("_mono").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One row per partition: a bounded table, so the running sum needs no key.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + local_pos).cast(id_type).alias(id_col)
    )


def further_ids(known: DataFrame, df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Ids for the keys of ``df`` that ``known`` (``key, id_col``) lacks, numbered on from its size."""
    new = dense_ids(df.join(known, key, "left_anti"), key, id_col)
    return new.withColumn(id_col, (F.col(id_col) + known.count()).cast("int"))
