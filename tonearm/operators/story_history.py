"""Steps over a story feed's history: earlier snapshots, windows of time and overlapping pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_snapshots(snapshots: DataFrame, key: str, at: str, tie: str, values: list[str]) -> DataFrame:
    """Add ``previous``: the newest row of the same ``key`` whose time ``at`` is strictly earlier.

    A backward as-of join of the table with itself in one sorted pass a key. Rows of the same time never see each
    other; among equally new earlier rows the greatest ``tie`` counts. ``previous`` is a struct of
    ``at, tie`` and ``values``, null for a key's first rows. ``at`` is a timestamp.
    """
    earlier = Window.partitionBy(key).orderBy(F.unix_micros(at)).rangeBetween(Window.unboundedPreceding, -1)
    return snapshots.withColumn("previous", F.max(F.struct(at, tie, *values)).over(earlier))


def record_before(events: DataFrame, who: str, at: str, value: str, seconds: int) -> DataFrame:
    """For each row, how many rows the same ``who`` has in the ``seconds`` before it and their summed ``value``.

    Adds ``n_before``, ``n_valued`` (those with a value) and ``sum_before``. A row counts for another when its time ``at``
    (whole seconds) is at least the other's minus ``seconds`` and less than the other's own. Rows without ``who`` or
    ``at`` count for none and get zeros.

    Each row enters a running total one second after its time and leaves it again after ``seconds`` more, so a window costs one
    pass however many rows it spans. Totals run within periods of ``seconds``; a row is known to its own period
    and the next, which splits a busy ``who`` over time.
    """
    period = F.floor(F.col(at) / seconds)
    timed = F.col(who).isNotNull() & F.col(at).isNotNull()
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    valued = F.col(value).isNotNull().cast("long")
    amount = F.coalesce(F.col(value), zero).cast("long")

    def change(when: Column, of: Column, sign: int) -> Column:
        return F.struct(of.alias("period"), when.alias("moment"), (sign * one).alias("n"), (sign * valued).alias("v"),
                        (sign * amount).alias("s"))

    changes = events.where(timed).select(who, F.explode(F.array(*[
        change(F.col(at) + after, period + later, sign)
        for later in (0, 1) for after, sign in ((1, 1), (seconds + 1, -1))])).alias("change")).select(who, "change.*")
    asked = events.withColumn("period", period).withColumn("moment", F.col(at))
    both = asked.withColumn("row", F.struct(*events.columns)).select(who, "period", "moment", "row").unionByName(
        # changes of the same moment are added up first: many rows of one second become one
        changes.groupBy(who, "period", "moment").agg(*[F.sum(c).alias(c) for c in "nvs"]), allowMissingColumns=True)
    so_far = Window.partitionBy(who, "period").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {name: F.coalesce(F.sum(c).over(so_far), zero).alias(name)
              for name, c in {"n_before": "n", "n_valued": "v", "sum_before": "s"}.items()}
    return both.select("row", *totals.values()).where("row is not null").select("row.*", *totals)


def overlapping(spans: DataFrame, key: str, group: str, first: str, last: str, carry: str) -> DataFrame:
    """Pairs of rows of different groups whose spans ``first``..``last`` (whole numbers, both included) share a point.

    Returns ``a, b, overlap_from, overlap_to, carried_a, carried_b`` once for each pair, with ``a < b``; rows without a span
    take no part. Spans meet in buckets as wide as the mean span, so all spans together fall into at most
    three buckets for each row, however long single ones are. A pair is reported by the bucket in which its overlap begins.
    """
    spans = spans.where(F.col(first).isNotNull() & F.col(last).isNotNull())
    width = spans.select(F.ceil(F.coalesce(F.avg(F.col(last) - F.col(first) + 1), F.lit(1.0)))).scalar()

    def bucket(at: Column | str) -> Column:
        return F.floor(at / F.col("width"))

    spread = spans.withColumn("width", width).select(
        F.explode(F.sequence(bucket(F.col(first)), bucket(F.col(last)))).alias("bucket"), "width",
        F.struct(F.col(key).alias("key"), F.col(group).alias("group"), F.col(first).alias("first"), F.col(last).alias("last"),
                 F.col(carry).alias("carried")).alias("a"))
    other = spread.select("bucket", F.col("a").alias("b"))
    begins, ends = F.greatest("a.first", "b.first"), F.least("a.last", "b.last")
    met = spread.join(other, "bucket").where(
        (F.col("a.key") < F.col("b.key")) & (F.col("a.group") != F.col("b.group")) & (begins <= ends) & (bucket(begins) == F.col("bucket")))
    return met.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"), begins.alias("overlap_from"), ends.alias("overlap_to"),
                      F.col("a.carried").alias("carried_a"), F.col("b.carried").alias("carried_b"))
