"""Merged listener counts against exact ones."""

import random

from pyspark.sql import functions as F

from tonearm.operators.reach import reach, summarise
from tonearm.plans.ingest import listeners_reached_by_delivery


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (exact > 0 or estimate == 0)


def test_counts_are_close_and_merge_in_any_order(spark):
    rng = random.Random(1)
    heard = [(f"f{i % 9}", f"u{rng.randrange(3000 * (i % 9))}" if i % 9 else None) for i in range(30_000)]
    rows = spark.createDataFrame(heard, "source_file string, user_id string")
    half = F.crc32("user_id") % 2 == 0
    summaries = summarise(rows, "source_file", "user_id")
    apart = summarise(rows.where(~half), "source_file", "user_id").union(summarise(rows.where(half | F.col("user_id").isNull()), "source_file", "user_id"))
    found = sorted(reach(summaries, "source_file", parts=3).collect())
    assert found == sorted(reach(apart.union(summaries), "source_file", parts=2).collect()) and len(found) == 9
    users = set()
    for name, reached, so_far in found:
        own = {user for file, user in heard if file == name and user}
        users |= own
        assert close(reached, len(own)) and close(so_far, len(users))


def test_a_later_delivery_is_counted_with_earlier_summaries(spark, sf_small, scratch):
    first = {r.source_file: r.n_listeners_so_far for r in listeners_reached_by_delivery(spark, sf_small, f"{scratch}/reach").collect()}
    # one made-up line from a new listener
    spark.createDataFrame([(1, "zz.csv", "new listener,SO1,3")], "line_no long, source_file string, line string").write.parquet(
        f"{scratch}/later/triplet_lines.parquet")
    rows = {r.source_file: r for r in listeners_reached_by_delivery(spark, f"{scratch}/later", f"{scratch}/reach").collect()}
    assert set(rows) == {*first, "zz.csv"} and rows["zz.csv"].n_listeners == 1
    assert close(rows["zz.csv"].n_listeners_so_far, max(first.values()) + 1)
