"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.session import materialize


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root") % (1 << 31))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the least of each component, which is the root.

    ``links`` has two columns of comparable ids; links with a null side and links of a node to
    itself count for nothing, repeated links count once. Alternating star contraction: each
    round hangs a node's larger neighbours on its least one, then its smaller ones, until
    nothing changes, in about log(nodes) rounds. Each round is checkpointed.
    """
    a, b = links.columns
    stars = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before, now = None, _state(stars)
    while now != before:
        both = stars.union(stars.select("root", "node")).toDF("at", "next")
        least = both.groupBy("at").agg(F.least("at", F.min("next")).alias("root"))
        large = (both.where("next > at").join(least, "at").select(F.col("next").alias("node"), "root").distinct())
        nearest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(nearest, "node").where("root != least").select(F.col("root").alias("node"), "least")
                 .union(nearest).toDF("node", "root").distinct())
        stars = materialize(small)
        before, now = now, _state(stars)
    return stars
