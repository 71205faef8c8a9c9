"""Mean silhouette (Rousseeuw, 1987) of a grouping over a bounded sample, plain Euclidean.

Silhouette needs every distance between sampled points, so it is always computed on a
sample of fixed size n (default 1000): the sample's vectors (n x the sample's distinct
features) are broadcast, and the n points are scored in parallel, a block of points per
task with one matrix product each.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.udf import ship_by_value

ship_by_value(sys.modules[__name__])


def _score_points(broadcast):
    def score(batches):
        matrix, groups, position = broadcast.value
        norms = (matrix * matrix).sum(axis=1)
        labels = np.unique(groups)
        for pdf in batches:
            ids = pdf.iloc[:, 0].tolist()
            rows = np.array([position[i] for i in ids], dtype=np.int64)
            if len(rows) == 0:
                continue
            gram = matrix[rows] @ matrix.T
            d2 = norms[rows][:, None] + norms[None, :] - 2.0 * gram
            dist = np.sqrt(np.maximum(d2, 0.0))
            out = np.zeros(len(rows))
            for i, r in enumerate(rows):
                own = groups == groups[r]
                n_own = own.sum() - 1
                if n_own == 0:
                    continue
                a = (dist[i, own].sum() - dist[i, r]) / n_own
                b = min(dist[i, groups == g].mean() for g in labels if g != groups[r])
                top = max(a, b)
                out[i] = 0.0 if top == 0 else (b - a) / top
            yield pd.DataFrame({"_id": ids, "s": out})

    return score


def silhouette(weights: DataFrame, sample: DataFrame, group_col: str, id_col: str = "doc_id") -> DataFrame:
    """One row ``silhouette, n_sampled`` over the ids in ``sample`` (``id_col, group_col``).

    ``weights``: ``id_col, feature, weight``; sampled ids without rows are zero vectors.
    The silhouette is null when fewer than two groups are sampled.
    """
    spark = weights.sparkSession
    members = sample.select(id_col, group_col).orderBy(id_col).toPandas()
    n = len(members)
    position = {v: i for i, v in enumerate(members[id_col].tolist())}
    entries = weights.join(F.broadcast(sample.select(id_col)), id_col).toPandas()
    features = {f: j for j, f in enumerate(sorted(set(entries["feature"].tolist())))}
    matrix = np.zeros((n, max(1, len(features))))
    for doc, feat, w in zip(entries[id_col], entries["feature"], entries["weight"]):
        matrix[position[doc], features[feat]] = w
    groups = members[group_col].to_numpy()
    if n == 0 or len(set(groups.tolist())) < 2:
        return spark.createDataFrame([(None, n)], "silhouette double, n_sampled int")
    broadcast = spark.sparkContext.broadcast((matrix, groups, position))
    slices = max(1, min(n, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    points = sample.select(id_col).repartition(slices)
    id_type = sample.schema[id_col].dataType.simpleString()
    scores = points.mapInPandas(_score_points(broadcast), f"_id {id_type}, s double")
    return scores.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).cast("int").alias("n_sampled"))
