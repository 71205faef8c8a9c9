"""k-means on long feature tables: nearest-centre assignment, full-batch and mini-batch.

Centres are k dense vectors (k x features numbers, bounded by the feature cap) kept on
the driver; everything per document runs on the executors. Assignment computes, per
document, ||x||^2 + ||c||^2 - 2 x.c for every centre from one keyed aggregation (the
centre table is joined by feature index), then takes the nearest centre with ties going
to the lowest cluster number.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.udf import ship_by_value
from tonearm.operators.ids import dense_ids
from tonearm.session import frame_from_pandas
from tonearm.operators.sampling import hash_order_key
from tonearm.operators.vectors import to_sparse_vectors

ship_by_value(sys.modules[__name__])

TIE_DECIMALS = 12  # squared distances equal to this many places count as ties
POSTS_AT_ONCE = 20_000  # of consecutive mini-batches, for which one task has room


def centre_frame(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """``feature, values array<double>[k]`` for features where some centre is non-zero."""
    nz = np.flatnonzero(np.any(centres != 0, axis=0))
    pdf = pd.DataFrame({"feature": nz.astype(np.int32), "values": list(centres[:, nz].T.copy())})
    return frame_from_pandas(spark, pdf, "feature int, values array<double>")


def assign_nearest(weights: DataFrame, ids: DataFrame, centres: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """``id_col, cluster, distance`` for every id, the nearest of the given centres.

    ``weights``: ``id_col, feature, weight``; ids without rows are zero vectors.
    """
    spark = weights.sparkSession
    k = centres.shape[0]
    table = F.broadcast(centre_frame(spark, centres))
    w = F.col("weight")
    products = weights.join(table, "feature", "left").select(
        id_col, (w * w).alias("_xx"), *[(w * F.col("values")[c]).alias(f"_d{c}") for c in range(k)]
    )
    per_doc = products.groupBy(id_col).agg(
        F.sum("_xx").alias("_xx"), *[F.sum(f"_d{c}").alias(f"_d{c}") for c in range(k)]
    )
    everyone = ids.select(id_col).join(per_doc, id_col, "left")
    xx = F.coalesce(F.col("_xx"), F.lit(0.0))
    norms = [float(v) for v in (centres * centres).sum(axis=1)]
    options = F.array(*[
        F.struct(
            F.round(xx + F.lit(norms[c]) - F.lit(2.0) * F.coalesce(F.col(f"_d{c}"), F.lit(0.0)), TIE_DECIMALS).alias("r"),
            F.lit(c).alias("cluster"),
            (xx + F.lit(norms[c]) - F.lit(2.0) * F.coalesce(F.col(f"_d{c}"), F.lit(0.0))).alias("d2"),
        )
        for c in range(k)
    ])
    best = F.array_min(options)
    return everyone.select(
        id_col,
        best["cluster"].cast("int").alias("cluster"),
        F.sqrt(F.greatest(F.lit(0.0), best["d2"])).alias("distance"),
    )


def dense_centres(entries: DataFrame, k: int, size: int, cluster_col: str = "cluster") -> np.ndarray:
    """Collect a bounded ``cluster, feature, value`` table (k x features) into a dense array."""
    centres = np.zeros((k, size))
    pdf = entries.select(cluster_col, "feature", "value").toPandas()
    if len(pdf):
        centres[pdf[cluster_col].to_numpy(dtype=int), pdf["feature"].to_numpy(dtype=int)] = pdf["value"].to_numpy(dtype=float)
    return centres


def member_means(weights: DataFrame, assigned: DataFrame, centres: np.ndarray,
                 id_col: str = "doc_id") -> np.ndarray:
    """Mean vector of each cluster's members (members without entries count as zeros);
    a cluster without members keeps its centre."""
    k, size = centres.shape
    counts = {int(r["cluster"]): int(r["m"])
              for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("m")).collect()}
    sums = dense_centres(
        weights.join(assigned.select(id_col, "cluster"), id_col)
        .groupBy("cluster", "feature").agg(F.sum("weight").alias("value")), k, size)
    means = centres.copy()
    for c, m in counts.items():
        means[c] = sums[c] / m
    return means


def kmeans(weights: DataFrame, ids: DataFrame, k: int, size: int, max_iter: int = 100, seed: int = 42,
           id_col: str = "doc_id") -> tuple[DataFrame, np.ndarray]:
    """Full-batch Euclidean k-means (Spark ML, seeded k-means|| start, up to ``max_iter``).

    Spark ML stops when centres move less than its tolerance; exact Lloyd steps
    (nearest-centre assignment, then member means) follow until the means equal the
    centres or the iteration budget is spent, so each final centre is the mean of its
    members. Only the k centres come back to the driver. Returns the assignment of every id to its nearest final centre, and
    the centres.
    """
    if k < 1:
        raise ValueError("k-means needs at least one cluster")
    if k == 1:
        everyone = ids.select(id_col, F.lit(0).alias("cluster"))
        centres = member_means(weights, everyone, np.zeros((1, size)), id_col)
        return assign_nearest(weights, ids, centres, id_col), centres
    vectors = to_sparse_vectors(weights, ids, size, id_col).cache()
    try:
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", initMode="k-means||",
                       tol=1e-12).fit(vectors)
        centres = np.vstack(model.clusterCenters())
        used = model.summary.numIter
    finally:
        vectors.unpersist()
    if centres.shape[0] < k:
        centres = np.vstack([centres, np.zeros((k - centres.shape[0], size))])
    for _ in range(max(0, max_iter - used)):
        # a fixed point: the members of each centre average to the centre itself
        assigned = assign_nearest(weights, ids, centres, id_col).select(id_col, "cluster").persist()
        try:
            means = member_means(weights, assigned, centres, id_col)
        finally:
            assigned.unpersist()
        if np.allclose(means, centres, rtol=0, atol=1e-12):
            break
        centres = means
    return assign_nearest(weights, ids, centres, id_col), centres


def post_vectors(weights: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``ids`` with their ``entries`` (an array of ``feature, weight``; null without any)."""
    entries = weights.groupBy(id_col).agg(F.collect_list(F.struct("feature", "weight")).alias("entries"))
    return ids.join(entries, id_col, "left")


def _update(features: np.ndarray, weights: np.ndarray, posts: np.ndarray, n: int, centres: np.ndarray,
            absorbed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One mini-batch update of the centres by the entries of ``n`` posts."""
    k, size = centres.shape
    products = np.stack([np.bincount(posts, weights * centre[features], n) for centre in centres], axis=1)
    squares = np.bincount(posts, weights * weights, n)[:, None] + (centres * centres).sum(axis=1) - 2 * products
    nearest = np.round(squares, TIE_DECIMALS).argmin(axis=1)
    new = np.bincount(nearest, minlength=k)
    sums = np.bincount(nearest[posts] * size + features, weights, k * size).reshape(k, size)
    grown = absorbed + new
    moved = (absorbed[:, None] * centres + sums) / np.maximum(grown, 1)[:, None]
    return np.where(new[:, None] > 0, moved, centres), grown


def minibatch_steps(posts: DataFrame, centres: np.ndarray, absorbed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mini-batch updates (Sculley, 2010) by a few batches of posts (``batch, entries``), in their order.

    A centre with m > 0 new members of sum S becomes (N c + S) / (N + m) and N grows by m; the others stay. An
    update needs the one before, so one task takes these batches; only the centres come back.
    """
    def updated(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"batch": [], "features": [], "weights": []}), *parts])
        now, grown = centres, absorbed
        for _, batch in rows.groupby("batch"):
            sizes = [len(f) for f in batch["features"]]
            now, grown = _update(np.concatenate(list(batch["features"])).astype("int64"),
                                 np.concatenate(list(batch["weights"])).astype("float64"),
                                 np.repeat(np.arange(len(batch)), sizes), len(batch), now, grown)
        yield pd.DataFrame({"cluster": np.arange(len(now)), "absorbed": grown, "centre": [c.tobytes() for c in now]})

    def column(field: str, kind: str):
        return F.coalesce(F.col(f"entries.{field}").cast(kind), F.array().cast(kind)).alias(field + "s")

    rows = posts.select("batch", column("feature", "array<int>"), column("weight", "array<double>")).repartition(1)
    found = rows.mapInPandas(updated, "cluster int, absorbed double, centre binary").collect()
    if not found:
        return centres, absorbed
    found.sort(key=lambda row: row["cluster"])
    return np.stack([np.frombuffer(row["centre"]) for row in found]), np.array([row["absorbed"] for row in found])


def minibatch_step(batch: DataFrame, batch_ids: DataFrame, centres: np.ndarray, absorbed: np.ndarray,
                   id_col: str = "doc_id") -> tuple[np.ndarray, np.ndarray]:
    """One mini-batch update by the posts ``batch_ids`` with the entries ``batch``, see :func:`minibatch_steps`."""
    return minibatch_steps(post_vectors(batch, batch_ids, id_col).withColumn("batch", F.lit(0)), centres, absorbed)


def batch_positions(ids: DataFrame, batch_size: int, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """``id_col, batch``: ids in seeded-hash order (then by id) cut into batches of ``batch_size``.

    Positions come from the range-partitioned dense numbering, not a single-task sort.
    """
    keyed = ids.select(id_col, F.struct(hash_order_key(seed, id_col).alias("u"), F.col(id_col).alias("id")).alias("_order"))
    positions = dense_ids(keyed, "_order", "_pos", id_type="long")
    return positions.select(F.col("_order.id").alias(id_col), F.floor(F.col("_pos") / batch_size).cast("int").alias("batch"))


def minibatch_kmeans(weights: DataFrame, ids: DataFrame, k: int, size: int, batch_size: int = 1000,
                     init_size: int = 1000, seed: int = 42, batches_path: str | None = None,
                     id_col: str = "doc_id") -> tuple[DataFrame, np.ndarray]:
    """Mini-batch k-means, then a final pass assigning every id to its nearest centre.

    Spark ML's k-means over the first ``init_size`` ids in seeded-hash order gives the first
    centres. Batches then follow the same order until every id was used once, so posts that come late shape
    the centres as much as early ones. Batches run one after another, ``POSTS_AT_ONCE`` posts in a job, which
    reads only its batches: the batched table, which also holds the ids without entries, is written sorted by
    batch, and row-group statistics skip the rest.
    """
    spark = weights.sparkSession
    positions = batch_positions(ids, batch_size, seed, id_col)
    batched = post_vectors(weights, positions, id_col)
    if batches_path is not None:
        batched.repartitionByRange("batch").sortWithinPartitions("batch").write.parquet(batches_path)
        batched = spark.read.parquet(batches_path)
    first = ids.select(id_col, hash_order_key(seed, id_col).alias("_u")).orderBy("_u", id_col).limit(init_size).select(id_col)
    centres, absorbed = np.zeros((k, size)), np.zeros(k)
    sample = to_sparse_vectors(weights.join(first, id_col, "left_semi"), first, size, id_col).cache()
    if k > 1 and not sample.isEmpty():
        found = np.vstack(KMeans(k=k, seed=seed, featuresCol="features").fit(sample).clusterCenters())
        centres[:len(found)] = found
    sample.unpersist()
    last = positions.agg(F.max("batch")).first()[0]
    at_once = max(1, POSTS_AT_ONCE // batch_size)
    for b in range(0, 0 if last is None else last + 1, at_once):
        centres, absorbed = minibatch_steps(batched.where(F.col("batch").between(b, b + at_once - 1)), centres, absorbed)
    return assign_nearest(weights, ids, centres, id_col), centres
