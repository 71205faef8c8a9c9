"""Exact top-k inner-product search over an impact-ordered index, score at a time.

Vector components are small integers, their impacts. A block of vectors is indexed as posting
segments: for each dimension and quantised impact, the vectors that have it. A query weighs
the segments and reads them by descending gain, that is by how much their vectors score above
the dimension's worst segment. What unread segments could still add is known at any time, so
reading stops as soon as only a few vectors can still reach the query's k-th best score, and
those are rescored exactly. Without that proof all segments are read.

Queries and vectors meet in blocks of bounded size; only k rows a query and block leave a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.llm.vectors import blocks_of, is_usable
from tonearm.sources.tables import read_table


class ImpactIndex:
    """Posting segments of one block of integer vectors (rows of ``values``)."""

    def __init__(self, values: np.ndarray, levels: int = 32) -> None:
        self.values = values
        low, high = values.min(axis=0), values.max(axis=0)
        width = np.maximum(1, -(-(high - low + 1) // levels))
        level = (values - low) // width
        self.dimension, self.least, self.most, postings = [], [], [], []
        for d in range(values.shape[1]):
            order = np.argsort(level[:, d], kind="stable")
            found, starts = np.unique(level[order, d], return_index=True)
            postings += np.split(order, starts[1:])
            self.dimension += [d] * len(found)
            self.least += (low[d] + found * width[d]).tolist()
            self.most += (low[d] + found * width[d] + width[d] - 1).tolist()
        self.dimension, self.least, self.most = map(np.array, (self.dimension, self.least, self.most))
        self.first = np.searchsorted(self.dimension, np.arange(values.shape[1]))
        self.postings = postings

    def search(self, query: np.ndarray, k: int, parts: int = 8) -> np.ndarray:
        """Rows that include every vector with one of the k highest scores, ties included."""
        rows = len(self.values)
        enough = max(8 * k, rows // 64)
        if rows <= enough:
            return np.arange(rows)
        weight = query[self.dimension]
        bound = np.where(weight > 0, weight * self.most, weight * self.least)
        floor = np.minimum.reduceat(bound, self.first)
        gain = bound - floor[self.dimension]
        order = np.argsort(-gain, kind="stable")
        order = order[gain[order] > 0]
        gained = np.zeros(rows)
        for done in np.array_split(np.arange(len(order)), parts):
            if not len(done):
                continue
            read = [self.postings[s] for s in order[done]]
            gained += np.bincount(np.concatenate(read), np.repeat(gain[order[done]], [len(p) for p in read]), rows)
            unread = order[done[-1] + 1:]
            left = np.zeros(len(floor))
            np.maximum.at(left, self.dimension[unread], gain[unread])
            likely = np.argpartition(-gained, k - 1)[:k]
            kth = (self.values[likely] @ query).min()
            possible = np.flatnonzero(gained + (floor.sum() + left.sum()) >= kth)
            if len(possible) <= enough:
                break
        return possible if len(order) else np.arange(rows)


def distinct_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows without repeats of both id and vector."""
    return rows[~pd.DataFrame({"id": rows["vec_id"], "vector": rows["impacts"].map(bytes)}).duplicated()]


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best k vectors of one block for each query of one block, the query's own id left out."""
    found = []
    if len(queries) and len(vectors):
        queries, vectors = distinct_rows(queries), distinct_rows(vectors)
        most_of_an_id = int(vectors["vec_id"].value_counts().max())
        index, ids = ImpactIndex(np.stack(vectors["impacts"])), vectors["vec_id"].to_numpy()
        for query_id, impacts in zip(queries["vec_id"], queries["impacts"], strict=True):
            rows = index.search(impacts, (k + 1) * most_of_an_id)
            rows = rows[ids[rows] != query_id]
            scores = index.values[rows] @ impacts
            best = np.lexsort((ids[rows], -scores))
            best = best[np.sort(np.unique(ids[rows][best], return_index=True)[1])][:k]
            found += zip([query_id] * len(best), ids[rows][best], scores[best], strict=True)
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_k(queries: DataFrame, vectors: DataFrame, k: int, queries_per_block: int = 4096,
          vectors_per_block: int = 16384) -> DataFrame:
    """The k vectors with the highest inner product for each query, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``impacts`` (array of long). Returns ``query_id, rank,
    vec_id, score``. Rows without an id take no part; only vectors as long as the query are
    compared; a query with fewer than k others gets all of them. Where a ``vec_id`` is repeated, its
    rows count as one query or neighbour, scored by the best pair of their vectors.
    """
    query_blocks, vector_blocks = blocks_of(queries, queries_per_block), blocks_of(vectors, vectors_per_block)

    def met(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.where("vec_id is not null").select("vec_id", "impacts", F.size("impacts").alias("n"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .groupBy("n", "query_block", "vector_block"))

    found = (met(queries, "query_block", query_blocks, "vector_block", vector_blocks)
             .cogroup(met(vectors, "vector_block", vector_blocks, "query_block", query_blocks))
             .applyInPandas(lambda q, v: search_block(q, v, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings closest to every fiftieth one, components in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]).where(is_usable("embedding"))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("impacts"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
