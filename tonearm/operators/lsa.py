"""Latent semantic analysis: uncentred truncated SVD of a document-feature matrix.

The leading right singular vectors come from MLlib's ``RowMatrix.computeSVD``, which works on
distributed sparse rows and returns only the features x components matrix. Each component is
signed so that its entry of largest magnitude is positive, which makes results repeatable. The
projection X V multiplies each document's few entries with their rows of V, and keeps one array per document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.udf import ship_by_value
from tonearm.operators.vectors import to_sparse_vectors

ship_by_value(sys.modules[__name__])

ROWS_PER_PART = 500_000  # of the matrix, for which one task has room


def right_singular_vectors(weights: DataFrame, size: int, n_components: int,
                           id_col: str = "doc_id") -> tuple[np.ndarray, np.ndarray]:
    """(V, s): the leading right singular vectors (``size`` x c, sign-fixed) and values.

    Where the matrix's rank is below c, the missing vectors and values are zeros.
    The solver passes over the matrix some hundred times, one small job each, so its rows are kept in memory as
    vectors, in about one part per core.
    """
    c = max(1, min(n_components, size))
    v, s = np.zeros((size, c)), np.zeros(c)
    ids = weights.select(id_col).distinct()
    n_rows = ids.count()
    if n_rows:
        context = weights.sparkSession.sparkContext
        rows = to_sparse_vectors(weights, ids, size, id_col).select("features")
        rows = rows.coalesce(max(context.defaultParallelism, n_rows // ROWS_PER_PART))
        matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "features"), n_rows, size)
        vectors = matrix._java_matrix_wrapper._java_model.rows()
        vectors.persist(context._getJavaStorageLevel(StorageLevel.MEMORY_AND_DISK))
        try:
            found = matrix.computeSVD(c, computeU=False)
            values = found.s.toArray()
            v[:, :len(values)], s[:len(values)] = found.V.toArray(), values
        finally:
            vectors.unpersist(False)
    for j in range(c):
        top = np.argmax(np.abs(v[:, j]))
        if v[top, j] < 0:
            v[:, j] = -v[:, j]
    return v, s


def project_documents(weights: DataFrame, v: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """``id_col, values``: each document's row of X V (not normalised) as an array; V is broadcast (bounded)."""
    def projected(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [w @ v[f] for f, w in zip(part["features"], part["weights"])]
            if rows:
                yield pd.DataFrame({id_col: part[id_col], "values": rows})

    entries = weights.groupBy(id_col).agg(F.collect_list(F.struct("feature", "weight")).alias("_e"))
    documents = entries.select(id_col, F.col("_e.feature").cast("array<int>").alias("features"),
                               F.col("_e.weight").cast("array<double>").alias("weights"))
    id_type = weights.schema[id_col].dataType.simpleString()
    return documents.mapInPandas(projected, f"{id_col} {id_type}, values array<double>")


def unit_length(projected: DataFrame) -> DataFrame:
    """The ``values`` of each document scaled to unit Euclidean length; zero rows stay zero."""
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    scaled = projected.withColumn("_norm", norm)
    return scaled.withColumn("values", F.when(F.col("_norm") > 0, F.transform("values", lambda x: x / F.col("_norm")))
                             .otherwise(F.col("values"))).drop("_norm")


def by_component(projected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, component, value``: one row per document and component."""
    return projected.select(id_col, F.posexplode("values").alias("component", "value"))


def project(weights: DataFrame, v: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """``id_col, component, value`` of X V (not normalised)."""
    return by_component(project_documents(weights, v, id_col), id_col)


def explained_variance(weights: DataFrame, projected: DataFrame, n_rows: Column) -> DataFrame:
    """Sum of the projected columns' population variances over that of the original
    columns, over ``n_rows`` rows (rows without entries count as zeros)."""
    per_feature = weights.groupBy("feature").agg(
        F.sum("weight").alias("s1"), F.sum(F.col("weight") * F.col("weight")).alias("s2")
    )
    base = per_feature.select(F.sum(F.col("s2") / n_rows - F.pow(F.col("s1") / n_rows, 2))).scalar()
    per_component = projected.groupBy("component").agg(
        F.sum("value").alias("s1"), F.sum(F.col("value") * F.col("value")).alias("s2")
    )
    kept = per_component.agg(F.sum(F.col("s2") / n_rows - F.pow(F.col("s1") / n_rows, 2)).alias("kept"))
    ratio = F.col("kept") / base
    return kept.select(ratio.alias("explained_variance"),
                       F.floor(ratio * 100).cast("int").alias("explained_percent"))


def centres_to_terms(centres: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Map centres found in the latent space back to feature space: C V^T (k x features).

    Both factors are small (k x c and features x c, bounded by the feature cap), so the
    product is formed on the driver.
    """
    return centres @ v.T
