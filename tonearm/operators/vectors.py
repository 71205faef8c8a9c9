"""Long feature tables (``id, index, value``) and MLlib vectors.

Sparse vectors are assembled on the JVM: the entries are sorted into a struct shaped
like ``VectorUDT``'s storage form and read back through ``from_json`` with the vector
schema, so no Python function touches the rows.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VECTOR_SCHEMA = T.StructType([T.StructField("v", VectorUDT())])


def to_sparse_vectors(weights: DataFrame, ids: DataFrame, size: int, id_col: str = "doc_id",
                      index_col: str = "feature", value_col: str = "weight") -> DataFrame:
    """``id_col, features``: one sparse vector of ``size`` per id in ``ids`` (all-zero when
    the id has no entries)."""
    entries = weights.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(index_col).cast("int").alias("i"),
                                             F.col(value_col).cast("double").alias("v")))).alias("_e")
    )
    joined = ids.select(id_col).join(entries, id_col, "left")
    empty_i = F.array().cast("array<int>")
    empty_v = F.array().cast("array<double>")
    storage = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(size).alias("size"),
        F.coalesce(F.transform("_e", lambda e: e["i"]), empty_i).alias("indices"),
        F.coalesce(F.transform("_e", lambda e: e["v"]), empty_v).alias("values"),
    )
    vec = F.from_json(F.to_json(F.struct(storage.alias("v"))), _VECTOR_SCHEMA)["v"]
    return joined.select(id_col, vec.alias("features"))

