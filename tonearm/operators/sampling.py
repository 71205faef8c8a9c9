"""Repeatable samples and orders of documents by a seeded hash of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.keys import md5_prefix32, seeded_key


def hash_order_key(seed: int = 42, id_col: str = "doc_id"):
    """The sort key u = md5_prefix32('seed:id'); ties broken by the id itself."""
    return md5_prefix32(seeded_key(seed, F.col(id_col)))


def sample_documents(docs: DataFrame, n: int = 1000, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, sample_rank`` for the first ``n`` documents in seeded-hash order.

    ``orderBy().limit(n)`` is a distributed top-k (each partition keeps n), so only
    ``n`` rows are numbered by the final unkeyed window.
    """
    keyed = docs.select(id_col, hash_order_key(seed, id_col).alias("_u"))
    top = keyed.orderBy("_u", id_col).limit(n)
    rank = F.row_number().over(Window.orderBy("_u", id_col)).cast("int")
    return top.select(id_col, rank.alias("sample_rank"))
