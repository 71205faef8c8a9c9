"""Helpers for vector columns shared by the embedding operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str) -> F.Column:
    """Whether a vector isn't null or empty and holds neither nulls nor non-finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def blocks_of(rows: DataFrame, most_rows: int) -> int:
    """Into how many blocks of about ``most_rows`` the rows go; at least one."""
    return -(-rows.count() // most_rows) or 1
