"""Scores comparing two groupings of the same rows (classes against clusters).

Homogeneity, completeness and V-measure (Rosenberg and Hirschberg, 2007) and the
adjusted Rand index (Hubert and Arabie, 1985), all computed from the contingency table
with DataFrame aggregations; the contingency table is the only thing scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.session import materialize


def contingency(rows: DataFrame, class_col: str, cluster_col: str) -> DataFrame:
    """``class_col, cluster_col, n``: rows per (class, cluster) pair that occurs."""
    return rows.groupBy(class_col, cluster_col).agg(F.count(F.lit(1)).alias("n"))


def _pairs(count: Column) -> Column:
    return count.cast("double") * (count.cast("double") - F.lit(1.0)) / F.lit(2.0)


def agreement_scores(table: DataFrame, class_col: str, cluster_col: str, count_col: str = "n") -> DataFrame:
    """One row: homogeneity, completeness, v_measure, adjusted_rand (natural logs).

    The totals (n, the two entropies, the mutual information and the pair sums) are
    single numbers from distributed aggregations over the contingency table; the scores
    are then one row of arithmetic.
    """
    table = materialize(table)  # a row for each pair of groups, read several times
    cnt = F.col(count_col).cast("double")
    by_class = table.groupBy(class_col).agg(F.sum(cnt).alias("_nc"))
    by_cluster = table.groupBy(cluster_col).agg(F.sum(cnt).alias("_nk"))
    totals = table.agg(F.sum(cnt).alias("n"), F.sum(_pairs(F.col(count_col))).alias("s")).first()
    n = float(totals["n"] or 0.0)
    if n == 0:
        return table.sparkSession.createDataFrame(
            [], "homogeneity double, completeness double, v_measure double, adjusted_rand double")
    n_lit = F.lit(n)

    def entropy_and_pairs(frame: DataFrame, col: str):
        p = F.col(col) / n_lit
        row = frame.agg(-F.sum(p * F.log(p)), F.sum(_pairs(F.col(col)))).first()
        return float(row[0] or 0.0), float(row[1] or 0.0)

    h_class, sum_class_pairs = entropy_and_pairs(by_class, "_nc")
    h_cluster, sum_cluster_pairs = entropy_and_pairs(by_cluster, "_nk")
    joined = table.join(by_class, class_col).join(by_cluster, cluster_col)
    mutual = float(joined.agg(
        F.sum((cnt / n_lit) * F.log(n_lit * cnt / (F.col("_nc") * F.col("_nk"))))
    ).first()[0] or 0.0)
    homogeneity = 1.0 if h_class == 0 else mutual / h_class
    completeness = 1.0 if h_cluster == 0 else mutual / h_cluster
    v_measure = 0.0 if homogeneity + completeness == 0 else (
        2.0 * homogeneity * completeness / (homogeneity + completeness))
    expected = sum_class_pairs * sum_cluster_pairs / (n * (n - 1) / 2.0) if n > 1 else 0.0
    divisor = (sum_class_pairs + sum_cluster_pairs) / 2.0 - expected
    adjusted_rand = 1.0 if divisor == 0 else (float(totals["s"]) - expected) / divisor
    return table.sparkSession.createDataFrame(
        [(homogeneity, completeness, v_measure, adjusted_rand)],
        "homogeneity double, completeness double, v_measure double, adjusted_rand double",
    )
