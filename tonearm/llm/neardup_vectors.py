"""Near-duplicate embeddings by PCA-ordered, tiled comparison.

Vectors are compared by cosine, and only within a group (a label). They are turned so that the
directions of largest variance come first; a turn changes no cosine. Close vectors then have
close leading coordinates, so the plane of the first two is cut into cells as wide as linked
vectors can lie apart, and only neighbouring cells are compared, tile by tile. A tile pair
first multiplies the leading dimensions of all its vectors. What the other dimensions can add
is bounded by the product of the vectors' remaining norms; pairs that cannot reach the
threshold are dropped, the rest go on to the next dimensions. Survivors are checked with the
given vectors in double precision.

Equal vectors are compared once. A tile pair returns link counts and one row to connect each
linked vector, never the pairs themselves, so large groups of near copies stay small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm.components import connected_components
from tonearm.llm.vectors import is_usable
from tonearm.session import materialize
from tonearm.sources.tables import read_table

LINKS = "vec_id long, n_links long, other long"


def principal_directions(rows: DataFrame, most_rows: int = 10_000) -> np.ndarray:
    """Orthogonal directions by descending variance, from about ``most_rows`` unit vectors.

    They only set the order of comparison, so a sample costs speed at worst, never a link.
    """
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return np.zeros((0, 0))
    share = min(1.0, most_rows / length["count"])
    drawn = rows.where((F.size("vector") == length.n) & (F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1))
    sample = np.array([row[0] for row in drawn.select("vector").collect()], dtype=float).reshape(-1, length.n)
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()


def unit_vectors(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Rows scaled to length one and turned to the directions, if those have as many dimensions."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    units = vectors / largest
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return units @ directions if len(directions) == vectors.shape[1] else units


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (units, leading dimensions first) whose product may reach ``least``."""
    slack = 1e-9
    rest_a, rest_b = (np.sqrt(np.maximum(0, (x[:, step:] ** 2).sum(axis=1))) for x in (a, b))
    product = a[:, :step] @ b[:, :step].T
    i, j = np.nonzero(product + np.outer(rest_a, rest_b) >= least - slack)
    product = product[i, j]
    for at in range(step, a.shape[1], step):
        product += np.einsum("nd,nd->n", a[i, at:at + step], b[j, at:at + step])
        rest_a, rest_b = (np.sqrt(np.maximum(0, (x[:, at + step:] ** 2).sum(axis=1))) for x in (a, b))
        keep = product + rest_a[i] * rest_b[j] >= least - slack
        i, j, product = i[keep], j[keep], product[keep]
    return i, j


def compare_tiles(rows: pd.DataFrame, least: float, directions: np.ndarray) -> pd.DataFrame:
    """Link counts and connecting rows of one pair of tiles (``side`` 0 and 1; only 0: a tile with itself)."""
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["vector"]).astype(float)
    side, ids, copies = (rows[c].to_numpy() for c in ("side", "vec_id", "copies"))
    units, own = unit_vectors(vectors, directions), not side.any()
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if own else 1))
    if not len(left) or not len(right):
        return pd.DataFrame({"vec_id": [], "n_links": [], "other": []}, dtype="int64")
    i, j = linked_pairs(units[left], units[right], least)
    i, j = left[i], right[j]
    if own:
        i, j = i[i < j], j[i < j]
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares finite
    norms = np.linalg.norm(scaled, axis=1)
    cosine = np.concatenate([[]] + [np.einsum("nd,nd->n", scaled[i[k:k + 65536]], scaled[j[k:k + 65536]])
                                    for k in range(0, len(i), 65536)]) / (norms[i] * norms[j])
    i, j = i[cosine >= least], j[cosine >= least]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
    linked = np.flatnonzero(links)
    return pd.DataFrame({"vec_id": ids[linked], "n_links": links[linked].astype("int64"), "other": ids[root[linked]]})


def near_duplicates(rows: DataFrame, least_cosine: float = 0.98, vectors_per_tile: int = 2048) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, vector, label``.

    ``n_links`` counts the other rows with the same label and a cosine of ``least_cosine`` or
    more; ``component_id`` is the least id reachable by links. Rows with a null label or id and
    vectors that are null, empty, all zero or not finite link with nothing and are their own
    component. Only vectors of equal length are compared.
    """
    links_at_all = is_usable("vector") & F.expr("label is not null and vec_id is not null and exists(vector, x -> x != 0)")
    rows = rows.select("vec_id", "label", "vector", F.coalesce(links_at_all, F.lit(False)).alias("usable"))
    usable = rows.where("usable")
    distinct = materialize(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    directions = principal_directions(distinct)
    apart = float(np.sqrt(2 - 2 * least_cosine)) + 1e-6  # how far linked unit vectors can lie apart

    @F.pandas_udf("array<int>")
    def cell_of(vectors: pd.Series) -> pd.Series:
        def cell(vector: np.ndarray) -> list[int]:
            lead = unit_vectors(np.asarray(vector, float)[None], directions)[0, :2]
            return [len(vector), *(int(x // apart) for x in lead), 0][:3]

        return vectors.map(cell)

    placed = materialize(distinct.withColumn("cell", cell_of("vector")))
    tiles = F.ceil(F.col("rows") / vectors_per_tile).cast("int")
    cells = placed.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("rows")).withColumn("tiles", tiles)
    # each pair of neighbouring cells once, then each pair of their tiles once
    steps = F.array(*[F.array(F.lit(0), F.lit(x), F.lit(y)) for x, y in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    near = cells.withColumn("step", F.explode(steps)).withColumn("next", F.zip_with("cell", "step", lambda a, b: a + b))
    others = cells.select("label", F.col("cell").alias("next"), F.col("tiles").alias("next_tiles"))
    tile_pairs = (near.join(others, ["label", "next"])
                  .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                  .withColumn("next_tile", F.explode(F.sequence(F.lit(0), F.col("next_tiles") - 1)))
                  .where("cell != next or tile <= next_tile"))
    pair = F.struct("label", "cell", "tile", "next", "next_tile")
    left = F.struct(F.lit(0).alias("side"), "cell", "tile")
    right = F.struct(F.lit(1).alias("side"), F.col("next").alias("cell"), F.col("next_tile").alias("tile"))
    both = F.when(F.expr("cell = next and tile = next_tile"), F.array(left)).otherwise(F.array(left, right))
    seats = tile_pairs.select(pair.alias("pair"), "label", F.explode(both).alias("seat")).select("pair", "label", "seat.*")
    of_tile = placed.join(cells.select("label", "cell", "tiles"), ["label", "cell"]).withColumn(
        "tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    links = materialize(of_tile.join(seats, ["label", "cell", "tile"]).select("pair", "side", "vec_id", "copies", "vector")
                        .groupBy("pair").applyInPandas(lambda tile: compare_tiles(tile.drop(columns="pair"), least_cosine, directions), LINKS))

    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    roots = connected_components(links.select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    groups = (distinct.join(counts, "vec_id", "left").join(roots, "vec_id", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "vec_id").alias("component_id")))
    linked = usable.select("vec_id", "label", "vector").join(groups, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    others = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector"), "label"))
