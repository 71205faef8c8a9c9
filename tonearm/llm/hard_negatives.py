"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Candidates are ordered by label and then along a Hilbert curve, so that neighbours in space lie near
each other, and written as Parquet blocks with a zone map: the least and greatest value of each
dimension. Interval arithmetic over a zone map bounds every score that a block can give. A block is
read for an anchor's positives if it can hold the anchor's label, and for its negatives only if its bounds
meet one of the anchor's score windows. The bounds hold for every row, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.llm.vectors import blocks_of
from tonearm.session import materialize, work_path

CURVE_DIMENSIONS, CURVE_BITS = 8, 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (rows of integers below ``2 ** bits``), by Skilling's transform."""
    axes = cells.T.astype(np.int64).copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(is_set, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros(len(cells), np.int64)
    for bit in range(1, bits):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flip
    key = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis >> bit & 1)
    return key


def _curve_position(impacts: pd.Series) -> pd.Series:
    """Where vectors lie on the curve, by the direction of their first dimensions."""
    keys = []
    for vector in impacts:
        vector = np.asarray(vector, float)
        spread = vector[:CURVE_DIMENSIONS] * np.sqrt(len(vector)) / (np.linalg.norm(vector) or 1)
        keys.append(np.pad(spread, (0, CURVE_DIMENSIONS - len(spread))))
    cells = (np.array(keys).reshape(-1, CURVE_DIMENSIONS) / 4 + 0.5) * (1 << CURVE_BITS)
    return pd.Series(hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS))


def _blocks(rows_per_block: int):
    """Packs rows that arrive in order into one row for each block, with its zone map."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, alike in batch.groupby("n", sort=False):
                for at in range(0, len(alike), rows_per_block):
                    rows = alike.iloc[at:at + rows_per_block]
                    vectors = np.stack(rows["impacts"])
                    yield pd.DataFrame({
                        "block": [number], "n": [vectors.shape[1]], "rows": [len(rows)],
                        "first_label": [rows["label"].min()], "last_label": [rows["label"].max()],
                        "low": [vectors.min(axis=0)], "high": [vectors.max(axis=0)],
                        "ids": [rows["vec_id"].to_numpy().tobytes()], "labels": [rows["label"].to_numpy().tobytes()],
                        "vectors": [vectors.tobytes()]})
                    number += 1

    return pack


def write_blocks(rows: DataFrame, path: str, rows_per_block: int = 4096) -> DataFrame:
    """Write ``vec_id, label, impacts`` as blocks in curve order and return the table of blocks."""
    position = F.pandas_udf(_curve_position, "long")
    order = ["n", "label", "curve", "vec_id"]
    placed = rows.withColumn("n", F.size("impacts")).withColumn("curve", position("impacts"))
    blocks = (placed.repartitionByRange(blocks_of(rows, rows_per_block), *order).sortWithinPartitions(*order)
              .mapInPandas(_blocks(rows_per_block), "block long, n int, rows int, first_label long, last_label long, "
                           "low array<long>, high array<long>, ids binary, labels binary, vectors binary"))
    blocks.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


@dataclass
class Block:
    """The rows of a block as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, row: pd.Series) -> Block:
        ids, labels, vectors = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "vectors"))
        return cls(ids, labels, vectors.reshape(len(ids), -1))

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products of anchors (rows) with the block's vectors (columns)."""
        largest = float(np.abs(anchors).max()) * float(np.abs(self.vectors).max()) * anchors.shape[1]
        if largest < 2 ** 53:  # exact in floating point too, which is much faster
            return (anchors.astype(float) @ self.vectors.T.astype(float)).astype(np.int64)
        return anchors @ self.vectors.T

    def best(self, scores: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` of the given rows by score, ties by id."""
        if len(rows) > count:
            least = np.partition(scores[rows], len(rows) - count)[len(rows) - count]
            rows = rows[scores[rows] >= least]
        return rows[np.lexsort((self.ids[rows], -scores[rows]))][:count]


def _positives_in(count: int):
    def search(_: tuple, anchors: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(blocks):
            block = Block.read(blocks.iloc[0])
            for anchor, label, scores in zip(anchors["anchor_id"], anchors["label"], block.scores(np.stack(anchors["impacts"])), strict=True):
                best = block.best(scores, np.flatnonzero((block.labels == label) & (block.ids != anchor)), count)
                found += zip([anchor] * len(best), block.ids[best], scores[best], strict=True)
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"]).astype("int64")

    return search


def _negatives_in(count: int, least: int, most: int):
    def search(_: tuple, anchors: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(blocks):
            block = Block.read(blocks.iloc[0])
            for anchor, label, positives, scores in zip(anchors["anchor_id"], anchors["label"], anchors["positives"],
                                                        block.scores(np.stack(anchors["impacts"])), strict=True):
                other = block.labels != label
                for positive in positives:
                    score = positive["positive_score"]
                    inside = other & (100 * scores >= least * score) & (100 * scores <= most * score)
                    best = block.best(scores, np.flatnonzero(inside), count)
                    found += [(anchor, positive["positive_id"], score, block.ids[i], scores[i]) for i in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]).astype("int64")

    return search


def _bound(anchor: str, low: str, high: str, side) -> Column:
    """The least or greatest inner product of a vector with any vector between two corners."""
    products = F.zip_with(F.arrays_zip(low, high), anchor, lambda zone, x: side(zone[low] * x, zone[high] * x))
    return F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)


def _search(anchors: DataFrame, blocks: DataFrame, wanted: Column, searcher, schema: str, anchors_per_group: int) -> DataFrame:
    """Run a searcher on each group of anchors and each block that one of them wants, told by ``wanted``.

    Every group of anchors looks at the zone maps; only then are the chosen blocks' vectors read.
    """
    groups = blocks_of(anchors, anchors_per_group)
    anchors = anchors.withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)))
    zones = blocks.select("block", "n", "first_label", "last_label", "low", "high",
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    met = anchors.join(zones, ["group", "n"]).where(wanted).drop("n", "first_label", "last_label", "low", "high")
    chosen = met.select(F.col("group").alias("by_group"), F.col("block").alias("chosen")).distinct()
    read = chosen.join(blocks.select("block", "ids", "labels", "vectors"), F.col("chosen") == F.col("block")).drop("block")
    return met.groupBy("group", "block").cogroup(read.groupBy("by_group", "chosen")).applyInPandas(searcher, schema)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   rows_per_block: int = 4096, anchors_per_group: int = 1024) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a window of scores.

    ``rows`` has ``vec_id, label`` (integers) and ``impacts`` (array of long); rows with a null in one of them
    take no part, other columns are ignored. ``anchors`` tells which rows are anchors. An anchor's positives are
    its first ``positives`` other rows of the same label by inner product, ties to the smaller id. A
    positive's negatives are the first ``negatives`` rows of other labels whose score is ``least`` to ``most`` per cent of the
    positive's. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Of rows that share
    an id, the one with the least label and vector counts. Only vectors as long as the anchor's are compared. Anchors without positives, and positives
    without negatives, give no rows.
    """
    spark = rows.sparkSession
    usable = rows.where("vec_id is not null and label is not null and size(impacts) > 0").where(F.forall("impacts", F.isnotnull))
    usable = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "impacts")).alias("row")).select("vec_id", "row.*")
    usable = materialize(usable)
    blocks = write_blocks(usable, work_path(spark, "negative-blocks", unique=True), rows_per_block)
    asking = usable.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "impacts", F.size("impacts").alias("n"))

    own_label = F.col("label").between(F.col("first_label"), F.col("last_label"))
    found = _search(asking, blocks, own_label, _positives_in(positives), "anchor_id long, positive_id long, positive_score long",
                    anchors_per_group)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    lists = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    top, bottom = _bound("impacts", "low", "high", F.greatest), _bound("impacts", "low", "high", F.least)
    in_window = ((F.col("first_label") != F.col("label")) | (F.col("last_label") != F.col("label"))) & F.exists(
        "positives", lambda p: (100 * top >= least * p["positive_score"]) & (100 * bottom <= most * p["positive_score"]))
    windows = materialize(asking.join(lists, "anchor_id"))
    found = _search(windows, blocks, in_window, _negatives_in(negatives, least, most),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", anchors_per_group)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
