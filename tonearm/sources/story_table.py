"""A persistent story table keyed by story id, updated by merging newer fetches.

The table is log-structured: each merge writes only the newest row per story id of the
merged fetches, as a new ``part=<name>`` partition of one Parquet folder, and readers
resolve the newest fetch per story id over all parts with one partially aggregated
``max_by``. A merge therefore costs the size of its input, not of the table, which
keeps frequent streaming merges cheap. Newest-wins is associative and idempotent, so
merging the same fetches again, or in another order, reads back the same table. A
streaming merge names its part after the stream's checkpoint and batch id, so a
replayed batch is merged once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators.stories import SNAPSHOT_COLUMNS, latest_snapshots
from tonearm.sources.tables import path_exists, write_once

SNAPSHOT_SCHEMA = (
    "objectID string, title string, url string, points long, num_comments long, author string, "
    "created_at_i long, fetched_at timestamp, fetch_id long"
)


class StoryTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if path_exists(self.spark, self.path) else None

    def read(self) -> DataFrame:
        """One row per story id from its newest fetch (empty when nothing was merged)."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return latest_snapshots(log.select(*SNAPSHOT_COLUMNS))

    def merge(self, hits: DataFrame, part: str | None = None) -> str:
        """Merge hits (snapshot columns) as a new part, unless a part of that name is there; returns the name."""
        part = part or f"m{uuid.uuid4().hex}"
        newest = latest_snapshots(hits.select(*SNAPSHOT_COLUMNS))
        write_once(newest, f"{self.path}/part={part}")
        return part

    def compact_to(self, path: str) -> "StoryTable":
        """Write the resolved table (one row per story id) as the single part of a new
        table at ``path`` and return it; later merges go to the new table, and reads
        scan one part plus whatever is merged afterwards."""
        target = StoryTable(self.spark, path)
        self.read().write.parquet(f"{target.path}/part=c{uuid.uuid4().hex}")
        return target
