"""Streaming jobs run over a table folder: each reads the table's file as an arriving
stream, processes everything available with a fresh checkpoint, and returns the result
table the sink built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans.ingest import INGEST_TRIPLET_LINES_SQL
from tonearm.plans.stories import (
    _CLEAN_TITLE_SQL,
    _LOCAL_TIME_SQL,
    STORY_HITS_SQL,
    UPSERT_STORY_SNAPSHOTS_SQL,
    USABLE_FETCHES_SQL,
)
from tonearm.session import work_path
from tonearm.sources.story_table import StoryTable
from tonearm.streaming import feed
from tonearm.streaming import jobs as J


def table_stream_source(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table file, accepted by the file stream source."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


STREAM_TRIPLET_VALIDATION_SQL = INGEST_TRIPLET_LINES_SQL


def stream_triplet_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Validate the listening lines as a stream; returns the valid rows written."""
    run = work_path(spark, "streams", "triplet_validation", unique=True)
    out_dir = out_dir or f"{run}/out"
    J.validate_line_stream(spark, table_stream_source(tables_dir, "triplet_lines"), out_dir,
                           checkpoint or f"{run}/checkpoint")
    return J.read_validated(spark, out_dir)


STREAM_PLAY_THRESHOLD_COUNTS_SQL = f"""
WITH v AS ({INGEST_TRIPLET_LINES_SQL})
SELECT t.source_file, count(*) AS n_lines, count(v.line_no) AS n_valid,
       count(*) FILTER (WHERE v.play_count >= 5) AS n_at_least_5,
       count(*) FILTER (WHERE v.play_count >= 10) AS n_at_least_10
FROM triplet_lines t LEFT JOIN v ON v.line_no = t.line_no
GROUP BY t.source_file
"""


def stream_play_threshold_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Running per-file line counts over a stream; returns the latest counts."""
    run = work_path(spark, "streams", "play_threshold_counts", unique=True)
    out_dir = out_dir or f"{run}/out"
    J.count_line_stream(spark, table_stream_source(tables_dir, "triplet_lines"), out_dir,
                        checkpoint or f"{run}/checkpoint")
    return J.read_counts(spark, out_dir)


STREAM_STORY_HITS_SQL = f"""
SELECT fetch_id, position, objectID, {_CLEAN_TITLE_SQL} AS title, url, points, num_comments, author,
       {_LOCAL_TIME_SQL} AS created_at
FROM ({STORY_HITS_SQL})
"""


def stream_story_hits(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Decode and clean story responses as a stream; returns the rows written."""
    run = work_path(spark, "streams", "story_hits", unique=True)
    out_dir = out_dir or f"{run}/out"
    J.story_hit_stream(spark, table_stream_source(tables_dir, "story_pages"), out_dir,
                       checkpoint or f"{run}/checkpoint")
    return spark.read.parquet(out_dir).select(*J.STREAM_HIT_COLUMNS)


STREAM_STORY_UPSERT_SQL = UPSERT_STORY_SNAPSHOTS_SQL


def stream_story_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Keep the story table up to date from a stream; returns the resolved table."""
    run = work_path(spark, "streams", "story_upsert", unique=True)
    table_path = table_path or f"{run}/table"
    J.story_upsert_stream(spark, table_stream_source(tables_dir, "story_pages"), table_path,
                          checkpoint or f"{run}/checkpoint")
    return StoryTable(spark, table_path).read()


STREAM_STORIES_PER_HOUR_SQL = f"""
SELECT to_timestamp(created_at_i - created_at_i % 3600) AS hour, count(DISTINCT objectID) AS n_stories
FROM ({STORY_HITS_SQL}) WHERE objectID IS NOT NULL AND created_at_i IS NOT NULL GROUP BY ALL
"""


def stream_stories_per_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stories created in each hour, counted over a stream of responses; late stories still count."""
    run = work_path(spark, "streams", "stories_per_hour", unique=True)
    out_dir = out_dir or f"{run}/out"
    feed.story_hour_stream(spark, table_stream_source(tables_dir, "story_pages"), out_dir, checkpoint or f"{run}/checkpoint")
    return feed.read_story_hours(spark, out_dir)


STREAM_FETCH_REPAIRS_SQL = f"""
WITH u AS ({USABLE_FETCHES_SQL}), f AS (SELECT * FROM story_pages WHERE fetch_id NOT IN (SELECT fetch_id FROM u))
SELECT f.fetch_id, f.cursor_before, f.fetched_at AS failed_at, arg_min(u.fetch_id, (u.fetched_at, u.fetch_id)) AS repaired_by,
       min(u.fetched_at) AS repaired_at
FROM f LEFT JOIN u ON u.cursor_before = f.cursor_before AND u.fetched_at > f.fetched_at AND u.fetched_at <= f.fetched_at + INTERVAL 24 HOUR
GROUP BY f.fetch_id, f.cursor_before, f.fetched_at
"""


def stream_fetch_repairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, hours: int = 24) -> DataFrame:
    """Failed fetches with the later fetch that made them good, matched over a stream; open ones have none."""
    run = work_path(spark, "streams", "fetch_repairs", unique=True)
    out_dir = out_dir or f"{run}/out"
    feed.fetch_repair_stream(spark, table_stream_source(tables_dir, "story_pages"), out_dir, checkpoint or f"{run}/checkpoint", hours)
    return feed.read_fetch_repairs(spark, out_dir)
