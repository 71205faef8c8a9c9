"""Structured Streaming versions of listening-line validation and story decoding.

Every query keeps its progress in a checkpoint folder and writes through sinks that are
safe to replay: the file sink commits each micro-batch exactly once, and the
``foreachBatch`` writers write a folder named by the batch id once or merge by key with
"newest wins", so a batch re-run after a failure or restart changes nothing. An output
folder belongs to one checkpoint: a new checkpoint, which counts its batches from 0 again,
needs a new output folder.
All jobs run with an available-now trigger (process what has arrived, then stop) and
can be scheduled repeatedly against the same checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tonearm.functions.text import clean_title
from tonearm.functions.time import local_time
from tonearm.operators import stories as S
from tonearm.sources import listening_text as LT
from tonearm.sources.stories import decode_pages, explode_hits
from tonearm.sources.story_table import StoryTable
from tonearm.sources.tables import path_exists, write_once

LINE_SCHEMA = "line_no long, source_file string, line string"
PAGE_SCHEMA = ("fetch_id long, crawl_id long, page_no int, cursor_before long, fetched_at timestamp, "
               "http_status int, body string")


def read_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder (or glob) where new files arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(writer: DataStreamWriter) -> None:
    """Process everything that has arrived, then stop; a failed batch raises."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# --- listening lines -------------------------------------------------------------------------

def validate_line_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Validate arriving lines: typed rows to ``out_dir/valid``, rejected lines with a reason
    to ``out_dir/rejected``, each micro-batch under its own ``batch_id`` folder."""
    classified = LT.classify_lines(read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_once(LT.valid_lines(batch), f"{out_dir}/valid/batch_id={batch_id}")
            write_once(LT.rejected_lines(batch), f"{out_dir}/rejected/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_to_end(classified.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))


def read_validated(spark: SparkSession, out_dir: str, outcome: str = "valid") -> DataFrame:
    """The rows a validation stream wrote (``valid`` or ``rejected``)."""
    columns = LT.VALID_COLUMNS if outcome == "valid" else LT.REJECT_COLUMNS
    if path_exists(spark, f"{out_dir}/{outcome}"):
        return spark.read.parquet(f"{out_dir}/{outcome}").select(*columns)
    schema = "line_no long, user_id string, song_id string, play_count int" if outcome == "valid" else \
        "line_no long, source_file string, line string, reason string"
    return spark.createDataFrame([], schema)


def count_line_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Running per-file counts of lines, valid lines and valid lines at 5 and 10 plays.

    A stateful streaming aggregation in update mode: each micro-batch appends the groups
    it changed under ``batch_id=<n>``; the current counts are the latest row per file.
    """
    classified = LT.classify_lines(read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger))
    valid = F.col("reason").isNull()
    counts = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(valid & (F.col("play_count") >= 5)).alias("n_at_least_5"),
        F.count_if(valid & (F.col("play_count") >= 10)).alias("n_at_least_10"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out_dir}/batch_id={batch_id}")

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest counts per file from a counting stream's change log."""
    changes = spark.read.parquet(out_dir)
    latest = Window.partitionBy("source_file").orderBy(F.desc("batch_id"))
    return (changes.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("source_file", "n_lines", "n_valid", "n_at_least_5", "n_at_least_10"))


# --- story pages ------------------------------------------------------------------------------

STREAM_HIT_COLUMNS = ["fetch_id", "position", "objectID", "title", "url", "points", "num_comments", "author", "created_at"]


def story_hit_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Decode and clean arriving responses into export rows (no state across fetches);
    the file sink commits each micro-batch exactly once."""
    pages = read_stream(spark, source, PAGE_SCHEMA, max_files_per_trigger)
    hits = explode_hits(decode_pages(pages), ["fetch_id"])
    rows = hits.select(
        "fetch_id", "position", "objectID",
        clean_title(F.col("title")).alias("title"), "url", "points", "num_comments", "author",
        local_time(F.col("created_at_i")).alias("created_at"),
    )
    run_to_end(rows.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint))


def story_upsert_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Merge each micro-batch of responses into the story table keyed by story id."""
    pages = read_stream(spark, source, PAGE_SCHEMA, max_files_per_trigger)
    hits = explode_hits(decode_pages(pages), ["fetch_id", "fetched_at"]).select(*S.SNAPSHOT_COLUMNS)
    table = StoryTable(spark, table_path)

    stream_tag = hashlib.md5(checkpoint.encode("utf-8")).hexdigest()[:12]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, part=f"s{stream_tag}b{batch_id}")

    run_to_end(hits.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
