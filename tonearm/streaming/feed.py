"""Story counts and crawl repairs kept up to date while responses arrive, in whatever order.

Crawls run backwards in time and are repeated, so nothing may be dropped for being late, which a watermark would do. Each
micro-batch instead reads that part of the stored state which its own times can touch, and writes only what
is new as a part named by the batch. A batch that runs again after a failure keeps a part it had finished and looks at
earlier parts only, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.sources.stories import decode_pages, explode_hits, parse_pages
from tonearm.sources.tables import path_exists, write_once
from tonearm.streaming.jobs import PAGE_SCHEMA, read_stream, run_to_end

HOUR = 3600
STORY_HOUR_SCHEMA = "hour long, objectID string, batch_id long"
FETCH_SCHEMA = "fetch_id long, cursor_before long, fetched_at timestamp, is_usable boolean, batch_id long"
REPAIR_SCHEMA = "fetch_id long, repaired_by long, repaired_at timestamp, batch_id long"


def _parts(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The parts that a stream has written, or only those of earlier batches; none is an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(path)
    return parts if before is None else parts.where(F.col("batch_id") < before)


def story_hour_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Store each story once for the UTC hour in which it was created, when a response first brings it."""
    pages = decode_pages(read_stream(spark, source, PAGE_SCHEMA, max_files_per_trigger), ["objectID", "created_at_i"])
    hour = F.floor(F.col("created_at_i") / HOUR) * HOUR
    seen = explode_hits(pages, []).where("objectID is not null and created_at_i is not null").select(hour.alias("hour"), "objectID")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        stories = batch.distinct().persist()
        try:
            first, last = stories.agg(F.min("hour"), F.max("hour")).first()
            known = _parts(spark, out_dir, STORY_HOUR_SCHEMA, batch_id).where(F.col("hour").between(first, last))
            write_once(stories.join(known, ["hour", "objectID"], "left_anti").sortWithinPartitions("hour"),
                       f"{out_dir}/batch_id={batch_id}")
        finally:
            stories.unpersist()

    run_to_end(seen.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint))


def read_story_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour, n_stories`` as counted so far, newest hour first."""
    counts = _parts(spark, out_dir, STORY_HOUR_SCHEMA).groupBy("hour").agg(F.count(F.lit(1)).alias("n_stories"))
    return counts.select(F.timestamp_seconds("hour").alias("hour"), "n_stories").orderBy(F.desc("hour"))


def fetch_repair_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, hours: int = 24,
                        max_files_per_trigger: int | None = None) -> None:
    """Match failed fetches with usable ones of the same cursor that came at most ``hours`` later.

    A batch is matched with itself and with earlier fetches less than ``hours`` from its own; older ones are never read again.
    """
    pages = read_stream(spark, source, PAGE_SCHEMA, max_files_per_trigger)
    fetches = parse_pages(pages, ["objectID"]).select("fetch_id", "cursor_before", "fetched_at", "is_usable")
    reach = F.expr(f"interval {hours} hours")

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_once(batch, f"{out_dir}/fetches/batch_id={batch_id}")
            first, last = batch.agg(F.min("fetched_at"), F.max("fetched_at")).first()
            near = F.col("fetched_at").between(F.lit(first) - reach, F.lit(last) + reach)
            known = _parts(spark, f"{out_dir}/fetches", FETCH_SCHEMA, batch_id).where(near).unionByName(
                batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
            failed = known.where("not is_usable").select("fetch_id", "cursor_before", F.col("fetched_at").alias("failed_at"), "batch_id")
            good = known.where("is_usable").select(F.col("fetch_id").alias("repaired_by"), "cursor_before",
                                                   F.col("fetched_at").alias("repaired_at"), F.col("batch_id").alias("good_batch"))
            new = (F.col("batch_id") == batch_id) | (F.col("good_batch") == batch_id)
            in_time = (F.col("repaired_at") > F.col("failed_at")) & (F.col("repaired_at") <= F.col("failed_at") + reach)
            write_once(_earliest(failed.join(good, "cursor_before").where(new & in_time)),
                       f"{out_dir}/repairs/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_to_end(fetches.writeStream.foreachBatch(match_batch).option("checkpointLocation", checkpoint))


def _earliest(matches: DataFrame) -> DataFrame:
    """Each failed fetch with its earliest repair, the smallest fetch on ties."""
    best = F.min(F.struct("repaired_at", "repaired_by")).alias("best")
    return matches.groupBy("fetch_id").agg(best).select("fetch_id", "best.repaired_by", "best.repaired_at")


def read_fetch_repairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every failed fetch with the fetch that made it good, null while it is open."""
    failed = _parts(spark, f"{out_dir}/fetches", FETCH_SCHEMA).where("not is_usable")
    repairs = _earliest(_parts(spark, f"{out_dir}/repairs", REPAIR_SCHEMA))
    return failed.join(repairs, "fetch_id", "left").select(
        "fetch_id", "cursor_before", F.col("fetched_at").alias("failed_at"), "repaired_by", "repaired_at")
