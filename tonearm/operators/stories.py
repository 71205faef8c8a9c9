"""Story-feed operators: export rows, page cursors, resume points, paging and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.text import clean_title
from tonearm.functions.time import local_time

PAGE_SIZE = 1000
SNAPSHOT_COLUMNS = ["objectID", "title", "url", "points", "num_comments", "author", "created_at_i", "fetched_at", "fetch_id"]


def export_rows(hits: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """The seven export columns: cleaned title, local creation time, the rest as decoded."""
    return hits.select(
        clean_title(F.col("title")).alias("title"),
        "url",
        "points",
        "num_comments",
        "author",
        local_time(F.col("created_at_i"), tz).alias("created_at"),
        "objectID",
    )


def page_cursors(decoded: DataFrame, page_size: int = PAGE_SIZE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per usable fetch: hits, nbHits, the oldest story time (next cursor), last-page flag, and the ``keep`` columns."""
    times = F.transform(F.col("page.hits"), lambda h: h["created_at_i"])
    return decoded.select(
        "fetch_id",
        "crawl_id",
        "page_no",
        F.size("page.hits").cast("int").alias("n_hits"),
        F.col("page.nbHits").alias("nb_hits"),
        F.array_min(times).alias("oldest_created_at_i"),
        (F.col("page.nbHits") < page_size).alias("is_last"),
        *keep,
    )


def resume_points(fetches: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per crawl: fetch counts, the last good page, its oldest story time and completion.

    ``fetches``: every fetch (``crawl_id``); ``cursors``: :func:`page_cursors` with
    ``fetched_at``. Ties on a page go to the latest ``fetched_at``, then ``fetch_id``.
    """
    order = F.struct("page_no", "fetched_at", "fetch_id")
    last = cursors.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_usable"),
        F.max_by(F.struct("page_no", "oldest_created_at_i", "is_last"), order).alias("_last"),
    )
    totals = fetches.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_fetches"))
    joined = totals.join(last, "crawl_id", "left")
    return joined.select(
        "crawl_id",
        "n_fetches",
        F.coalesce(F.col("n_usable"), F.lit(0)).cast("long").alias("n_usable"),
        F.col("_last.page_no").alias("last_page_no"),
        F.col("_last.oldest_created_at_i").alias("resume_cursor"),
        F.coalesce(F.col("_last.is_last"), F.lit(False)).alias("finished"),
    )


def distinct_stories(hits: DataFrame) -> DataFrame:
    """``objectID, created_at_i`` once per story id."""
    return hits.where(F.col("objectID").isNotNull()).groupBy("objectID").agg(
        F.max("created_at_i").alias("created_at_i")
    )


def page_before(stories: DataFrame, cursor_time: int, cursor_id: int | None = None,
                page_size: int = PAGE_SIZE) -> DataFrame:
    """The newest ``page_size`` stories strictly before the (time, id) cursor.

    Ordering by (time, numeric id) makes the cursor a total order, so stories sharing the
    boundary second are neither skipped nor repeated by the next page. The cut is a
    distributed top-k; only the page itself is numbered.
    """
    id_num = F.col("objectID").try_cast("decimal(38,0)")
    before = F.col("created_at_i") < cursor_time
    if cursor_id is not None:
        before = before | ((F.col("created_at_i") == cursor_time) & (id_num < F.lit(cursor_id)))
    keyed = stories.where(before).withColumn("_id", id_num)
    top = keyed.orderBy(F.desc("created_at_i"), F.desc("_id")).limit(page_size)
    position = F.row_number().over(Window.orderBy(F.desc("created_at_i"), F.desc("_id"))).cast("int")
    return top.select(position.alias("position"), "objectID", "created_at_i")


def latest_snapshots(hits: DataFrame) -> DataFrame:
    """One row per story id from its newest fetch (latest ``fetched_at``, then ``fetch_id``).

    ``max_by`` over a struct is a partial aggregation, and picking a maximum is
    associative and idempotent: merging the same fetches again, or in another order,
    gives the same table.
    """
    values = F.struct(*[c for c in SNAPSHOT_COLUMNS if c != "objectID"])
    order = F.struct("fetched_at", "fetch_id")
    latest = hits.where(F.col("objectID").isNotNull()).groupBy("objectID").agg(F.max_by(values, order).alias("_v"))
    return latest.select("objectID", *[F.col(f"_v.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "objectID"])
