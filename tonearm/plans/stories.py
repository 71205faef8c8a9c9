"""Jobs over stored story-search responses: decoding, cleaning, cursors and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.text import TITLE_MARKS, clean_title
from tonearm.functions.time import local_time
from tonearm.operators import stories as S
from tonearm.session import work_path
from tonearm.sources.stories import EXPORT_COLUMNS, decode_pages, explode_hits, write_stories_csv
from tonearm.sources.story_table import StoryTable
from tonearm.sources.tables import read_table

PAGE_COLUMNS = ["fetch_id", "crawl_id", "page_no", "fetched_at", "http_status", "body"]


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "story_pages", PAGE_COLUMNS)


def _hits(spark: SparkSession, tables_dir: str, fields: list[str] | None = None,
          keep: tuple[str, ...] = ("fetch_id", "crawl_id")) -> DataFrame:
    return explode_hits(decode_pages(_pages(spark, tables_dir), fields), list(keep))


# --- SQL fragments ------------------------------------------------------------------------

USABLE_FETCHES_SQL = """
SELECT * FROM story_pages
WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.hits') = 'ARRAY'
"""

STORY_HITS_SQL = f"""
WITH u AS ({USABLE_FETCHES_SQL}),
h AS (SELECT fetch_id, crawl_id, fetched_at, unnest(json_extract(body, '$.hits[*]')) AS hit,
             unnest(range(json_array_length(body, '$.hits')::BIGINT)) AS position FROM u)
SELECT fetch_id, crawl_id, position::INTEGER AS position, hit->>'objectID' AS objectID, hit->>'title' AS title,
       hit->>'url' AS url, (hit->>'points')::BIGINT AS points, (hit->>'num_comments')::BIGINT AS num_comments,
       hit->>'author' AS author, (hit->>'created_at_i')::BIGINT AS created_at_i
FROM h
"""

_HITS_WITH_FETCH_SQL = STORY_HITS_SQL.replace(
    "hit->>'author' AS author,", "hit->>'author' AS author, fetched_at,"
)

_CLEAN_TITLE_SQL = "translate(title, '" + TITLE_MARKS + "', '')"
_LOCAL_TIME_SQL = (
    "strftime(timezone('America/New_York', to_timestamp(created_at_i)), '%Y-%m-%d %H:%M:%S')"
)


def story_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per hit of every usable fetch, with its fetch and position."""
    hits = _hits(spark, tables_dir)
    return hits.select("fetch_id", "crawl_id", "position", "objectID", "title", "url", "points",
                       "num_comments", "author", "created_at_i")


CLEAN_STORY_TITLES_SQL = f"""
SELECT DISTINCT title, {_CLEAN_TITLE_SQL} AS clean_title FROM ({STORY_HITS_SQL}) WHERE title IS NOT NULL
"""


def clean_story_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct story title with its cleaned form."""
    titles = _hits(spark, tables_dir, ["title"], keep=()).where(F.col("title").isNotNull()).select("title").distinct()
    return titles.select("title", clean_title(F.col("title")).alias("clean_title"))


STORY_LOCAL_TIMES_SQL = f"""
SELECT DISTINCT created_at_i, {_LOCAL_TIME_SQL} AS created_at
FROM ({STORY_HITS_SQL}) WHERE created_at_i IS NOT NULL
"""


def story_local_times(spark: SparkSession, tables_dir: str, tz: str = "America/New_York") -> DataFrame:
    """Every distinct creation time as wall-clock text in ``tz``."""
    times = _hits(spark, tables_dir, ["created_at_i"], keep=()).where(F.col("created_at_i").isNotNull())
    times = times.select("created_at_i").distinct()
    return times.select("created_at_i", local_time(F.col("created_at_i"), tz).alias("created_at"))


BACKFILL_STORY_FEED_SQL = f"""
SELECT {_CLEAN_TITLE_SQL} AS title, url, points, num_comments, author, {_LOCAL_TIME_SQL} AS created_at, objectID
FROM ({STORY_HITS_SQL})
"""


def backfill_story_feed(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        single_file: bool = False) -> DataFrame:
    """The seven-column export of every hit of every usable fetch, written as CSV.

    Pages are appended without removing duplicates, so a story fetched twice is
    exported twice. Returns the export rows.
    """
    rows = S.export_rows(_hits(spark, tables_dir))
    out_path = out_path or work_path(spark, "story_feed_csv", unique=True)
    write_stories_csv(rows, out_path, single_file)
    return rows.select(*EXPORT_COLUMNS)


PAGE_CURSORS_SQL = f"""
SELECT fetch_id, crawl_id, page_no, json_array_length(body, '$.hits')::INTEGER AS n_hits,
       (body->>'nbHits')::BIGINT AS nb_hits,
       (SELECT min((h->>'created_at_i')::BIGINT) FROM (SELECT unnest(json_extract(body, '$.hits[*]')) AS h)) AS oldest_created_at_i,
       (body->>'nbHits')::BIGINT < 1000 AS is_last
FROM ({USABLE_FETCHES_SQL})
"""


def page_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable fetch: hits, nbHits, oldest story time and last-page flag."""
    decoded = decode_pages(_pages(spark, tables_dir), ["created_at_i"])
    return S.page_cursors(decoded)


CRAWL_RESUME_POINTS_SQL = f"""
WITH c AS (
  SELECT p.crawl_id, p.page_no, p.fetched_at, p.fetch_id, pc.oldest_created_at_i, pc.is_last
  FROM ({PAGE_CURSORS_SQL}) pc JOIN story_pages p ON p.fetch_id = pc.fetch_id),
last AS (SELECT crawl_id, count(*) AS n_usable,
                arg_max(page_no, (page_no, fetched_at, fetch_id)) AS last_page_no,
                arg_max(oldest_created_at_i, (page_no, fetched_at, fetch_id)) AS resume_cursor,
                arg_max(is_last, (page_no, fetched_at, fetch_id)) AS finished
         FROM c GROUP BY crawl_id),
t AS (SELECT crawl_id, count(*) AS n_fetches FROM story_pages GROUP BY crawl_id)
SELECT t.crawl_id, t.n_fetches, coalesce(last.n_usable, 0) AS n_usable, last.last_page_no,
       last.resume_cursor, coalesce(last.finished, false) AS finished
FROM t LEFT JOIN last ON last.crawl_id = t.crawl_id
"""


def crawl_resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: where a stopped crawl resumes and whether it finished."""
    pages = _pages(spark, tables_dir)
    decoded = decode_pages(pages, ["created_at_i"])
    return S.resume_points(pages.select("crawl_id"), S.page_cursors(decoded, keep=("fetched_at",)))


STORY_PAGE_AT_CURSOR_SQL = f"""
WITH s AS (SELECT objectID, max(created_at_i) AS created_at_i FROM ({STORY_HITS_SQL})
           WHERE objectID IS NOT NULL GROUP BY objectID)
SELECT row_number() OVER (ORDER BY created_at_i DESC, objectID::DECIMAL(38,0) DESC)::INTEGER AS position,
       objectID, created_at_i
FROM s WHERE created_at_i < 1483228800
ORDER BY created_at_i DESC, objectID::DECIMAL(38,0) DESC LIMIT 1000
"""


def story_page_at_cursor(spark: SparkSession, tables_dir: str, cursor_time: int = 1483228800,
                         cursor_id: int | None = None, page_size: int = S.PAGE_SIZE) -> DataFrame:
    """One page of the newest stories before a (time, id) cursor."""
    stories = S.distinct_stories(_hits(spark, tables_dir, ["objectID", "created_at_i"], keep=()))
    return S.page_before(stories, cursor_time, cursor_id, page_size)


UPSERT_STORY_SNAPSHOTS_SQL = f"""
SELECT objectID,
       arg_max(title, (fetched_at, fetch_id)) AS title, arg_max(url, (fetched_at, fetch_id)) AS url,
       arg_max(points, (fetched_at, fetch_id)) AS points, arg_max(num_comments, (fetched_at, fetch_id)) AS num_comments,
       arg_max(author, (fetched_at, fetch_id)) AS author, arg_max(created_at_i, (fetched_at, fetch_id)) AS created_at_i,
       max(fetched_at) AS fetched_at, max_by(fetch_id, (fetched_at, fetch_id)) AS fetch_id
FROM ({_HITS_WITH_FETCH_SQL}) WHERE objectID IS NOT NULL GROUP BY objectID
"""


def snapshot_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of every usable fetch with the fetch's time and id."""
    hits = _hits(spark, tables_dir, keep=("fetch_id", "fetched_at"))
    return hits.select(*S.SNAPSHOT_COLUMNS)


def upsert_story_snapshots(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every fetched story into the persistent table keyed by story id; newest wins."""
    table = StoryTable(spark, table_path or work_path(spark, "story_table", unique=True))
    table.merge(snapshot_hits(spark, tables_dir))
    return table.read()
