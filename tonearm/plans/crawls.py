"""Jobs over the history of a story crawl: how stories change, what crawls miss and what they fetch twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.functions.text import ENGLISH_STOP_WORDS, tokens, without_words
from tonearm.functions.time import local_time
from tonearm.operators.story_history import overlapping, previous_snapshots, record_before
from tonearm.plans.corpus import CONTENT_TOKENS_SQL
from tonearm.plans.stories import STORY_HITS_SQL, UPSERT_STORY_SNAPSHOTS_SQL, USABLE_FETCHES_SQL
from tonearm.session import materialize
from tonearm.sources.stories import decode_pages, explode_hits
from tonearm.sources.tables import read_table

DAY = 86_400
FETCH_COLUMNS = ["fetch_id", "crawl_id", "cursor_before", "fetched_at", "http_status", "body"]


def _fetches(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    return decode_pages(read_table(spark, tables_dir, "story_pages", FETCH_COLUMNS), fields)


def _stories(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    """Each story once as its newest fetch has it, with the given fields."""
    hits = explode_hits(_fetches(spark, tables_dir, ["objectID", *fields]), ["fetch_id", "fetched_at"])
    newest = F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id")).alias("story")
    return hits.where("objectID is not null").groupBy("objectID").agg(newest).select("objectID", "story.*")


_SNAPSHOTS_SQL = f"""
SELECT h.objectID, h.fetch_id, p.fetched_at, h.points, h.num_comments
FROM ({STORY_HITS_SQL}) h JOIN story_pages p ON p.fetch_id = h.fetch_id WHERE h.objectID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY h.objectID, h.fetch_id ORDER BY h.position) = 1
"""

STORY_SCORE_CHANGES_SQL = f"""
WITH s AS ({_SNAPSHOTS_SQL}),
j AS (SELECT s.*, b.fetch_id AS previous_fetch_id, b.fetched_at AS previous_fetched_at,
             s.points - b.points AS points_change, s.num_comments - b.num_comments AS comments_change,
             row_number() OVER (PARTITION BY s.objectID, s.fetch_id ORDER BY b.fetched_at DESC, b.fetch_id DESC) AS r
      FROM s JOIN s b ON b.objectID = s.objectID AND b.fetched_at < s.fetched_at)
SELECT objectID, fetch_id, fetched_at, previous_fetch_id, previous_fetched_at, points_change, comments_change FROM j WHERE r = 1
"""


def story_score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How points and comments of each fetched-again story changed since the newest earlier fetch that held it."""
    hits = explode_hits(_fetches(spark, tables_dir, ["objectID", "points", "num_comments"]), ["fetch_id", "fetched_at"])
    once = hits.where("objectID is not null").groupBy("objectID", "fetch_id", "fetched_at").agg(
        F.min_by(F.struct("points", "num_comments"), "position").alias("hit")).select("objectID", "fetch_id", "fetched_at", "hit.*")
    changed = previous_snapshots(once, "objectID", "fetched_at", "fetch_id", ["points", "num_comments"]).where("previous is not null")
    return changed.select(
        "objectID", "fetch_id", "fetched_at", F.col("previous.fetch_id").alias("previous_fetch_id"),
        F.col("previous.fetched_at").alias("previous_fetched_at"), (F.col("points") - F.col("previous.points")).alias("points_change"),
        (F.col("num_comments") - F.col("previous.num_comments")).alias("comments_change"))


_PAGE_SPANS_SQL = f"""
SELECT u.fetch_id, u.crawl_id, u.cursor_before, u.fetched_at, (u.body->>'nbHits')::BIGINT AS nb_hits,
       json_array_length(u.body, '$.hits')::BIGINT AS n_hits, h.first_time, h.last_time
FROM ({USABLE_FETCHES_SQL}) u
LEFT JOIN (SELECT fetch_id, min(created_at_i) AS first_time, max(created_at_i) AS last_time FROM ({STORY_HITS_SQL}) GROUP BY fetch_id) h
ON h.fetch_id = u.fetch_id
"""

SKIPPED_BOUNDARY_STORIES_SQL = f"""
WITH f AS ({_PAGE_SPANS_SQL}),
n AS (SELECT crawl_id, cursor_before, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM f GROUP BY crawl_id, cursor_before)
SELECT f.fetch_id, f.crawl_id, f.first_time AS boundary, f.nb_hits - f.n_hits - g.nb_hits AS n_skipped
FROM f JOIN n ON n.crawl_id = f.crawl_id AND n.cursor_before = f.first_time JOIN f g ON g.fetch_id = n.fetch_id
"""


def skipped_boundary_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stories each page lost because the next page begins strictly before the page's oldest second."""
    page = F.col("page")
    fetches = materialize(_fetches(spark, tables_dir, ["created_at_i"]).select(
        "fetch_id", "crawl_id", "cursor_before", "fetched_at", page["nbHits"].alias("nb_hits"), F.size(page["hits"]).alias("n_hits"),
        F.array_min(page["hits"]["created_at_i"]).alias("boundary")))
    following = fetches.groupBy("crawl_id", F.col("cursor_before").alias("boundary")).agg(
        F.max_by(F.struct("nb_hits"), F.struct("fetched_at", "fetch_id")).alias("next"))
    return fetches.join(following, ["crawl_id", "boundary"]).select(
        "fetch_id", "crawl_id", "boundary", (F.col("nb_hits") - F.col("n_hits") - F.col("next.nb_hits")).alias("n_skipped"))


OVERLAPPING_CRAWL_PAGES_SQL = f"""
WITH f AS ({_PAGE_SPANS_SQL}), h AS (SELECT DISTINCT fetch_id, objectID FROM ({STORY_HITS_SQL}) WHERE objectID IS NOT NULL),
p AS (SELECT a.fetch_id AS fetch_a, b.fetch_id AS fetch_b, greatest(a.first_time, b.first_time) AS overlap_from,
             least(a.last_time, b.last_time) AS overlap_to
      FROM f a JOIN f b ON a.fetch_id < b.fetch_id AND a.crawl_id <> b.crawl_id
        AND a.first_time <= b.last_time AND b.first_time <= a.last_time)
SELECT p.*, (SELECT count(*) FROM h x JOIN h y ON x.objectID = y.objectID
             WHERE x.fetch_id = p.fetch_a AND y.fetch_id = p.fetch_b) AS n_shared
FROM p
"""


def overlapping_crawl_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of different crawls that cover the same stretch of story time, with the number of stories in both."""
    hits = F.col("page.hits")
    spans = materialize(_fetches(spark, tables_dir, ["objectID", "created_at_i"]).select(
        "fetch_id", "crawl_id", F.array_min(hits["created_at_i"]).alias("first_time"), F.array_max(hits["created_at_i"]).alias("last_time"),
        F.filter(hits["objectID"], F.isnotnull).alias("stories")))
    pairs = overlapping(spans, "fetch_id", "crawl_id", "first_time", "last_time", carry="stories")
    shared = F.size(F.array_intersect("carried_a", "carried_b")).cast("long")
    return pairs.select(F.col("a").alias("fetch_a"), F.col("b").alias("fetch_b"), "overlap_from", "overlap_to", shared.alias("n_shared"))


AUTHOR_TRACK_RECORD_SQL = f"""
WITH s AS ({UPSERT_STORY_SNAPSHOTS_SQL})
SELECT s.objectID, s.author, s.created_at_i, count(b.objectID) AS n_before, avg(b.points) AS mean_points_before
FROM s LEFT JOIN s b ON b.author = s.author AND b.created_at_i >= s.created_at_i - 30 * {DAY} AND b.created_at_i < s.created_at_i
GROUP BY s.objectID, s.author, s.created_at_i
"""


def author_track_record(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """For each story, how many stories its author posted in the ``days`` before it, and their mean points."""
    stories = _stories(spark, tables_dir, ["author", "created_at_i", "points"])
    known = record_before(stories, "author", "created_at_i", "points", days * DAY)
    mean = F.when(F.col("n_valued") > 0, F.col("sum_before") / F.col("n_valued"))
    return known.select("objectID", "author", "created_at_i", "n_before", mean.alias("mean_points_before"))


_NEW_YORK_MONTH_SQL = "strftime(timezone('America/New_York', to_timestamp(created_at_i)), '%Y-%m')"

RISING_TITLE_TERMS_SQL = f"""
WITH s AS (SELECT objectID, title AS text, {_NEW_YORK_MONTH_SQL} AS month FROM ({UPSERT_STORY_SNAPSHOTS_SQL}) WHERE created_at_i IS NOT NULL),
m AS (SELECT month, strftime((month || '-01')::DATE - INTERVAL 1 MONTH, '%Y-%m') AS before, count(*) AS n FROM s GROUP BY month),
t AS (SELECT month, term, count(*) AS n FROM (SELECT month, unnest(list_distinct({CONTENT_TOKENS_SQL})) AS term FROM s) GROUP BY month, term),
c AS (SELECT m.month, t.term, t.n AS n_stories, t.n / m.n::DOUBLE AS share, coalesce(b.n, 0) / p.n::DOUBLE AS previous_share
      FROM t JOIN m ON m.month = t.month JOIN m p ON p.month = m.before LEFT JOIN t b ON b.month = m.before AND b.term = t.term),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(share - previous_share, 12) DESC, term)::INTEGER AS position
      FROM c WHERE share > previous_share)
SELECT month, position, term, n_stories, share, previous_share FROM r WHERE position <= 20
"""


def rising_title_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """For each month, the ``n`` words whose share of story titles rose most against the month before.

    Every count is entered for its own month and, as the earlier one, for the next, so that both meet in one aggregation.
    """
    month = local_time(F.col("created_at_i"), fmt="yyyy-MM")
    titles = _stories(spark, tables_dir, ["title", "created_at_i"]).where("created_at_i is not null").select(
        month.alias("month"), F.array_distinct(without_words(tokens(F.col("title")), ENGLISH_STOP_WORDS)).alias("terms"))
    # the null term stands for the month's stories, whatever their titles
    counts = titles.select("month", F.explode(F.array_prepend("terms", F.lit(None))).alias("term")).groupBy("month", "term").agg(
        F.count(F.lit(1)).alias("n"))
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    both = counts.select("term", F.explode(F.array(
        F.struct("month", F.col("n").alias("now"), F.lit(0).alias("before")),
        F.struct(following.alias("month"), F.lit(0).alias("now"), F.col("n").alias("before")))).alias("c")).groupBy("c.month", "term").agg(
            F.sum("c.now").alias("now"), F.sum("c.before").alias("before"))
    both = materialize(both)
    months = both.where("term is null and now > 0 and before > 0").select(
        "month", F.col("now").alias("stories"), F.col("before").alias("stories_before"))
    share, previous = F.col("now") / F.col("stories"), F.col("before") / F.col("stories_before")
    risen = both.where("term is not null and now > 0").join(months, "month").select(
        "month", "term", F.col("now").alias("n_stories"), share.alias("share"), previous.alias("previous_share")).where("share > previous_share")
    order = Window.partitionBy("month").orderBy(F.desc(F.round(F.col("share") - F.col("previous_share"), 12)), "term")
    return risen.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n).select(
        "month", "position", "term", "n_stories", "share", "previous_share")
