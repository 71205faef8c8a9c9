"""Jobs over raw listening counts: validity, dense ids, ratings, splits and profiles.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the tables; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import logging
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators import plays as P
from tonearm.operators.ids import distinct_keys, further_ids
from tonearm.session import materialize, work_path
from tonearm.sources.tables import read_table, write_once

log = logging.getLogger("tonearm")

PLAY_COLUMNS = ["user_id", "song_id", "play_count"]

# --- shared SQL fragments -------------------------------------------------------------

VALID_PLAYS_SQL = """
SELECT user_id, song_id, play_count FROM taste_triplets
WHERE song_id IS NOT NULL AND play_count IS NOT NULL AND play_count >= 0
"""


def _split_sql(seed: int = 42) -> str:
    u = f"(('0x' || substr(md5('{seed}:' || user_id || ':' || song_id), 1, 8))::UBIGINT / 4294967296.0)"
    return f"CASE WHEN {u} < 0.6 THEN 'train' WHEN {u} < 0.8 THEN 'validation' ELSE 'test' END"


SPLIT_PLAYS_SQL = f"SELECT *, {_split_sql()} AS split FROM ({VALID_PLAYS_SQL})"

ENCODED_PLAYS_SQL = f"""
SELECT (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_idx, user_id, song_id, play_count,
       (dense_rank() OVER (ORDER BY song_id) - 1)::INTEGER AS song_idx
FROM ({VALID_PLAYS_SQL})
"""


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taste_triplets", PLAY_COLUMNS)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.valid_plays(_plays(spark, tables_dir))


# --- counts over the raw table ----------------------------------------------------------

COUNT_PLAY_THRESHOLDS_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE play_count >= 5) AS n_at_least_5,
       count(*) FILTER (WHERE play_count >= 10) AS n_at_least_10
FROM taste_triplets
"""


def count_play_thresholds(spark: SparkSession, tables_dir: str, thresholds: tuple[int, ...] = (5, 10)) -> DataFrame:
    """All rows, and rows whose play count reaches each threshold (inclusive), in one pass."""
    plays = read_table(spark, tables_dir, "taste_triplets", ["play_count"])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col("play_count") >= t).alias(f"n_at_least_{t}") for t in thresholds]
    return plays.agg(*aggs)


RATINGS_SUMMARY_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT song_id) AS n_songs
FROM ({VALID_PLAYS_SQL})
"""


def ratings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays, distinct listeners and distinct songs in one aggregation."""
    valid = _valid(spark, tables_dir)
    return valid.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("song_id").alias("n_songs"),
    )


DISTINCT_LISTEN_KEYS_SQL = f"""
SELECT DISTINCT 'user' AS kind, user_id AS id FROM ({VALID_PLAYS_SQL})
UNION ALL
SELECT DISTINCT 'song' AS kind, song_id AS id FROM ({VALID_PLAYS_SQL})
"""


def distinct_listen_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listener and song ids of the valid plays, tagged by kind."""
    valid = _valid(spark, tables_dir)
    users = distinct_keys(valid, "user_id").select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    songs = distinct_keys(valid, "song_id").select(F.lit("song").alias("kind"), F.col("song_id").alias("id"))
    return users.unionByName(songs)


# --- dense ids and encoding ---------------------------------------------------------------

DENSE_USER_IDS_SQL = f"""
SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS user_idx
FROM (SELECT DISTINCT user_id FROM ({VALID_PLAYS_SQL}))
"""

DENSE_SONG_IDS_SQL = f"""
SELECT song_id, (row_number() OVER (ORDER BY song_id) - 1)::INTEGER AS song_idx
FROM (SELECT DISTINCT song_id FROM ({VALID_PLAYS_SQL}))
"""


def dense_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener of the valid plays with its dense id."""
    return P.user_dictionary(_valid(spark, tables_dir))


def dense_song_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song of the valid plays with its dense id."""
    return P.song_dictionary(_valid(spark, tables_dir))


ENCODE_LISTEN_IDS_SQL = ENCODED_PLAYS_SQL


def write_encoded(encoded: DataFrame, users: DataFrame, songs: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the encoded plays and both dictionaries as Parquet under ``out_dir``, as its first delivery.

    Each table has a partition for every delivery, so that later ones can be added exactly once.
    """
    tables = {"plays": encoded, "user_ids": users, "song_ids": songs}
    for name, rows in tables.items():
        rows.write.parquet(f"{out_dir}/{name}/delivery=first")
    return {name: f"{out_dir}/{name}" for name in tables}


def encode_listen_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every valid play with dense user and song ids and write the three tables.

    Writes ``plays``, ``user_ids`` and ``song_ids`` under ``out_dir`` (a fresh folder in
    the shared work area by default), logs how many rows were left out as not valid, and
    returns the encoded plays read back from storage.
    """
    plays = _plays(spark, tables_dir)
    encoded, users, songs = P.encoded_valid_plays(plays)
    out_dir = out_dir or work_path(spark, "encoded", unique=True)
    paths = write_encoded(encoded, users, songs, out_dir)
    written = spark.read.parquet(paths["plays"]).drop("delivery")
    left_out = plays.count() - written.count()
    log.info("encode_listen_ids: wrote %s; rows left out as not valid: %d", paths, left_out)
    return written


def _all_ids_sql(key: str) -> str:
    return f"""
SELECT {key}, (row_number() OVER (ORDER BY known DESC, {key}) - 1)::INTEGER AS idx
FROM (SELECT {key}, max(known) AS known
      FROM (SELECT {key}, 1 AS known FROM ({VALID_PLAYS_SQL}) UNION ALL SELECT {key}, 0 FROM new_plays) GROUP BY {key})"""


ENCODE_NEW_HISTORIES_SQL = f"""
WITH new_plays AS (SELECT * FROM listener_history WHERE song_id IS NOT NULL AND play_count >= 0),
u AS ({_all_ids_sql('user_id')}), s AS ({_all_ids_sql('song_id')})
SELECT u.idx AS user_idx, user_id, song_id, play_count, s.idx AS song_idx
FROM new_plays JOIN u USING (user_id) JOIN s USING (song_id)
"""


def encode_new_histories(spark: SparkSession, tables_dir: str, encoded_dir: str | None = None,
                         delivery: str | None = None) -> DataFrame:
    """Add newly reported histories to the encoded plays; existing ids keep their numbers.

    ``encoded_dir`` is a folder written by :func:`encode_listen_ids`, which runs first where
    none is given. New plays and the ids of new listeners and songs are added to its three
    tables as a partition named ``delivery``; nothing in them is rewritten. A job that failed can run
    again under the same name: what it had added stays and is not added twice. Without a name each
    run counts as a new delivery. Returns the new plays.
    """
    if encoded_dir is None:
        encoded_dir = work_path(spark, "encoded", unique=True)
        encode_listen_ids(spark, tables_dir, encoded_dir)
    history = read_table(spark, tables_dir, "listener_history", PLAY_COLUMNS)
    new = P.valid_plays(history)
    part = f"delivery={quote(delivery or uuid.uuid4().hex, safe='')}"
    known = {key: spark.read.parquet(f"{encoded_dir}/{key}s").drop("delivery") for key in ("user_id", "song_id")}
    added = {key: materialize(further_ids(ids, new, key, key.replace("_id", "_idx"))) for key, ids in known.items()}
    users, songs = (known[key].unionByName(added[key]) for key in known)
    encoded = materialize(P.encode_plays(new, users, songs))
    for key, ids in added.items():
        write_once(ids, f"{encoded_dir}/{key}s/{part}")
    write_once(encoded, f"{encoded_dir}/plays/{part}")
    log.info("encode_new_histories: added to %s; rows left out as not valid: %d", encoded_dir, history.count() - encoded.count())
    return encoded


BINARY_FEEDBACK_SQL = f"""
SELECT user_idx, song_idx, CASE WHEN play_count >= 3 THEN 1 ELSE 0 END AS rating
FROM ({ENCODED_PLAYS_SQL})
"""

COUNT_FEEDBACK_SQL = f"""
SELECT user_idx, song_idx, play_count::DOUBLE AS rating FROM ({ENCODED_PLAYS_SQL})
"""

POSITIVE_FEEDBACK_SQL = f"SELECT * FROM ({BINARY_FEEDBACK_SQL}) WHERE rating > 0"


def _encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded, _, _ = P.encoded_valid_plays(_plays(spark, tables_dir))
    return encoded


def binary_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary ratings of every valid play on dense ids, zeros kept."""
    return P.binary_feedback(_encoded(spark, tables_dir))


def count_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-count ratings of every valid play on dense ids."""
    return P.count_feedback(_encoded(spark, tables_dir))


def positive_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the positive binary ratings; fails when there are none."""
    return P.positive_feedback(P.binary_feedback(_encoded(spark, tables_dir)))


# --- splits --------------------------------------------------------------------------

HOLDOUT_SPLIT_SQL = SPLIT_PLAYS_SQL

HOLDOUT_SPLIT_SIZES_SQL = f"""
SELECT s.split, count(p.split) AS n_rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN ({SPLIT_PLAYS_SQL}) p ON p.split = s.split
GROUP BY s.split
"""

SPLIT_THRESHOLD_PROFILE_SQL = f"""
SELECT s.split, count(p.split) AS n_rows,
       count(*) FILTER (WHERE p.play_count >= 3) AS n_at_least_3,
       count(*) FILTER (WHERE p.play_count >= 5) AS n_at_least_5,
       count(*) FILTER (WHERE p.play_count >= 10) AS n_at_least_10
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN ({SPLIT_PLAYS_SQL}) p ON p.split = s.split
GROUP BY s.split
"""

COLD_HOLDOUT_ROWS_SQL = f"""
WITH s AS ({SPLIT_PLAYS_SQL}),
tu AS (SELECT DISTINCT user_id FROM s WHERE split = 'train'),
ts AS (SELECT DISTINCT song_id FROM s WHERE split = 'train'),
h AS (
  SELECT s.split, tu.user_id IS NULL AS cold_user, ts.song_id IS NULL AS cold_song
  FROM s LEFT JOIN tu ON s.user_id = tu.user_id LEFT JOIN ts ON s.song_id = ts.song_id
  WHERE s.split <> 'train')
SELECT k.split, count(h.split) AS n_rows,
       count(*) FILTER (WHERE h.cold_user) AS n_cold_user,
       count(*) FILTER (WHERE h.cold_song) AS n_cold_song,
       count(*) FILTER (WHERE h.cold_user OR h.cold_song) AS n_cold
FROM (VALUES ('validation'), ('test')) k(split) LEFT JOIN h ON h.split = k.split
GROUP BY k.split
"""


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every valid play with its seeded hash split."""
    return P.holdout_split(_valid(spark, tables_dir), seed)


def holdout_split_sizes(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Valid plays per split, all three splits present."""
    split = P.holdout_split(_valid(spark, tables_dir), seed)
    return P.complete_splits(split.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows")))


def random_split_sizes(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Sizes of a seeded random 0.6 / 0.2 / 0.2 split of the valid plays."""
    return P.random_split_sizes(_valid(spark, tables_dir), seed)


def split_threshold_profile(spark: SparkSession, tables_dir: str, seed: int = 42,
                            thresholds: tuple[int, ...] = (3, 5, 10)) -> DataFrame:
    """Valid plays per split at or above each play-count threshold."""
    split = P.holdout_split(_valid(spark, tables_dir), seed)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col("play_count") >= t).alias(f"n_at_least_{t}") for t in thresholds]
    return P.complete_splits(split.groupBy("split").agg(*aggs))


def cold_holdout_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Held-out rows whose listener or song has no training row."""
    split = P.holdout_split(_valid(spark, tables_dir), seed)
    train = split.where(F.col("split") == "train")
    train_users = distinct_keys(train, "user_id").withColumn("_warm_user", F.lit(True))
    train_songs = distinct_keys(train, "song_id").withColumn("_warm_song", F.lit(True))
    held_out = split.where(F.col("split") != "train")
    held = (
        held_out.join(train_users, "user_id", "left").join(train_songs, "song_id", "left")
        .select(
            "split",
            F.col("_warm_user").isNull().alias("cold_user"),
            F.col("_warm_song").isNull().alias("cold_song"),
        )
    )
    counts = held.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("cold_user").alias("n_cold_user"),
        F.count_if("cold_song").alias("n_cold_song"),
        F.count_if(F.col("cold_user") | F.col("cold_song")).alias("n_cold"),
    )
    return P.complete_splits(counts).where(F.col("split") != "train")


# --- per-key profiles -------------------------------------------------------------------

REPEATED_PLAY_PAIRS_SQL = """
SELECT user_id, song_id, count(*) AS n_rows, count(DISTINCT play_count) AS n_distinct_counts,
       min(play_count) AS min_count, max(play_count) AS max_count
FROM taste_triplets WHERE song_id IS NOT NULL
GROUP BY user_id, song_id HAVING count(*) >= 2
"""


def repeated_play_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener-song pairs on two or more rows.

    Aggregated in two steps (pair and count first, then pair) so that a pair repeated
    very many times is combined on the map side instead of in one task.
    """
    rows = _plays(spark, tables_dir).where(F.col("song_id").isNotNull())
    per_count = rows.groupBy("user_id", "song_id", "play_count").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_count.groupBy("user_id", "song_id")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count("play_count").alias("n_distinct_counts"),
            F.min("play_count").alias("min_count"),
            F.max("play_count").alias("max_count"),
        )
        .where(F.col("n_rows") >= 2)
    )


USER_HISTORY_SIZES_SQL = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT song_id) AS n_songs,
       sum(play_count)::BIGINT AS total_plays, count(*) FILTER (WHERE play_count >= 3) AS n_positive
FROM ({VALID_PLAYS_SQL}) GROUP BY user_id
"""


def per_pair_totals(valid: DataFrame) -> DataFrame:
    """One row per (user, song): rows, summed plays and positive rows."""
    return valid.groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("play_count").cast("long")).alias("total_plays"),
        F.count_if(F.col("play_count") >= P.POSITIVE_THRESHOLD).alias("n_positive"),
    )


def user_history_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: rows, distinct songs, plays and positive rows.

    Pairs are combined first, so a listener holding a large share of all rows is
    summed from partial results rather than in a single task.
    """
    pairs = per_pair_totals(_valid(spark, tables_dir))
    return pairs.groupBy("user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_songs"),
        F.sum("total_plays").alias("total_plays"),
        F.sum("n_positive").alias("n_positive"),
    )


MEAN_BASELINE_RMSE_SQL = f"""
WITH s AS ({SPLIT_PLAYS_SQL}),
r AS (
  SELECT 'counts' AS mode, split, play_count::DOUBLE AS rating FROM s
  UNION ALL
  SELECT 'binary' AS mode, split, CASE WHEN play_count >= 3 THEN 1.0 ELSE 0.0 END FROM s),
m AS (SELECT mode, avg(rating) AS mean_rating FROM r WHERE split <> 'test' GROUP BY mode)
SELECT m.mode, m.mean_rating, count(r.rating) AS n_test,
       sqrt(avg((m.mean_rating - r.rating) * (m.mean_rating - r.rating))) AS test_rmse
FROM m LEFT JOIN r ON r.mode = m.mode AND r.split = 'test'
GROUP BY m.mode, m.mean_rating
"""


def mean_baseline(split_ratings: DataFrame, *by: str) -> DataFrame:
    """Test RMSE of predicting the mean train-plus-validation rating (``split, rating``), for each group of ``by``.

    Means and mean squares come from one pass; the error of a constant follows from them.
    """
    rating = F.col("rating").cast("double")
    in_test = F.col("split") == "test"
    moments = split_ratings.groupBy(*by).agg(
        F.avg(F.when(~in_test, rating)).alias("mean_rating"), F.count_if(in_test).alias("n_test"),
        F.avg(F.when(in_test, rating)).alias("_mean"), F.avg(F.when(in_test, rating * rating)).alias("_square"))
    mean = F.col("mean_rating")
    error = F.sqrt(F.greatest(F.lit(0.0), F.col("_square") - 2 * mean * F.col("_mean") + mean * mean))
    known = mean.isNotNull() & F.col("_mean").isNotNull()
    return moments.select(*by, "mean_rating", "n_test", F.when(known, error).alias("test_rmse"))


def mean_baseline_rmse(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Test RMSE of the mean-rating baseline for raw-count and binary ratings, from one scan."""
    count = F.col("play_count")
    modes = F.array(*[F.struct(F.lit(mode).alias("mode"), rating.cast("double").alias("rating"))
                      for mode, rating in (("counts", count), ("binary", P.binary_rating(count)))])
    split = P.holdout_split(_valid(spark, tables_dir), seed)
    return mean_baseline(split.select("split", F.explode(modes).alias("r")).select("split", "r.*"), "mode")
