"""Listening rows: validity, ratings, splits and their summaries.

A listening row is ``user_id, song_id, play_count``. A row is a *valid play* when
``song_id`` and ``play_count`` are present and the count is not negative; ids compare
exactly as stored (case and padding matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.keys import unit_hash
from tonearm.operators.ids import dense_ids

POSITIVE_THRESHOLD = 3
SPLITS = ("train", "validation", "test")
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)


def valid_plays(plays: DataFrame) -> DataFrame:
    """Rows with a song id and a non-negative play count; repeats kept."""
    return plays.where(
        F.col("song_id").isNotNull() & F.col("play_count").isNotNull() & (F.col("play_count") >= 0)
    )


def binary_rating(count: Column, threshold: int = POSITIVE_THRESHOLD) -> Column:
    """1 when the play count reaches the threshold, else 0 (zero ratings are kept)."""
    return F.when(count >= threshold, F.lit(1)).otherwise(F.lit(0))


def user_dictionary(valid: DataFrame) -> DataFrame:
    """``user_id, user_idx``: dense listener ids in key order."""
    return dense_ids(valid, "user_id", "user_idx")


def song_dictionary(valid: DataFrame) -> DataFrame:
    """``song_id, song_idx``: dense song ids in key order."""
    return dense_ids(valid, "song_id", "song_idx")


def with_dense_ids(rows: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """The rows (``user_id, song_id`` and more) with their ``user_idx`` and ``song_idx``.

    The rows are only hashed, not sorted: sorting so many for a merge join could write them to disk again.
    Adaptive execution splits the partitions of a dominant listener or song.
    """
    return rows.join(users.hint("shuffle_hash"), "user_id").join(songs.hint("shuffle_hash"), "song_id")


def encode_plays(valid: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Attach dense user and song ids to every valid play."""
    return with_dense_ids(valid, users, songs).select(
        "user_idx", "user_id", "song_id", "play_count", "song_idx"
    )


def encoded_valid_plays(plays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid plays with ids, plus the user and song dictionaries they were encoded with."""
    valid = valid_plays(plays.select("user_id", "song_id", "play_count"))
    users = user_dictionary(valid)
    songs = song_dictionary(valid)
    return encode_plays(valid, users, songs), users, songs


def binary_feedback(encoded: DataFrame, threshold: int = POSITIVE_THRESHOLD) -> DataFrame:
    """``user_idx, song_idx, rating``: 1 when the count reaches the threshold, else 0."""
    return encoded.select("user_idx", "song_idx", binary_rating(F.col("play_count"), threshold).alias("rating"))


def count_feedback(encoded: DataFrame) -> DataFrame:
    """``user_idx, song_idx, rating``: the raw play count as a double."""
    return encoded.select("user_idx", "song_idx", F.col("play_count").cast("double").alias("rating"))


def positive_feedback(ratings: DataFrame) -> DataFrame:
    """Only ratings above zero; raises ``ValueError`` when none exist."""
    positive = ratings.where(F.col("rating") > 0)
    if positive.isEmpty():
        raise ValueError("no positive ratings in the listening history")
    return positive


def split_column(seed: int = 42, user: str = "user_id", song: str = "song_id",
                 weights: tuple[float, float, float] = SPLIT_WEIGHTS) -> Column:
    """train / validation / test from a seeded MD5 hash of ``seed:user:song``.

    Hashing the key (not drawing random numbers) keeps repeated pairs together and makes
    the split independent of partitioning and of recomputation.
    """
    u = unit_hash(seed, F.col(user), F.col(song))
    train_cut = weights[0]
    validation_cut = weights[0] + weights[1]
    return (
        F.when(u < train_cut, F.lit("train"))
        .when(u < validation_cut, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def holdout_split(valid: DataFrame, seed: int = 42) -> DataFrame:
    """The rows with their hash split (train, validation or test)."""
    return valid.withColumn("split", split_column(seed))


def random_split_sizes(valid: DataFrame, seed: int = 42,
                       weights: tuple[float, float, float] = SPLIT_WEIGHTS) -> DataFrame:
    """Sizes of an independent random 0.6/0.2/0.2 split (``randomSplit`` semantics).

    The random draw is projected once per row before it is bucketed, so every branch of
    the bucketing sees the same number.
    """
    u = F.col("_u")
    split = (
        F.when(u < weights[0], F.lit("train"))
        .when(u < weights[0] + weights[1], F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    drawn = valid.select(F.rand(seed).alias("_u"))
    counts = drawn.select(split.alias("split")).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return complete_splits(counts)


def split_names(spark) -> DataFrame:
    """The three split names as a small frame."""
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")


def complete_splits(counts: DataFrame, fill_cols: list[str] | None = None) -> DataFrame:
    """Make sure each of the three splits has a row, filling counts with 0."""
    cols = fill_cols or [c for c in counts.columns if c != "split"]
    out = split_names(counts.sparkSession).join(F.broadcast(counts), "split", "left")
    return out.select("split", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
