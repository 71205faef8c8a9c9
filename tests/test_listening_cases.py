"""Hand-worked cases and invariants for ids, ratings, splits and error measures."""

import math

import pytest
from pyspark.sql import functions as F

from tonearm.operators import plays as P
from tonearm.operators.ids import dense_ids
from tonearm.session import materialize

# made-up listening rows with shortened ids, for a hand-worked encoding
SIX_PLAYS = [
    ("b8", "SOC", 1), ("b8", "SODA", 1), ("b8", "SODD", 5),
    ("89", "SOF", 5), ("89", "SOJC", 5), ("89", "SOJQ", 5),
]
SCHEMA = "user_id string, song_id string, play_count int"


def test_six_plays_encoding(spark):
    plays = spark.createDataFrame(SIX_PLAYS, SCHEMA)
    encoded, users, songs = P.encoded_valid_plays(plays)
    got = {(r.user_id, r.song_id): (r.user_idx, r.song_idx) for r in encoded.collect()}
    assert got[("b8", "SOC")] == (1, 0)
    assert got[("b8", "SODD")] == (1, 2)
    assert got[("89", "SOF")] == (0, 3)
    assert got[("89", "SOJQ")] == (0, 5)
    ratings = sorted(tuple(r) for r in P.binary_feedback(encoded).collect())
    assert ratings == [(0, 3, 1), (0, 4, 1), (0, 5, 1), (1, 0, 0), (1, 1, 0), (1, 2, 1)]


def test_binary_rating_values(spark):
    df = spark.createDataFrame([(2,), (3,), (4,)], "c int")
    assert [r[0] for r in df.select(P.binary_rating(F.col("c"))).collect()] == [0, 1, 1]


def test_validity_rules(spark):
    rows = [("u", "S1", 0), ("u", None, 3), ("u", "S2", None), ("u", "S3", -1), ("u", "S4", 7)]
    valid = P.valid_plays(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.song_id for r in valid.collect()) == ["S1", "S4"]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_are_a_key_order_bijection(spark, parts):
    # made-up keys: mixed case, padding and non-ASCII, to check code-point order
    keys = ["b", "a", "B", "a ", " a", "é", "z", "SO1", "so1", "Z", "ab", "a"] * 3
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.idx for r in dense_ids(df, "k", "idx", num_partitions=parts).collect()}
    expected = {k: i for i, k in enumerate(sorted(set(keys)))}
    assert got == expected


def test_positive_feedback_fails_when_empty(spark):
    ratings = spark.createDataFrame([(0, 0, 0), (1, 1, 0)], "user_idx int, song_idx int, rating int")
    with pytest.raises(ValueError):
        P.positive_feedback(ratings)


def test_splits_are_disjoint_complete_and_keep_pairs_together(spark, sf_odd):
    from tonearm.plans.listening import holdout_split

    split = holdout_split(spark, sf_odd)
    per_pair = split.groupBy("user_id", "song_id").agg(F.count_distinct("split").alias("n"))
    assert per_pair.where(F.col("n") > 1).count() == 0
    assert split.where(~F.col("split").isin("train", "validation", "test")).count() == 0


def test_random_split_sizes_within_bounds(spark, sf_odd):
    from tonearm.plans.listening import random_split_sizes

    sizes = {r.split: r.n_rows for r in random_split_sizes(spark, sf_odd).collect()}
    n = sum(sizes.values())
    for name, p in zip(("train", "validation", "test"), (0.6, 0.2, 0.2)):
        assert abs(sizes[name] - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_a_dominant_listener_is_split_over_join_tasks(spark):
    # made-up rows: one listener holds nearly all of them
    rows = [("hot", f"S{i}", i % 4) for i in range(60_000)] + [(f"u{i}", f"S{i % 5}", 1) for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    users = materialize(df.select("user_id").distinct())
    lowered = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in lowered}
    try:
        for key, value in lowered.items():
            spark.conf.set(key, value)
        joined = df.join(users.withColumnRenamed("user_id", "u"), df.user_id == F.col("u"))
        assert len(joined.collect()) == 62_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
