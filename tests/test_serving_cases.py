"""Jobs on a saved model, held against plain Python over its factors."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tonearm.plans import listening
from tonearm.plans.recommender import train_recommender

GRID = {"rank": [3], "reg": [0.1], "iters": [2, 3], "alpha": [1.0]}


@pytest.fixture(scope="module")
def model_dir(spark, sf_small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("served"))
    train_recommender(spark, sf_small, "binary", GRID, model_dir=path)
    return path


@pytest.fixture(scope="module")
def titled(spark, sf_small):
    return {r.song_id for r in spark.read.parquet(f"{sf_small}/song_tracks.parquet").select("song_id").distinct().collect()}


def dot(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


def lists(rows, key, value, score):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[key], r["rank"])):
        assert r["rank"] == len(found[r[key]]) + 1
        found[r[key]].append((r[value], r[score]))
    return found


def test_new_histories_extend_the_encoded_tables(spark, sf_small, scratch):
    before = listening.encode_listen_ids(spark, sf_small, f"{scratch}/plays").count()
    known = {r.user_id: r.user_idx for r in spark.read.parquet(f"{scratch}/plays/user_ids").collect()}
    new = listening.encode_new_histories(spark, sf_small, f"{scratch}/plays")
    ids = {r.user_id: r.user_idx for r in spark.read.parquet(f"{scratch}/plays/user_ids").collect()}
    assert known.items() <= ids.items() and len(ids) > len(known)
    assert sorted(ids.values()) == list(range(len(ids)))
    songs = spark.read.parquet(f"{scratch}/plays/song_ids")
    assert songs.agg(F.max("song_idx") + 1, F.count_distinct("song_id")).first() == (songs.count(), songs.count())
    assert spark.read.parquet(f"{scratch}/plays/plays").count() == before + new.count()


def test_a_delivery_that_failed_halfway_is_added_once(spark, sf_small, scratch):
    listening.encode_listen_ids(spark, sf_small, f"{scratch}/whole")
    listening.encode_listen_ids(spark, sf_small, f"{scratch}/halted")
    new = sorted(map(tuple, listening.encode_new_histories(spark, sf_small, f"{scratch}/whole", "May").collect()))
    # a run that stopped after it had written the listeners' ids
    spark.read.parquet(f"{scratch}/whole/user_ids/delivery=May").write.parquet(f"{scratch}/halted/user_ids/delivery=May")
    for _ in range(2):
        assert sorted(map(tuple, listening.encode_new_histories(spark, sf_small, f"{scratch}/halted", "May").collect())) == new
    for table in ("plays", "user_ids", "song_ids"):
        whole, halted = (sorted(map(str, spark.read.parquet(f"{scratch}/{run}/{table}").collect())) for run in ("whole", "halted"))
        assert whole == halted
