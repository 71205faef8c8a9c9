"""Plan shape: scans are pruned and filtered at the source, and relational jobs stay on
the JVM (no Python UDF evaluation)."""

import pytest

from tonearm.operators.plays import encode_plays
from tonearm.plans import corpus, listening, stories


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    listening.user_history_sizes, listening.holdout_split_sizes, listening.cold_holdout_rows,
     corpus.tfidf_vectors,
    corpus.pair_tfidf_similarity, stories.crawl_resume_points,
])
def test_relational_jobs_have_no_python_udf(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_valid_plays_scan_is_pruned_and_filtered(spark, sf_small):
    plan = _plan(listening.user_history_sizes(spark, sf_small))
    assert "PushedFilters: [IsNotNull(song_id), IsNotNull(play_count), GreaterThanOrEqual(play_count,0)]" in plan
    assert "ReadSchema: struct<user_id:string,song_id:string,play_count:int>" in plan


def test_story_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(stories.page_cursors(spark, sf_small))
    assert "cursor_before" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_plays_are_encoded_without_sorting_them(spark):
    plays = spark.range(50).selectExpr("cast(id % 7 as string) user_id", "cast(id % 5 as string) song_id", "1L play_count")
    users = spark.range(7).selectExpr("cast(id as string) user_id", "cast(id as int) user_idx")
    songs = spark.range(5).selectExpr("cast(id as string) song_id", "cast(id as int) song_idx")
    encoded = encode_plays(plays, users, songs)
    assert encoded.where("user_id = user_idx and song_id = song_idx").count() == 50
    plan = _plan(encoded)
    # the same joins for few plays as for many
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan.replace("ShuffledHashJoin", "")
