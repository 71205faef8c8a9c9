"""Top-N ranking against brute force, and laws of the trained recommender."""

import numpy as np
import pytest
from pyspark.sql import functions as F


def _factors(rng, n, dims, prefix, zero=()):
    rows = []
    for i in range(n):
        vec = [0.0] * dims if i in zero else [float(x) for x in np.round(rng.normal(size=dims), 1)]
        rows.append((f"{prefix}{i:03d}", vec))
    return rows


def _brute_force(users, songs, played, n, decimals):
    out = {}
    for u, uf in users:
        cands = [(round(float(np.dot(uf, sf)), decimals), s) for s, sf in songs if (u, s) not in played]
        cands.sort(key=lambda t: (-t[0], t[1]))
        out[u] = [(s, sc) for sc, s in cands[:n]]
    return out


def test_trained_recommendations_exclude_played_songs(spark, sf_small, scratch):
    from tonearm.plans.recommender import recommend_unseen_songs, train_recommender

    preset = {"rank": [3], "reg": [0.1], "iters": [3], "alpha": [1.0]}
    trials = train_recommender(spark, sf_small, "binary", preset, model_dir=f"{scratch}/model").collect()
    assert sum(t.is_best for t in trials) == 1
    recs = recommend_unseen_songs(spark, sf_small, model_dir=f"{scratch}/model", out_path=f"{scratch}/recs")
    plays = spark.read.parquet(f"{sf_small}/taste_triplets.parquet").where("play_count >= 0")
    assert recs.join(plays, ["user_id", "song_id"], "left_semi").count() == 0
    ranks = recs.groupBy("user_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert ranks.where("m <> n OR m > 20").count() == 0


def test_saved_model_scores_identically(spark, sf_small, scratch):
    from tonearm.plans.recommender import save_reload_model

    rows = save_reload_model(spark, sf_small, model_dir=f"{scratch}/saved").collect()
    assert rows and all(r.fitted_score == r.restored_score for r in rows)


@pytest.fixture(scope="module")
def counted(spark, sf_small, tmp_path_factory):
    from tonearm.plans.recommender import train_count_recommender

    path = str(tmp_path_factory.mktemp("counts"))
    return path, train_count_recommender(spark, sf_small, path).collect()


def test_the_count_search_covers_its_grid_and_is_compared_with_the_mean(spark, sf_small, counted):
    from tonearm.plans.listening import mean_baseline_rmse

    _, trials = counted
    assert [(t.rank, t.reg, t.iters, t.alpha) for t in trials] == [
        (rank, reg, 5, alpha) for rank in (5, 10) for reg in (0.01, 0.1, 1.0) for alpha in (0.1, 10.0)]
    best, = (t for t in trials if t.is_best)
    assert best.validation_rmse == min(t.validation_rmse for t in trials)
    baseline = mean_baseline_rmse(spark, sf_small).where("mode = 'counts'").first().test_rmse
    assert best.baseline_rmse == pytest.approx(baseline)
    assert best.improvement_pct == pytest.approx((baseline - best.test_rmse) / baseline * 100)
    assert all(t.test_rmse is None and t.improvement_pct is None for t in trials if not t.is_best)


def test_report_lines_follow_the_ranked_lists(spark, sf_small, counted):
    from tonearm.plans.recommender import recommend_unseen_songs, recommendation_report_lines

    titles = {(r.user_id, r["rank"]): r.title for r in recommend_unseen_songs(spark, sf_small, counted[0], 12).collect()}
    lines = {(r.user_id, r["rank"]): r.line for r in recommendation_report_lines(spark, sf_small, counted[0], 12).collect()}
    assert lines == {(user, rank): f"{rank:2d}: {title}" for (user, rank), title in titles.items()}


def test_held_out_pairs_are_scored_once_each_by_their_factors(spark, sf_small):
    from tonearm.plans.listening import binary_feedback, holdout_split
    from tonearm.plans.recommender import als_implicit_fit, score_holdout_pairs

    factors = {(r.side, r.idx): np.array(r.features) for r in als_implicit_fit(spark, sf_small).collect()}
    scored = score_holdout_pairs(spark, sf_small).collect()
    rated = {(r.user_idx, r.song_idx, r.rating) for r in binary_feedback(spark, sf_small).collect()}
    assert {(r.user_idx, r.song_idx, r.rating) for r in scored} <= rated and 0 < len(scored)
    assert len(scored) <= holdout_split(spark, sf_small).where("split = 'test'").count()
    for r in scored[:500]:
        assert r.score == pytest.approx(float(factors["user", r.user_idx] @ factors["song", r.song_idx]), abs=1e-4)


def test_concurrent_fits_on_many_ratings_share_the_cores():
    from tonearm.plans import recommender

    assert recommender.fit_blocks(12, 4, 40_000_000) == 3
    assert recommender.fit_blocks(12, 1, 40_000_000) == 6
    assert recommender.fit_blocks(12, 4, 200_000_000) == 10  # no task gets more than it has room for
    assert recommender.fit_blocks(12, 4, 500_000) is None


def test_more_trials_are_fitted_at_once_on_many_ratings():
    from tonearm.plans import recommender

    assert recommender.fits_at_once(12, 4, 40_000_000) == 6
    assert recommender.fits_at_once(4, 4, 40_000_000) == 4
    assert recommender.fits_at_once(12, 1, 40_000_000) == 1
    assert recommender.fits_at_once(12, 4, 500_000) == 4
