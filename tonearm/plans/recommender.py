"""Recommender jobs: training with parameter search, evaluation, serving top-N lists.

The trained jobs fit implicit ALS on binary or raw-count ratings of the hash split,
choose the trial with the lowest validation RMSE (earliest on ties, never NaN), report
its test RMSE without refitting, and save the winner with its id dictionaries. Serving
loads that folder and ranks, for every listener, the best titled songs never played.

The ``fixed_factor_*`` jobs run the same selection and ranking with deterministic
MD5-derived factors in place of a trained model, so their results are exact.
"""

from __future__ import annotations

import logging

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators import als as A
from tonearm.operators import catalogue as C
from tonearm.operators import plays as P
from tonearm.operators.factors import best_trial, error_summary, prefix_dot, stand_in_cold, stand_in_vector
from tonearm.operators.ranking import top_unseen
from tonearm.plans.catalogue import SONG_TITLES_SQL, TRACK_COLUMNS
from tonearm.plans.listening import PLAY_COLUMNS, SPLIT_PLAYS_SQL, VALID_PLAYS_SQL, mean_baseline
from tonearm.session import release_shuffles, short_lived_shuffles, work_path, work_table
from tonearm.sources.model_store import StoredModel, load_model, model_exists, save_model
from tonearm.sources.tables import read_table

log = logging.getLogger("tonearm")

MANY_RATINGS = 1_000_000  # from so many on, the trials fitted at the same time share the cores
RATINGS_PER_BLOCK = 20_000_000  # for which one task has room
DEFAULT_FIT = A.Trial(1, rank=10, reg=0.01, iters=10, alpha=0.1)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.valid_plays(read_table(spark, tables_dir, "taste_triplets", PLAY_COLUMNS))


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_tracks", TRACK_COLUMNS)


# --- stand-in factors ------------------------------------------------------------------------

STAND_IN_DIMS = 8


def _stand_in_sql(prefix: str, key: str) -> str:
    return (f"list_transform(range({STAND_IN_DIMS}), lambda j: "
            f"('0x' || substr(md5('{prefix}:' || {key} || ':' || j::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 - 0.5)")


def _cold_sql(prefix: str, key: str) -> str:
    return f"(('0x' || substr(md5('{prefix}:' || {key}), 1, 8))::UBIGINT % 16 = 0)"


def _dot_sql(dims: int) -> str:
    return f"list_sum(list_transform(range({dims}), lambda j: uf[j + 1] * sf[j + 1]))"


_HELD_OUT_STAND_IN_SQL = f"""
SELECT split, CASE WHEN play_count >= 3 THEN 1.0 ELSE 0.0 END AS rating,
       NOT {_cold_sql('u', 'user_id')} AND NOT {_cold_sql('s', 'song_id')} AS warm,
       {_stand_in_sql('u', 'user_id')} AS uf, {_stand_in_sql('s', 'song_id')} AS sf
FROM ({SPLIT_PLAYS_SQL}) WHERE split <> 'train'
"""

FIXED_FACTOR_RMSE_SQL = f"""
WITH h AS (SELECT split, rating, CASE WHEN warm THEN {_dot_sql(STAND_IN_DIMS)} END AS score
           FROM ({_HELD_OUT_STAND_IN_SQL}))
SELECT k.split, count(h.split) AS n_rows, count(h.score) AS n_scored,
       CASE WHEN count(h.score) > 0 THEN sqrt(sum((h.score - h.rating) ^ 2) / count(h.score)) END AS rmse,
       CASE WHEN count(h.split) > 0 THEN sqrt(coalesce(sum((h.score - h.rating) ^ 2), 0) / count(h.split)) END AS rmse_all_rows
FROM (VALUES ('validation'), ('test')) k(split) LEFT JOIN h ON h.split = k.split
GROUP BY k.split
"""


def _held_out_stand_in(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Held-out binary ratings with inline stand-in factors (a pure function of each id,
    so no join or shuffle of the listening rows is needed)."""
    split = P.holdout_split(_valid(spark, tables_dir), seed).where(F.col("split") != "train")
    warm = ~stand_in_cold("u", F.col("user_id")) & ~stand_in_cold("s", F.col("song_id"))
    return split.select(
        "split",
        P.binary_rating(F.col("play_count")).cast("double").alias("rating"),
        F.when(warm, stand_in_vector("u", F.col("user_id"), STAND_IN_DIMS)).alias("uf"),
        F.when(warm, stand_in_vector("s", F.col("song_id"), STAND_IN_DIMS)).alias("sf"),
    )


def fixed_factor_rmse(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """RMSE of stand-in factors on validation and test rows, over scored and over all rows."""
    held = _held_out_stand_in(spark, tables_dir, seed)
    score = prefix_dot(F.col("uf"), F.col("sf"), STAND_IN_DIMS)
    per_split = held.groupBy("split").agg(*error_summary(held, score, F.col("rating")))
    names = spark.createDataFrame([("validation",), ("test",)], "split string")
    out = names.join(F.broadcast(per_split), "split", "left")
    return out.select(
        "split",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        "rmse",
        "rmse_all_rows",
    )


TRIAL_DIMS = (2, 4, 8)

FIXED_FACTOR_TRIALS_SQL = f"""
WITH h AS ({_HELD_OUT_STAND_IN_SQL}),
t AS (SELECT * FROM (VALUES (1, 2), (2, 4), (3, 8)) v(trial, dims)),
s AS (SELECT t.trial, t.dims, h.split, h.rating,
             CASE WHEN h.warm THEN list_sum(list_transform(range(t.dims), lambda j: h.uf[j + 1] * h.sf[j + 1])) END AS score
      FROM t, h),
e AS (SELECT trial, dims,
             count(score) FILTER (WHERE split = 'validation') AS n_scored,
             sqrt(sum((score - rating) ^ 2) FILTER (WHERE split = 'validation')
                  / count(score) FILTER (WHERE split = 'validation')) AS validation_rmse,
             sqrt(sum((score - rating) ^ 2) FILTER (WHERE split = 'test')
                  / count(score) FILTER (WHERE split = 'test')) AS test_rmse_all
      FROM s GROUP BY trial, dims),
b AS (SELECT trial FROM e WHERE validation_rmse IS NOT NULL AND NOT isnan(validation_rmse)
      ORDER BY validation_rmse, trial LIMIT 1)
SELECT e.trial::INTEGER AS trial, e.dims::INTEGER AS dims, e.n_scored, e.validation_rmse,
       coalesce(e.trial = (SELECT trial FROM b), false) AS is_best,
       CASE WHEN e.trial = (SELECT trial FROM b) THEN e.test_rmse_all END AS test_rmse
FROM e
"""


def fixed_factor_trials(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Trial selection over three stand-in models (2, 4 and 8 factor elements).

    Every trial's validation and test errors come out of one pass over the held-out
    rows; only the best trial's test RMSE is reported.
    """
    held = _held_out_stand_in(spark, tables_dir, seed)
    aggs = []
    for trial, dims in enumerate(TRIAL_DIMS, start=1):
        score = prefix_dot(F.col("uf"), F.col("sf"), dims)
        for split in ("validation", "test"):
            in_split = F.col("split") == split
            sq = F.when(in_split & score.isNotNull(), F.pow(score - F.col("rating"), 2))
            aggs += [F.sum(sq).alias(f"sq_{trial}_{split}"),
                     F.count_if(in_split & score.isNotNull()).alias(f"n_{trial}_{split}")]
    totals = held.agg(*aggs)
    rows = []
    for trial, dims in enumerate(TRIAL_DIMS, start=1):
        def rmse(split: str):
            n = F.col(f"n_{trial}_{split}")
            return F.when(n > 0, F.sqrt(F.col(f"sq_{trial}_{split}") / n))
        rows.append(totals.select(
            F.lit(trial).alias("trial"), F.lit(dims).alias("dims"),
            F.col(f"n_{trial}_validation").alias("n_scored"),
            rmse("validation").alias("validation_rmse"), rmse("test").alias("_test"),
        ))
    trials = rows[0].unionByName(rows[1]).unionByName(rows[2])
    trials = trials.withColumn("is_best", best_trial(trials))
    return trials.select(
        "trial", "dims", "n_scored", "validation_rmse", "is_best",
        F.when(F.col("is_best"), F.col("_test")).alias("test_rmse"),
    )


FIXED_FACTOR_TOP_SONGS_SQL = f"""
WITH p AS ({VALID_PLAYS_SQL}),
pp AS (SELECT DISTINCT user_id, song_id FROM p),
t AS (SELECT st.song_id, st.title FROM ({SONG_TITLES_SQL}) st WHERE st.song_id IN (SELECT song_id FROM p)),
u AS (SELECT user_id, {_stand_in_sql('u', 'user_id')} AS uf FROM (SELECT DISTINCT user_id FROM p)
      WHERE NOT {_cold_sql('u', 'user_id')}),
s AS (SELECT song_id, title, {_stand_in_sql('s', 'song_id')} AS sf FROM t WHERE NOT {_cold_sql('s', 'song_id')}),
c AS (SELECT u.user_id, s.song_id, s.title, round({_dot_sql(STAND_IN_DIMS)}, 9) AS score
      FROM u CROSS JOIN s
      WHERE NOT EXISTS (SELECT 1 FROM pp WHERE pp.user_id = u.user_id AND pp.song_id = s.song_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id) AS rank FROM c)
SELECT user_id, rank::INTEGER AS rank, song_id, title, score FROM r WHERE rank <= 20
"""


def fixed_factor_top_songs(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The 20 best unseen titled songs per listener under stand-in factors, with titles."""
    valid = _valid(spark, tables_dir)
    users = valid.select("user_id").distinct().where(~stand_in_cold("u", F.col("user_id")))
    users = users.select("user_id", stand_in_vector("u", F.col("user_id"), STAND_IN_DIMS).alias("features"))
    titled = C.titled_songs(valid.select("song_id").distinct(), _tracks(spark, tables_dir))
    songs = titled.where(~stand_in_cold("s", F.col("song_id"))).select(
        "song_id", stand_in_vector("s", F.col("song_id"), STAND_IN_DIMS).alias("features")
    )
    ranked = top_unseen(users, songs, valid.select("user_id", "song_id"), n, round_decimals=9)
    return ranked.join(titled, "song_id").select("user_id", "rank", "song_id", "title", "score")


# --- trained models ----------------------------------------------------------------------------

def encoded_ratings(spark: SparkSession, tables_dir: str, mode: str = "binary", seed: int = 42):
    """``user_idx, song_idx, rating, split``, written once for all who read them, plus the user and song dictionaries."""
    valid = _valid(spark, tables_dir)
    users, songs = P.user_dictionary(valid), P.song_dictionary(valid)
    rating = (P.binary_rating(F.col("play_count")) if mode == "binary" else F.col("play_count")).cast("double")
    # split before the joins, so that each join can leave the long id behind
    rated = valid.select("user_id", "song_id", rating.alias("rating"), P.split_column(seed).alias("split"))
    ratings = P.with_dense_ids(rated, users, songs).select("user_idx", "song_idx", "rating", "split")
    return work_table(ratings, "ratings"), users, songs


def default_model_dir(spark: SparkSession, tables_dir: str, mode: str) -> str:
    """Where the model trained on a table folder is kept, under the work folder."""
    tag = hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "models", f"{mode}-{tag}")


def fit_blocks(cores: int, at_once: int, ratings: int) -> int | None:
    """Factor blocks of each of ``at_once`` fits; None, the usual number, for few ratings."""
    if ratings < MANY_RATINGS:
        return None
    return max(2, cores // max(2, at_once), -(-ratings // RATINGS_PER_BLOCK))


def fits_at_once(cores: int, parallelism: int, ratings: int) -> int:
    """How many trials are fitted at the same time: for many ratings so many that two blocks each fill the cores."""
    return parallelism if ratings < MANY_RATINGS or parallelism < 2 else max(parallelism, cores // 2)


def train_recommender(spark: SparkSession, tables_dir: str, mode: str = "binary", preset: str | dict | None = None,
                      model_dir: str | None = None, seed: int = 42, with_baseline: bool = False,
                      parallelism: int = 4) -> DataFrame:
    """Grid-search implicit ALS, select by validation RMSE, test the winner, save it.

    Returns one row per trial. Up to ``parallelism`` trials are fitted concurrently (each
    fit is seeded, and results are gathered by trial number, so the outcome does not
    depend on scheduling). Each iteration of a fit sends a factor to every block that needs it, so from ``MANY_RATINGS``
    on more trials are fitted at once, each with only as many blocks as its share of the cores. The fits read the
    ratings that have weight, which are written once for all. The shuffle files of a trial are removed when it ends,
    so the search takes the disk of the fits that run.
    """
    ratings, users, songs = encoded_ratings(spark, tables_dir, mode, seed)
    with short_lived_shuffles(spark):
        summary = ratings.agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("user_idx").alias("users"),
            F.count_distinct("song_idx").alias("songs"),
            F.count_if(F.col("split") == "train").alias("train"),
            F.count_if(F.col("split") == "validation").alias("validation"),
            F.count_if(F.col("split") == "test").alias("test"),
        ).first()
        log.info("%s ratings: %d from %d listeners on %d songs; train %d, validation %d, test %d", mode,
                 summary["n"], summary["users"], summary["songs"], summary["train"], summary["validation"], summary["test"])
        train = ratings.where(F.col("split") == "train").select("user_idx", "song_idx", "rating")
        train = work_table(A.rows_with_weight(train), "train")
        validation = ratings.where(F.col("split") == "validation")
        test = ratings.where(F.col("split") == "test")
        trials = A.grid(preset or mode)
        cores = spark.sparkContext.defaultParallelism
        at_once = max(1, min(fits_at_once(cores, parallelism, summary["n"]), len(trials)))
        blocks = fit_blocks(cores, at_once, summary["n"])

        def run(trial: A.Trial):
            model = A.fit(train, trial, seed, blocks)
            return model, A.evaluate(model, validation)

        rows, best_model, best_rmse, best_idx = [], None, None, None
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            # read as they end, so that only the best model so far is kept
            for i, (model, result) in enumerate(pool.map(run, trials)):
                trial, rmse = trials[i], result["rmse"]
                rows.append((trial.trial, trial.rank, trial.reg, trial.iters, trial.alpha,
                             int(result["n_rows"]), int(result["n_scored"]), rmse))
                if rmse is not None and rmse == rmse and (best_rmse is None or rmse < best_rmse):
                    best_model, best_rmse, best_idx = model, rmse, i
                del model
                release_shuffles(spark)
        test_rmse = A.evaluate(best_model, test)["rmse"] if best_model is not None else None
        trial_rows = [r + (i == best_idx, test_rmse if i == best_idx else None) for i, r in enumerate(rows)]
        schema = ("trial int, rank int, reg double, iters int, alpha double, n_validation long, "
                  "n_scored long, validation_rmse double, is_best boolean, test_rmse double")
        table = spark.createDataFrame(trial_rows, schema)
        if with_baseline:
            base = mean_baseline(ratings.select("split", "rating")).first()["test_rmse"]
            improvement = F.when(F.col("is_best"), (F.lit(base) - F.col("test_rmse")) / F.lit(base) * 100)
            table = table.withColumn("baseline_rmse", F.lit(base).cast("double")).withColumn(
                "improvement_pct", improvement.cast("double"))
        if best_model is not None:
            save_model(best_model, users, songs, model_dir or default_model_dir(spark, tables_dir, mode), table)
        return table


def train_binary_recommender(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Grid search on binary ratings; saves the winner with its dictionaries."""
    return train_recommender(spark, tables_dir, "binary", model_dir=model_dir)


def train_count_recommender(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Grid search on raw play counts, compared with the mean baseline; saves the winner."""
    return train_recommender(spark, tables_dir, "counts", model_dir=model_dir, with_baseline=True)


def als_implicit_fit(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """User and song factors of one implicit ALS fit on the binary training split."""
    ratings, _, _ = encoded_ratings(spark, tables_dir, "binary", seed)
    model = A.fit(ratings.where(F.col("split") == "train"), DEFAULT_FIT, seed)
    return A.factor_table(model)


def score_holdout_pairs(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Test rows scored once each by a fitted model; rows with an unknown id are left out."""
    ratings, _, _ = encoded_ratings(spark, tables_dir, "binary", seed)
    model = A.fit(ratings.where(F.col("split") == "train"), DEFAULT_FIT, seed)
    test = ratings.where(F.col("split") == "test").select("user_idx", "song_idx", F.col("rating").cast("int").alias("rating"))
    scored = model.transform(test).where(~F.isnan("prediction"))
    return scored.select("user_idx", "song_idx", "rating", F.col("prediction").cast("double").alias("score"))


def save_reload_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Save the winner of the search with its dictionaries, restore it, and score the test rows with both.

    Returns ``user_id, song_id, fitted_score, restored_score`` for each distinct test pair
    the model can score; serving from the stored folder must reproduce the winner's scores
    exactly.
    """
    winner = saved_model(spark, tables_dir)
    path = save_model(winner.model, winner.users, winner.songs, model_dir or work_path(spark, "models", "saved", unique=True),
                      winner.trials)
    stored = load_model(spark, path)
    test = P.holdout_split(_valid(spark, tables_dir), seed).where(F.col("split") == "test")
    test = P.encode_plays(test, winner.users, winner.songs).select("user_idx", "song_idx").distinct()
    fitted = winner.model.transform(test).withColumnRenamed("prediction", "fitted_score")
    restored = stored.model.transform(test).withColumnRenamed("prediction", "restored_score")
    both = fitted.join(restored, ["user_idx", "song_idx"]).where(~F.isnan("fitted_score"))
    named = both.join(stored.users, "user_idx").join(stored.songs, "song_idx")
    return named.select("user_id", "song_id", F.col("fitted_score").cast("double"), F.col("restored_score").cast("double"))


def saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> StoredModel:
    """The model saved by the binary training job, which runs first when the folder holds none."""
    model_dir = model_dir or default_model_dir(spark, tables_dir, "binary")
    if not model_exists(spark, model_dir):
        train_binary_recommender(spark, tables_dir, model_dir)
    return load_model(spark, model_dir)


def rank_songs_for(users: DataFrame, stored: StoredModel, tracks: DataFrame, played: DataFrame, n: int) -> DataFrame:
    """``user_id, rank, song_id, title, score``: the N best titled songs of the model for listeners given as
    ``user_id, features``, without those in ``played`` (``user_id, song_idx``)."""
    candidates = (
        stored.model.itemFactors.select(F.col("id").alias("song_idx"), "features")
        .join(stored.songs, "song_idx").join(C.song_titles(tracks), "song_id")
    )
    ranked = top_unseen(users, candidates.select("song_idx", "features"), played, n, song_key="song_idx")
    return ranked.join(candidates.select("song_idx", "song_id", "title"), "song_idx").select(
        "user_id", "rank", "song_id", "title", "score")


def rank_titled_songs(stored: StoredModel, tracks: DataFrame, played: DataFrame, n: int,
                      listeners: DataFrame | None = None) -> DataFrame:
    """As :func:`rank_songs_for`, for all listeners of the model or those in ``listeners`` (``user_idx``);
    ``played`` has ``user_idx, song_idx``."""
    users = stored.model.userFactors.select(F.col("id").alias("user_idx"), "features")
    if listeners is not None:
        users = users.join(listeners, "user_idx", "left_semi")
    # the dense ids are shorter to shuffle than the listeners' own
    ranked = rank_songs_for(users.withColumnRenamed("user_idx", "user_id"), stored, tracks,
                            played.withColumnRenamed("user_idx", "user_id"), n)
    return ranked.withColumnRenamed("user_id", "user_idx").join(stored.users, "user_idx").select(
        "user_id", "rank", "song_id", "title", "score")


def recommend_unseen_songs(spark: SparkSession, tables_dir: str, model_dir: str | None = None, n: int = 20,
                           out_path: str | None = None) -> DataFrame:
    """For every listener in the saved model, the N best titled songs never played.

    Loads the model saved by the binary training job (training it first when the folder
    holds none), ranks with :func:`top_unseen`, writes the table and returns it.
    """
    stored = saved_model(spark, tables_dir, model_dir)
    played = P.encode_plays(_valid(spark, tables_dir), stored.users, stored.songs).select("user_idx", "song_idx")
    named = rank_titled_songs(stored, _tracks(spark, tables_dir), played, n)
    out_path = out_path or work_path(spark, "recommendations", unique=True)
    named.write.parquet(out_path)
    return spark.read.parquet(out_path)


def recommendation_report_lines(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                                n: int = 20) -> DataFrame:
    """Each listener's recommendations as ranked report lines, ``' 1: <title>'``.

    The rank is right-aligned in two characters, as in the listening history report.
    """
    recs = recommend_unseen_songs(spark, tables_dir, model_dir, n)
    return recs.select("user_id", "rank", C.recommendation_line(F.col("rank"), F.col("title")).alias("line"))


SINGLE_FIT_GRID = {"rank": [DEFAULT_FIT.rank], "reg": [DEFAULT_FIT.reg], "iters": [DEFAULT_FIT.iters],
                   "alpha": [DEFAULT_FIT.alpha]}


def quick_recommendations(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The shortest end-to-end path: one seeded implicit fit on the binary training split,
    saved with its dictionaries, then the N best unseen titled songs for every listener."""
    model_dir = default_model_dir(spark, tables_dir, "binary-single-fit")
    if not model_exists(spark, model_dir):
        train_recommender(spark, tables_dir, "binary", SINGLE_FIT_GRID, model_dir=model_dir).collect()
    return recommend_unseen_songs(spark, tables_dir, model_dir, n)
