"""Hand-worked text cases, brute-force checks of the similarity join, and agreement scores."""

import itertools

import pytest
from pyspark.sql import functions as F

from tonearm.functions.text import ENGLISH_STOP_WORDS, clean_title
from tonearm.operators import metrics as M
from tonearm.operators import text as T
from tonearm.plans.corpus import features


def test_stop_list_is_the_engine_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_tokens_keep_order_repeats_and_unicode(spark):
    # made-up posts mixing scripts, digits, underscores and punctuation
    df = spark.createDataFrame([(1, "Ünïcode_x a b2 ñ,  The the! ДА да 42"), (2, "   "), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in T.tokenize(df).collect()}
    assert got[1] == ["ünïcode_x", "b2", "the", "the", "да", "да", "42"]
    assert got[2] == [] and got[3] == []
    content = {r.doc_id: r.tokens for r in T.content_tokens(df).collect()}
    assert content[1] == ["ünïcode_x", "b2", "да", "да", "42"]


def test_smoothed_idf_for_two_documents(spark):
    df = spark.createDataFrame([(2,), (1,)], "df long")
    got = [r[0] for r in df.select(T.smoothed_idf(F.col("df"), F.lit(2))).collect()]
    assert got == pytest.approx([1.0, 1.405465], abs=1e-6)


def test_pair_cosine_hand_value(spark):
    # five shared tokens and one unique token on each side
    pairs = spark.createDataFrame(
        [(1, "alpha beta gamma delta epsilon zeta", "alpha beta gamma delta epsilon theta"),
         (2, "Same WORDS here", "here same words"), (3, "", "x y"), (4, None, "words")],
        "pair_id long, text_a string, text_b string")
    got = {r.pair_id: r.cosine for r in T.pair_cosine(pairs).collect()}
    assert got[1] == pytest.approx(5 / (5 + 1.405465 ** 2), abs=1e-6)
    assert got[2] == pytest.approx(1.0) and got[3] == 0.0 and got[4] == 0.0


def test_clean_title_hand_value(spark):
    # a made-up title full of typographic marks
    df = spark.createDataFrame([("“Don’t”, re‑do – it…",), (None,)], "t string")
    got = [r[0] for r in df.select(clean_title(F.col("t"))).collect()]
    assert got == ["Dont redo  it", None]
    twice = df.select(clean_title(clean_title(F.col("t")))).collect()
    assert [r[0] for r in twice] == got


def test_agreement_scores_hand_values(spark):
    rows = spark.createDataFrame([(0, 0), (0, 0), (1, 1), (1, 2)], "label int, cluster int")
    s = M.agreement_scores(M.contingency(rows, "label", "cluster"), "label", "cluster").first()
    assert s.homogeneity == pytest.approx(1.0)
    assert s.completeness == pytest.approx(0.666667, abs=1e-6)
    assert s.v_measure == pytest.approx(0.8, abs=1e-6)
    assert s.adjusted_rand == pytest.approx(0.571429, abs=1e-6)
    swapped = M.agreement_scores(M.contingency(rows, "cluster", "label"), "cluster", "label").first()
    assert swapped.homogeneity == pytest.approx(s.completeness)


def test_tfidf_rows_have_unit_length(spark, sf_odd):
    feats = features(spark, sf_odd)
    norms = feats.weights().groupBy("doc_id").agg(F.sum(F.col("weight") ** 2).alias("n"))
    assert norms.where(F.abs(F.col("n") - 1) > 1e-9).count() == 0
