import random

import pytest

from tonearm.llm.toxicity import fit_toxicity, text_features

DOCS = "doc_id long, text string, score string"
WORDS = [f"word{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]
INSULTS = ["blorp", "blorpish", "Zagnut", "z4gnut"]  # made up for the test


def made_up_text(rng, toxic):
    words = rng.choices(WORDS, k=rng.randint(5, 80))
    if toxic:
        for _ in range(max(1, len(words) // 15)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(made_up_text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(None, 0), ("", 0), ("odd", None)]
    return fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_unseen_texts_are_told_apart(model, frame):
    rng = random.Random(4)
    texts = [(i, made_up_text(rng, i % 2), "old") for i in range(200)]
    rows = model.score(frame(texts, DOCS)).collect()
    assert len(rows) == 200 and all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in rows) >= 196


def test_odd_rows_score_as_clean(model, frame):
    rows = model.score(frame([(1, None, None), (1, None, None), (None, "", ""), (2, "... !!", ""), (3, "worda " * 100_000, "")], DOCS)).collect()
    assert len(rows) == 5 and all(r.score < 0.5 for r in rows)


def test_without_two_labels_the_model_is_a_constant(spark, frame):
    for labels, share in (([], 0.0), ([("a b", 1), ("c", 1)], 1.0), ([("a b", 0)], 0.0)):
        model = fit_toxicity(spark.createDataFrame(labels, "text string, toxic int"))
        assert [r.score for r in model.score(frame([(1, "a b", "")], DOCS)).collect()] == [share]


def test_features_see_insults_by_stem_stand_in_and_distance():
    lexicon = frozenset({"blorp~", "zagnut"})
    density, hits, near, *_, obfuscated, _, _, _ = text_features("You blorpish z@gnut and words", lexicon)
    assert (density, hits, near, obfuscated) == (0.4, 2.0, 0.4, 0.2)
    assert text_features(None, lexicon) == text_features("?!", lexicon) == [0.0] * 9
