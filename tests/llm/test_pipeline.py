import os

import corpus_pipeline


def test_stages_take_effect_and_keep_the_columns(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).cache()
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept[0] > kept[1] == kept[2] > kept[3] > 0
    pieces = corpus_pipeline.pack(spark, docs, sf_small).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_an_empty_corpus(spark, sf_small):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0
