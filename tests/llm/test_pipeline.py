"""The corpus pipeline and the corpus queries over stored tables."""

import os

import pytest

import corpus_pipeline
from shelfwise.llm import queries


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_their_promises(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "size", "shard", "slot"]
    kept = {r.doc_id for r in result.collect()}
    leaked = {r.doc_id for r in queries.find_benchmark_leaks(spark, folder).collect()}
    assert kept and not kept & leaked
    assert kept <= {r.doc_id for r in docs.where("text is not null").collect()}


def test_stages_accept_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_stay_when_no_language_is_known(spark, lang):
    texts = ["A plain text.", "день", "12 !!", "", None]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}


def test_documents_get_the_language_they_lack(spark):
    """Two languages made up from different syllables."""
    texts = [("ba be bo da de do " * 9, "aa"), ("ki ku ri ru ti tu " * 9, "bb")]
    rows = [(i, *texts[i % 2]) for i in range(20)] + [(20, texts[0][0] + "da", None), (21, texts[1][0] + "ri", "und"), (22, "7", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    named = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert named == {i: texts[i % 2][1] for i in range(22)}
    kept = corpus_pipeline.identify_language(spark, docs, "", ["bb"])
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(1, 22, 2))


def test_language_predictions_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = queries.predict_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert held.where("lang = lang_pred").count() > 0.97 * held.count() > 0
