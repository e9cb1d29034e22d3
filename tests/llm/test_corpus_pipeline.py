"""Stages of the corpus pipeline on odd rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, text string, n_chars long"
ENGLISH = "the river runs past the old mill and the children watch the water from the bridge"
GERMAN = "der alte Mann sitzt auf der Bank und wartet auf den Zug nach der kleinen Stadt"


def documents(spark, rows):
    return spark.createDataFrame([(i, "site", lang, text, len(text or "")) for i, lang, text in rows], SCHEMA)


def test_rows_without_or_with_a_shared_id_are_documents_too(spark):
    rows = [(1, "en", ENGLISH), (2, "de", GERMAN), (None, "en", ENGLISH + " all day long until the evening comes and they go home"),
            (7, "en", "a quite different text on boats and sails"), (7, "en", "a quite different text on boats and sails"),
            (7, "de", "noch ein anderer Text von Booten und Segeln"), (3, "de", GERMAN)]
    docs = documents(spark, rows)
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.cut_boilerplate):
        docs = stage(spark, docs, "")
        assert sorted(r.text for r in docs.collect()) == sorted(text for _, _, text in rows)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in got) == sorted({text for _, _, text in rows})
    assert all(r.doc_id is not None for r in got)
    assert sorted(r.doc_id for r in got if r.doc_id in range(10)) == [1, 2, 7, 7]


def test_short_texts_with_letters_stay_whatever_their_score(spark):
    noise = "zqxvk jwqzx vvkqj xzzqw kqxjv qqzxk wvxqj zkxqv"
    docs = documents(spark, [(1, "en", ENGLISH), (2, "de", GERMAN), (3, None, "Kyzyl."), (4, None, noise), (5, None, "12 - 34")])
    got = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3]


CLASHING = ("row", "rest", "lang_pred", "score", "shared_id", "repeated", "cut", "cut_id", "lines_removed", "copy", "copies", "others", "col")


def test_every_stage_on_odd_rows_and_clashing_names(spark, tmp_path):
    """Columns that are named like a stage's own pass through it unchanged."""
    rows = [(1, "en", ENGLISH), (2, "en", ENGLISH), (3, "de", GERMAN), (3, "de", GERMAN), (4, None, None), (None, "en", ENGLISH + " again"), (5, "en", "")]
    docs = documents(spark, rows)
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.coalesce("text", F.lit(""))))
    columns = docs.columns
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        assert all(r[name].startswith(name) and r[name][len(name):] == r.text for r in docs.collect() for name in CLASHING)
    assert {r.text for r in docs.collect()} <= {ENGLISH, GERMAN, ENGLISH + " again"}
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.decoded_sha256 for r in tokens} == {hashlib.sha256(r.text.encode()).hexdigest() for r in docs.collect()}
    assert {r.decoded_sha256 for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {r.decoded_sha256 for r in tokens}


def test_no_documents(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []
