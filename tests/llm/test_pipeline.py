from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_what_the_one_before_kept(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        ids = {r.doc_id for r in docs.collect()}
        assert docs.columns == corpus_pipeline.COLUMNS and ids and ids <= kept, name
        kept = ids
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert encoded.count() == docs.count() and encoded.where("n_tokens <> size(ids)").count() == 0
    assert corpus_pipeline.run(spark, tables).count() == docs.count()


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    texts = ["The river ran past the old mill.", "Nobody had opened its doors since winter.", "A flood came in the spring of that year."]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[0]), (9, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, "Stop.")]
    docs = spark.createDataFrame([(i, text, None, "a", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.repartition(3), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(texts[0], 7), (texts[1], None), (texts[2], None), ("Stop.", 7)])


def test_texts_stay_when_nothing_is_labelled(spark):
    rows = [(1, "The river ran past the old mill.", None, "a", 32), (2, "Nobody had opened its doors.", None, None, 28), (3, "1 2 3", None, "a", 5), (4, None, None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1: None, 2: None}
