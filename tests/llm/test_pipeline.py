"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import corpus_pipeline
from cartrec.llm.packing import sequences


def test_stages_keep_the_columns_and_rerun_on_odd_rows(spark, sf_small, odd_dir):
    for sf in (sf_small, odd_dir):
        docs = spark.read.parquet(f"{sf}/documents.parquet")
        columns, before = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, sf), "test-stage")
            if name != "packing":
                assert docs.columns == columns and 0 < docs.count() <= before
                before = docs.count()
        assert docs.select("doc_id").distinct().count() <= before
        assert docs.groupBy("sequence_id").agg({"length": "sum"}).toDF("s", "n").filter("n > 1024").count() == 0
        lengths = docs.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "n")
        assert sequences(docs).join(lengths, "sequence_id").filter("length(ids) = 4 * n").count() == lengths.count()


def test_one_near_copy_stays_where_ids_are_missing_or_repeated(spark, sf_small):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(None, texts[0]), (None, texts[0] + " end"), (7, texts[1]), (7, texts[1] + " end"), (None, texts[2]), (9, texts[2] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf_small).collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", None), ("b", 7), ("c", 9)]
