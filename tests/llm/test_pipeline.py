"""The corpus pipeline on a small table."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base).cache()
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
    assert {r.doc_id for r in corpus_pipeline.run(spark, base).collect()} == {r.doc_id for r in docs.collect()}
