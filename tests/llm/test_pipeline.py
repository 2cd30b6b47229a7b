"""The pipeline over a small folder of tables, and over odd rows."""

import corpus_pipeline


def test_stages(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert rows.columns == ["doc_id", "n_tokens", "ids"] and rows.count() > 0


def test_filtering_stages_keep_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns
        assert out.count() > 0
