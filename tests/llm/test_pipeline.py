import os

import corpus_pipeline
from tests.oracle import data_dir


def test_stages_chain_and_keep_the_columns(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns and 0 < docs.count() <= before
    tokens = corpus_pipeline.run(spark, folder)
    assert 0 < tokens.count() <= docs.count()
    assert tokens.filter("n_tokens > 0").count() == tokens.count()
