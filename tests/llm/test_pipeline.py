"""The document pipeline as a whole."""

import corpus_pipeline


def test_stages_keep_the_columns_and_the_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).cache()
        counts.append(docs.count())
        assert docs.columns == columns + ["shard"] * (name == "shards"), name
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0.7 * counts[0]
    assert corpus_pipeline.run(spark, odd_dir).count() == counts[-1]


def test_empty_documents_and_clashing_columns(spark, odd_dir, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, size int, _row int"
    rows = [(1, "some words to keep here", None, None, 1, 1.0, 1, 1), (2, None, None, None, None, None, None, None)]
    for data in ([], rows):
        docs = spark.createDataFrame(data, schema)
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, odd_dir)
            assert docs.columns == spark.createDataFrame([], schema).columns
        assert docs.count() == (1 if data else 0)
