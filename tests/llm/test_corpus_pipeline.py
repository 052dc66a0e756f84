"""The stages one after another on the small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    first = docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.schema == first.schema, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert tokens.where("n_tokens > 0").count() > counts[-1] * 0.9


def test_run_on_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
