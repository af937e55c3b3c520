"""The corpus pipeline over the smallest tables."""

import corpus_pipeline


def test_stages_keep_columns_and_shard_the_rest(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    rows = out.select("doc_id", "shard", "slot").collect()
    assert set(docs.columns) <= set(out.columns)
    assert 0 < len(rows) < docs.count()
    assert len({r["doc_id"] for r in rows}) == len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
