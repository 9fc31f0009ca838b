"""The whole corpus pipeline on a made-up folder of documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, docs, by_id, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in by_id if i % 2], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    current = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path))
        assert current.columns == docs.columns
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "position", "token_ids"]
    ids = [r["doc_id"] for r in found.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < len(by_id) and set(ids) == {r["doc_id"] for r in current.collect()}


def test_the_mixed_order_outlasts_several_files(spark, tmp_path):
    # Later files are larger, and Spark reads large files first.
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('word ', int(id / 100)) as text", "'s' as source")
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mixing")
    found = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixing"), str(tmp_path))
    found.write.parquet(f"{tmp_path}/tokens")
    again = spark.read.parquet(f"{tmp_path}/tokens")
    assert [r["doc_id"] for r in again.orderBy("position").select("doc_id").collect()] == list(range(4000))
    assert again.select("position").distinct().count() == 4000


def test_a_column_named_position_stays(spark, tmp_path):
    docs = spark.range(20).selectExpr("id as doc_id", "'word' as text", "'s' as source", "concat('at ', id) as Position")
    docs.write.parquet(f"{tmp_path}/mixing")
    found = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixing"), str(tmp_path))
    assert found.columns == ["doc_id", "text", "source", "Position", "position_", "token_ids"]
    assert all(r["Position"] == f"at {r['doc_id']}" for r in found.collect()) and found.select("position_").distinct().count() == 20


def test_no_documents(spark, no_docs, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    current = no_docs
    for _, stage in corpus_pipeline.STAGES:
        current = stage(spark, current, str(tmp_path))
    assert current.count() == 0
