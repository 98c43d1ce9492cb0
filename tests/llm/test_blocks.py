"""Tests for bucketing stored blocks across tasks."""

from wattledger.llm import blocks


def test_bucket_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    spark.range(2000).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    ).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    assert blocks.estimate_num_buckets(docs) == 8

    monkeypatch.setattr(
        blocks,
        "BUCKET_BYTES",
        sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet")) // 20,
    )
    bucketed_df = blocks.partition_into_blocks(docs, block_bytes=4096).rows
    assert bucketed_df.groupBy("block").count().rdd.getNumPartitions() == 20
    assert bucketed_df.count() == 2000
    assert blocks.estimate_num_buckets(docs.join(docs.select("doc_id"), "doc_id")) == 40


def test_unknown_input_size_falls_back_to_shuffle_partitions(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1, "a")]), "doc_id long, text string"
    )
    assert blocks.estimate_num_buckets(unknown_size_df) == 8
