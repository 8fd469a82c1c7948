"""Readers of recorded topics: parallelism of small dumps and the order of replay segments."""

import os

from pyspark.sql import functions as F

from txlake.plans import lake_io
from txlake.session import new_run_dir
from txlake.sources.records import read_records, table_path


def test_small_dump_uses_every_core(spark, small_dir):
    df = read_records(spark, table_path(small_dir, "tx_records"))
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert df.count() == spark.read.parquet(table_path(small_dir, "tx_records")).count()


def test_a_long_topic_replays_in_as_few_micro_batches(spark, tmp_path, small_dir):
    """The records of one day spread over a hundred."""
    seconds = F.unix_seconds("timestamp")
    records = spark.read.parquet(table_path(small_dir, "tx_records")).withColumn("timestamp", F.timestamp_seconds(seconds % 86_400 * 100))
    records.write.parquet(table_path(f"{tmp_path}", "tx_records"))
    stream = lake_io.kafka_source(spark, f"{tmp_path}")
    assert stream.count() == records.count()
    run = new_run_dir(spark, "test-long")
    seen = []
    query = lake_io._replay(spark, f"{tmp_path}").writeStream.foreachBatch(lambda batch, number: seen.append(batch.count()))
    query.option("checkpointLocation", run).trigger(availableNow=True).start().awaitTermination()
    assert 1 < len(seen) <= lake_io.MICRO_BATCHES and sum(seen) == records.count()
