"""Connector-backed sources and sinks: their options, and a clear failure when the connector is absent."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from txlake.session import new_run_dir
from txlake.sinks import delta, topics
from txlake.sources.records import kafka_source


def _has_source(spark, name):
    try:
        spark.read.format(name).load("/nonexistent-path-for-probe")
    except Exception as exc:
        return "Failed to find data source" not in str(exc) and "DATA_SOURCE_NOT_FOUND" not in str(exc)
    return True


def test_producer_acknowledgement_options():
    assert topics.PRODUCER_OPTIONS["kafka.acks"] == "all"
    assert topics.PRODUCER_OPTIONS["kafka.enable.idempotence"] == "true"


def test_kafka_source_needs_the_connector(spark):
    if _has_source(spark, "kafka"):
        pytest.skip("the Kafka connector is installed")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        kafka_source(spark, "localhost:9092", "transactions")


def test_kafka_sink_needs_the_connector(spark):
    if _has_source(spark, "kafka"):
        pytest.skip("the Kafka connector is installed")
    records = spark.createDataFrame([(b"1", b"{}")], "key binary, value binary")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        topics.kafka_sink(records, "localhost:9092", "transactions")


def test_delta_sink_needs_the_package(spark):
    if _has_source(spark, "delta"):
        pytest.skip("Delta Lake is installed")
    df = spark.createDataFrame([(1, "2024-01-01")], "x int, event_date string")
    with pytest.raises(Exception, match="(?i)delta"):
        delta.delta_sink(df, new_run_dir(spark, "test-delta"), "event_date", "app", 0)


def test_equal_keys_share_a_partition(spark):
    df = spark.range(200).select(F.concat(F.lit("k"), (F.col("id") % 17).cast("string")).cast("binary").alias("key"))
    parts = df.select("key", topics.topic_partition("key", 3).alias("p")).distinct()
    assert parts.groupBy("key").count().filter("count > 1").count() == 0
    assert {r.p for r in parts.collect()} <= {0, 1, 2}
