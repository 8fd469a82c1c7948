"""Publishing keyed records to a topic.

``kafka_sink`` writes through Spark's Kafka connector with every replica
acknowledging and an idempotent producer (no duplicates on producer retries).
Where no broker is reachable, ``topic_folder_sink`` stands in for a topic: a
Parquet folder per topic with the Kafka sink's columns, records with equal
keys in the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.max.in.flight.requests.per.connection": "5",
}


def kafka_sink(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish ``(key, value)`` records to ``topic``; needs the ``spark-sql-kafka`` connector."""
    writer = records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    for k, v in PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    writer.option("topic", topic).save()


def topic_partition(key_col: str = "key", partitions: int = 3):
    """Partition of a record: a hash of its key, so equal keys share a partition."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int")


def topic_folder_sink(records: DataFrame, folder: str, topic: str, partitions: int = 3) -> None:
    """Append ``(key, value)`` records to the folder standing in for ``topic``."""
    out = records.select("key", "value").withColumn("topic", F.lit(topic)).withColumn(
        "partition", topic_partition("key", partitions)
    )
    out.write.mode("append").partitionBy("topic").parquet(folder)


def read_topic_folder(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    schema = "key binary, value binary, partition int, topic string"
    df = spark.read.schema(schema).parquet(folder)
    return df.filter(F.col("topic") == topic).select("key", "value", "topic", "partition")
