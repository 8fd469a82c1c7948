"""Layer writes and reads, replay streams, restarts and the dead-letter stream."""

import json
import os

import pytest
from pyspark.sql import functions as F

from txlake.operators.encode import event_encode
from txlake.plans import lake_io
from txlake.plans.medallion import MedallionPlan
from txlake.session import new_run_dir
from txlake.sinks.topics import read_topic_folder, topic_folder_sink
from txlake.sources.records import read_records, read_table, table_path

CLOCKS = {"bronze_ingest_ts", "silver_processed_ts", "gold_processed_ts", "as_of"}


@pytest.fixture(scope="module")
def plan(spark, small_dir):
    return MedallionPlan(read_records(spark, table_path(small_dir, "tx_records")))


def _same(a, b, cols):
    x, y = a.select(*cols), b.select(*cols)
    return x.count() == y.count() and x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_event_encode_round_trip(spark, small_dir):
    outbox = read_table(spark, small_dir, "tx_outbox")
    encoded = event_encode(outbox)
    rows = encoded.collect()
    assert len(rows) == outbox.count()
    for r in rows:
        body = json.loads(bytes(r.value).decode("utf-8"))
        assert list(body) == ["transaction_id", "customer_id", "amount", "currency", "merchant", "timestamp", "event_id"]
        key = bytes(r.key).decode()
        assert key == ("unknown" if body["customer_id"] in (None, 0) else str(body["customer_id"]))
    run = new_run_dir(spark, "test-publish")
    topic_folder_sink(encoded, f"{run}/topics", "transactions")
    back = read_topic_folder(spark, f"{run}/topics", "transactions")
    assert back.count() == outbox.count()
    assert back.groupBy("key").agg(F.countDistinct("partition").alias("p")).filter("p > 1").count() == 0
    records = back.select(
        F.col("key"), F.col("value"), F.col("topic"), F.col("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = MedallionPlan(records).bronze.select("transaction_id", "customer_id", "amount", "currency", "merchant",
                                                   "timestamp", "event_id")
    assert decoded.exceptAll(outbox).count() == 0


def test_an_empty_topic_gives_empty_results(spark, tmp_path, small_dir):
    for name in ("tx_records", "silver_history"):
        spark.read.parquet(table_path(small_dir, name)).where("false").write.parquet(table_path(f"{tmp_path}", name))
    for job in (lake_io.snapshot_sink, lake_io.lake_reports_job, lake_io.dedup_within_watermark_stream, lake_io.kafka_source, lake_io.medallion_stream):
        assert job(spark, f"{tmp_path}").count() == 0, job.__name__
