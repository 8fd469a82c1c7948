"""The medallion layers and their intermediate steps over a recorded topic.

Each function takes (spark, folder) where ``folder`` holds
``tx_records.parquet`` (the topic in the Kafka source schema) and returns one
DataFrame. Micro-batches are 10-second intervals of broker time, so these
batch-form results equal what the streaming job writes batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.operators import gold, reports
from txlake.plans.medallion import MedallionPlan
from txlake.sources.records import read_records, table_path
from txlake.schemas import BRONZE_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS


def medallion(spark: SparkSession, folder: str) -> MedallionPlan:
    return MedallionPlan(read_records(spark, table_path(folder, "tx_records")))


def envelope_project(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).envelope


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["kafka_partition", "kafka_offset", "raw_value", "transaction_id", "customer_id", "amount"]
    return medallion(spark, folder).bronze.select(*cols, "currency", "merchant", "timestamp", "event_id")


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).checked.select("kafka_partition", "kafka_offset", "timestamp", "event_ts")


def audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).bronze.select("kafka_partition", "kafka_offset", "batch_id", "bronze_ingest_ts")


def bronze_event_date(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["kafka_partition", "kafka_offset", "event_ts", "bronze_ingest_ts", "event_date"]
    return medallion(spark, folder).checked.select(*cols)


def bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).bronze.select(*BRONZE_COLUMNS)


def valid_filter(spark: SparkSession, folder: str) -> DataFrame:
    plan = medallion(spark, folder)
    cols = ["kafka_partition", "kafka_offset", "kafka_ingest_ts", "batch_id", "transaction_id", "customer_id"]
    kept = plan.checked.filter(F.col("failure_reason").isNull())
    return kept.select(*cols, "amount", "currency", "merchant", "timestamp", "event_id", "event_ts")


def quarantine_classify(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).quarantine.select("kafka_partition", "kafka_offset", "batch_id", "failure_reason")


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).quarantine.select(*QUARANTINE_COLUMNS)


def currency_default(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).valid.select("kafka_partition", "kafka_offset", "currency")


def event_id_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).valid.select("kafka_partition", "kafka_offset", "event_id")


def late_filter(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).on_time.select("kafka_partition", "kafka_offset", "batch_id", "event_ts")


def batch_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).cutoff_summary


def late_rejects(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["kafka_partition", "kafka_offset", "batch_id", "event_ts", "cutoff", "lateness_seconds"]
    return medallion(spark, folder).late.select(*cols)


def dedup_event_id(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["batch_id", "event_id", "transaction_id", "customer_id", "amount", "event_ts"]
    return medallion(spark, folder).after_event_dedup.select(*cols, "kafka_partition", "kafka_offset")


def dedup_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["batch_id", "transaction_id", "event_id", "customer_id", "amount", "event_ts"]
    return medallion(spark, folder).silver_wide.select(*cols, "kafka_partition", "kafka_offset")


def duplicate_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).duplicates


def silver_project(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).silver.select(*SILVER_COLUMNS)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).silver


def gold_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).gold


def gold_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).snapshots


def batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).batch_stats


def gold_reaggregated(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_reaggregated(medallion(spark, folder).gold)


def silver_global_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return medallion(spark, folder).silver_global


def report_quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_quarantine_reasons(medallion(spark, folder).quarantine)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Which customers generated the most revenue, straight from the topic: the top five by rounded Silver revenue."""
    return reports.report_silver_top_customers(medallion(spark, folder).silver)
