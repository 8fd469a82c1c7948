"""Gold aggregates: per-batch window partials, batch snapshots and their merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.functions import minute_start, trigger_clock, utc_date
from txlake.functions.timecols import MICROS_PER_MINUTE
from txlake.operators.stamping import Clock
from txlake.schemas import GOLD_COLUMNS


def window_partials(silver: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count, revenue and mean amount per ``group`` + UTC minute + customer.

    Partial aggregation runs before the shuffle, so a hot customer costs one
    row per input partition. The mean is revenue / count, so NaN and infinite
    amounts propagate.
    """
    start = minute_start("event_ts")
    return (
        silver.groupBy(*group, start.alias("window_start"), "customer_id")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_revenue"))
        .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(MICROS_PER_MINUTE)))
        .withColumn("avg_transaction_value", F.col("total_revenue") / F.col("transaction_count"))
        .withColumn("window_date", utc_date("window_start"))
    )


def gold_window_metrics(silver: DataFrame, clock: Clock | None = None, trigger_seconds: int = 10) -> DataFrame:
    """Gold partials: one row per (batch, one-minute window, customer), never merged across batches."""
    clock = clock or (lambda b: trigger_clock(b, trigger_seconds))
    return window_partials(silver, ["batch_id"]).withColumn("gold_processed_ts", clock(F.col("batch_id"))).select(
        *GOLD_COLUMNS
    )


def gold_snapshot(silver: DataFrame, clock: Clock | None = None, trigger_seconds: int = 10) -> DataFrame:
    """Per batch with Silver rows: rows, revenue, mean amount, exact distinct customers; unrounded."""
    clock = clock or (lambda b: trigger_clock(b, trigger_seconds))
    return (
        silver.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("amount").alias("total_revenue"),
            F.avg("amount").alias("avg_transaction_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .withColumn("as_of", clock(F.col("batch_id")))
        .select("batch_id", "total_transactions", "total_revenue", "avg_transaction_value", "unique_customers", "as_of")
    )


def gold_reaggregated(gold: DataFrame) -> DataFrame:
    """Merge partials across batches: one total per (window, customer) and how many partials it took."""
    return (
        gold.groupBy("window_start", "window_end", "customer_id")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("total_revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("partials"),
        )
        .select("window_start", "window_end", "customer_id", "transaction_count", "total_revenue", "partials")
    )
