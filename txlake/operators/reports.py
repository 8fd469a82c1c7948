"""The lake reports: totals, top-k and time series over stored layers.

Money in the Silver reports is rounded half away from zero on the double's
exact value (``round_half_away``). Gold reports merge stored window partials;
their means are the plain mean of the partial means, not revenue / count, as
the Gold table is designed to be read. Top-k reports break ties on the group
key so their output is reproducible; NaN sorts above every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.functions import minute_start, round_half_away
from txlake.operators.dedup import first_arrival
from txlake.operators.gold import window_partials


def history_gold_partials(silver: DataFrame) -> DataFrame:
    """Gold partials as they would be written from stored Silver: one set per write of each batch.

    A retried write of a batch has its own ``silver_processed_ts`` and so its
    own partials; every stored row counts.
    """
    partials = window_partials(silver, ["batch_id", "silver_processed_ts"])
    return partials.select(
        "batch_id",
        "silver_processed_ts",
        "window_start",
        "window_end",
        "customer_id",
        "transaction_count",
        "total_revenue",
        "avg_transaction_value",
        "window_date",
    )


def report_gold_totals(gold: DataFrame) -> DataFrame:
    """Sum of revenue and transactions over all partials; repeats across batches count again."""
    return gold.agg(
        F.sum("total_revenue").alias("revenue_sum_of_windows"),
        F.sum("transaction_count").cast("long").alias("txn_sum_of_windows"),
    )


def report_gold_top_customers(gold: DataFrame, n: int = 10) -> DataFrame:
    """Customers by revenue summed over partials, with the mean of window means."""
    return (
        gold.groupBy("customer_id")
        .agg(
            F.sum("total_revenue").alias("revenue"),
            F.sum("transaction_count").cast("long").alias("transactions"),
            F.avg("avg_transaction_value").alias("avg_txn_value"),
        )
        .orderBy(F.desc("revenue"), F.asc("customer_id"))
        .limit(n)
    )


def report_gold_windows(gold: DataFrame, n: int = 20) -> DataFrame:
    """The newest one-minute windows with summed transactions and revenue and the mean of partial means."""
    return (
        gold.groupBy("window_start", "window_end")
        .agg(
            F.sum("transaction_count").cast("long").alias("transactions"),
            F.sum("total_revenue").alias("revenue"),
            F.avg("avg_transaction_value").alias("avg_transaction_value"),
        )
        .orderBy(F.desc("window_start"))
        .limit(n)
    )


def report_silver_totals(silver: DataFrame) -> DataFrame:
    """Totals over every stored row: count, revenue and mean (2 places), exact distinct customers."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_half_away(F.sum("amount")).alias("total_revenue"),
        round_half_away(F.avg("amount")).alias("avg_transaction_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def report_silver_totals_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``report_silver_totals`` but with a HyperLogLog++ estimate of distinct customers.

    The estimate needs one fixed-size sketch per partition instead of a shuffle
    of every distinct customer id.
    """
    return silver.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_half_away(F.sum("amount")).alias("total_revenue"),
        round_half_away(F.avg("amount")).alias("avg_transaction_value"),
        F.approx_count_distinct("customer_id", rsd).alias("unique_customers_approx"),
    )


def report_silver_top_customers(silver: DataFrame, n: int = 5) -> DataFrame:
    """Which customers generated the most revenue: ordered by the rounded revenue."""
    return (
        silver.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            round_half_away(F.sum("amount")).alias("revenue"),
            round_half_away(F.avg("amount")).alias("avg_transaction_value"),
        )
        .orderBy(F.desc("revenue"), F.asc("customer_id"))
        .limit(n)
    )


def report_silver_per_minute(silver: DataFrame, n: int = 20) -> DataFrame:
    """Transactions, revenue and mean per event minute, latest first; empty minutes are absent."""
    return (
        silver.groupBy(minute_start("event_ts").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            round_half_away(F.sum("amount")).alias("revenue"),
            round_half_away(F.avg("amount")).alias("avg_transaction_value"),
        )
        .orderBy(F.desc("minute"))
        .limit(n)
    )


def unique_customers_per_minute_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact transactions and estimated distinct customers per event minute."""
    return silver.groupBy(minute_start("event_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx"),
    )


def report_silver_exact_totals(silver: DataFrame) -> DataFrame:
    """True totals: one stored row per transaction (earliest write), whatever was resent or retried."""
    once = first_arrival(silver, ["transaction_id"], ["silver_processed_ts", "kafka_partition", "kafka_offset"])
    return once.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_half_away(F.sum("amount")).alias("total_revenue"),
        round_half_away(F.avg("amount")).alias("avg_transaction_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def latest_batch_snapshot(silver: DataFrame) -> DataFrame:
    """The snapshot a lake holds after its newest batch, rebuilt from stored Silver.

    Rows of that batch that agree in everything but their clock columns are one
    row written twice by a retry, and count once.
    """
    newest = silver.agg(F.max("batch_id").alias("batch_id"))
    rows = silver.join(F.broadcast(newest), "batch_id", "left_semi")
    content = [c for c in silver.columns if c not in ("bronze_ingest_ts", "silver_processed_ts")]
    once = rows.groupBy(*content).agg(F.max("silver_processed_ts").alias("written"))
    return once.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_revenue"),
        F.avg("amount").alias("avg_transaction_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.max("written").alias("as_of"),
    )


def report_latest_snapshot(snapshot: DataFrame, n: int = 5) -> DataFrame:
    """The stored snapshot, newest first."""
    cols = ["total_transactions", "total_revenue", "avg_transaction_value", "unique_customers", "as_of"]
    return snapshot.select(*cols).orderBy(F.desc("as_of")).limit(n)


def report_quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Quarantined records per failure reason, most frequent first."""
    return (
        quarantine.groupBy("failure_reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("failure_reason"))
    )
