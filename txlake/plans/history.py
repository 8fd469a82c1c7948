"""Reports over the Silver rows a lake already holds (the ``silver_history`` table).

Each function takes (spark, folder) where ``folder`` holds
``silver_history.parquet``. The SQL constants state the same results in plain
SQL over a view named ``silver_history``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlake.operators import reports
from txlake.sources.records import read_table


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_history")


def history_gold_partials(spark: SparkSession, folder: str) -> DataFrame:
    return reports.history_gold_partials(_silver(spark, folder))


def report_gold_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_gold_totals(history_gold_partials(spark, folder))


def report_gold_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_gold_top_customers(history_gold_partials(spark, folder))


def report_gold_windows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_gold_windows(history_gold_partials(spark, folder))


def report_silver_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_silver_totals(_silver(spark, folder))


def report_silver_totals_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_silver_totals_approx(_silver(spark, folder))


def report_silver_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_silver_top_customers(_silver(spark, folder))


def report_silver_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_silver_per_minute(_silver(spark, folder))


def report_silver_exact_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_silver_exact_totals(_silver(spark, folder))


def unique_customers_per_minute_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unique_customers_per_minute_approx(_silver(spark, folder))


def report_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_latest_snapshot(reports.latest_batch_snapshot(_silver(spark, folder)))


def _money(expr: str) -> str:
    """SQL for rounding a double to cents, half away from zero, on its exact value."""
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(ROUND(CAST({expr} AS DECIMAL(38, 24)), 2) AS DOUBLE) END"
    )


_PARTIALS = """
    SELECT batch_id, silver_processed_ts,
           date_trunc('minute', event_ts) AS window_start,
           date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
           customer_id,
           COUNT(*) AS transaction_count,
           SUM(amount) AS total_revenue,
           SUM(amount) / COUNT(*) AS avg_transaction_value,
           CAST(date_trunc('minute', event_ts) AS DATE) AS window_date
    FROM silver_history
    GROUP BY batch_id, silver_processed_ts, date_trunc('minute', event_ts), customer_id
"""

HISTORY_GOLD_PARTIALS_SQL = _PARTIALS

GOLD_TOTALS_SQL = f"""
    SELECT SUM(total_revenue) AS revenue_sum_of_windows,
           CAST(SUM(transaction_count) AS BIGINT) AS txn_sum_of_windows
    FROM ({_PARTIALS})
"""

GOLD_TOP_CUSTOMERS_SQL = f"""
    SELECT customer_id, SUM(total_revenue) AS revenue,
           CAST(SUM(transaction_count) AS BIGINT) AS transactions,
           AVG(avg_transaction_value) AS avg_txn_value
    FROM ({_PARTIALS})
    GROUP BY customer_id
    ORDER BY revenue DESC, customer_id
    LIMIT 10
"""

GOLD_WINDOWS_SQL = f"""
    SELECT window_start, window_end,
           CAST(SUM(transaction_count) AS BIGINT) AS transactions,
           SUM(total_revenue) AS revenue,
           AVG(avg_transaction_value) AS avg_transaction_value
    FROM ({_PARTIALS})
    GROUP BY window_start, window_end
    ORDER BY window_start DESC
    LIMIT 20
"""

SILVER_TOTALS_SQL = f"""
    SELECT COUNT(*) AS total_transactions,
           {_money("SUM(amount)")} AS total_revenue,
           {_money("AVG(amount)")} AS avg_transaction_value,
           COUNT(DISTINCT customer_id) AS unique_customers
    FROM silver_history
"""

SILVER_TOP_CUSTOMERS_SQL = f"""
    SELECT customer_id, COUNT(*) AS transactions,
           {_money("SUM(amount)")} AS revenue,
           {_money("AVG(amount)")} AS avg_transaction_value
    FROM silver_history
    GROUP BY customer_id
    ORDER BY revenue DESC, customer_id
    LIMIT 5
"""

SILVER_PER_MINUTE_SQL = f"""
    SELECT date_trunc('minute', event_ts) AS minute, COUNT(*) AS transactions,
           {_money("SUM(amount)")} AS revenue,
           {_money("AVG(amount)")} AS avg_transaction_value
    FROM silver_history
    GROUP BY 1
    ORDER BY 1 DESC
    LIMIT 20
"""

SILVER_EXACT_TOTALS_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id ORDER BY silver_processed_ts, kafka_partition, kafka_offset) AS rn
        FROM silver_history
    )
    SELECT COUNT(*) AS total_transactions,
           {_money("SUM(amount)")} AS total_revenue,
           {_money("AVG(amount)")} AS avg_transaction_value,
           COUNT(DISTINCT customer_id) AS unique_customers
    FROM ranked WHERE rn = 1
"""

LATEST_SNAPSHOT_SQL = """
    WITH newest AS (
        SELECT DISTINCT event_id, transaction_id, customer_id, amount, currency, merchant, event_ts,
               event_date, kafka_partition, kafka_offset, batch_id
        FROM silver_history
        WHERE batch_id = (SELECT MAX(batch_id) FROM silver_history)
    )
    SELECT COUNT(*) AS total_transactions, SUM(amount) AS total_revenue,
           AVG(amount) AS avg_transaction_value, COUNT(DISTINCT customer_id) AS unique_customers,
           (SELECT MAX(silver_processed_ts) FROM silver_history
            WHERE batch_id = (SELECT MAX(batch_id) FROM silver_history)) AS as_of
    FROM newest
"""
