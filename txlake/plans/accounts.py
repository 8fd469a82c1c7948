"""Payment accounts from the stored Silver layer: settlement, statements, revenue by currency, and unusual customers.

Each function takes (spark, folder) where ``folder`` holds ``silver_history.parquet``, and
``tx_records.parquet`` where new payments are screened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlake.operators import payments
from txlake.plans.medallion import MedallionPlan
from txlake.session import new_run_dir, work_root
from txlake.sources.records import read_records, read_table, table_path

#: ``currency_revenue`` in plain SQL over a view named ``silver_history``.
CURRENCY_REVENUE_SQL = """
SELECT customer_id, upper(trim(currency)) AS currency, count(*) AS transactions, sum(amount) AS revenue
FROM silver_history GROUP BY ALL
"""

#: ``payment_velocity`` in plain SQL over a view named ``silver_history``.
PAYMENT_VELOCITY_SQL = """
WITH paid AS (
  SELECT customer_id, transaction_id, min(event_ts) AS paid_at FROM silver_history GROUP BY ALL
), counted AS (
  SELECT customer_id, paid_at, count(*) OVER (
    PARTITION BY customer_id ORDER BY paid_at RANGE BETWEEN CURRENT ROW AND INTERVAL 599999999 MICROSECONDS FOLLOWING
  ) AS payments FROM paid
), best AS (SELECT customer_id, max(payments) AS peak_payments FROM counted GROUP BY ALL)
SELECT customer_id, peak_payments, min(paid_at) AS peak_start
FROM best JOIN counted USING (customer_id) WHERE payments = peak_payments GROUP BY ALL
"""


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_history")


def currency_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each customer and currency."""
    return payments.currency_revenue(_silver(spark, folder))


def settle(silver: DataFrame, held_path: str) -> DataFrame:
    """Each merchant's settlement; payments that can't be paid out are written to ``held_path`` as they are stored."""
    work_root(silver.sparkSession)
    kept = payments.once_per_transaction(silver).checkpoint()  # read for both results
    kept.where(payments.is_held()).write.parquet(held_path)
    return payments.merchant_settlement(kept)


def merchant_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What each merchant took per currency and day, with held payments set apart."""
    return settle(_silver(spark, folder), f"{new_run_dir(spark, 'settlement')}/held_payments")


def payment_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's busiest ten minutes."""
    return payments.payment_velocity(_silver(spark, folder))


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payments, each once, in the shared folder, as the jobs below read them more than once."""
    work_root(spark)
    return payments.once_per_transaction(_silver(spark, folder)).checkpoint()


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's payments in time order with a running total per currency."""
    return payments.customer_statements(_payments(spark, folder))


def unusual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """New payments from the topic, each compared with the customer's stored ones."""
    past = _payments(spark, folder)
    new = MedallionPlan(read_records(spark, table_path(folder, "tx_records"))).silver_global
    return payments.unusual_amounts(new.select("transaction_id", "customer_id", "currency", "amount").checkpoint(), past)
