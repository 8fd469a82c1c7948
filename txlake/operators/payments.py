"""Payments as business sees them: each counted once, by customer, merchant and currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlake.functions import floor_div
from txlake.functions.names import merchant_name
from txlake.functions.text import currency_code
from txlake.operators.dedup import first_arrival
from txlake.operators.running import running_sums

#: Payments of a customer that are counted together, as a number of spans.
SLICE_SPANS = 12
#: Seconds of a customer's payments that are added up together.
STATEMENT_BLOCK = 600
#: Amounts from here on, infinite ones and NaN included, are compared in one block.
LARGE_AMOUNT = 1e15


def currency_revenue(silver: DataFrame) -> DataFrame:
    """Stored rows and unrounded revenue of each customer and currency; nothing is converted."""
    by = ["customer_id", currency_code("currency").alias("currency")]
    return silver.groupBy(*by).agg(F.count("*").alias("transactions"), F.sum("amount").alias("revenue"))


def once_per_transaction(silver: DataFrame) -> DataFrame:
    """One stored row for each transaction id: the first written, then the first in the topic, then one with a merchant."""
    ranked = silver.withColumn("_unnamed", F.isnull("merchant"))
    order = ["silver_processed_ts", "kafka_partition", "kafka_offset", "_unnamed", "merchant", "bronze_ingest_ts"]
    return first_arrival(ranked, ["transaction_id"], order).drop("_unnamed")


def is_held(amount: Column | str = "amount") -> Column:
    """Whether an amount can't be paid out: NaN or infinite."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.isnan(value) | (F.abs(value) == float("inf"))


def merchant_settlement(payments: DataFrame) -> DataFrame:
    """What each merchant took per currency and day. Held payments are counted and not added up."""
    by = [merchant_name("merchant").alias("merchant"), currency_code("currency").alias("currency"), "event_date"]
    # A name is made out for each row first, as an aggregate can't hold the Python step.
    rows = payments.select(*by, "amount", is_held().alias("held"))
    return rows.groupBy("merchant", "currency", "event_date").agg(
        F.count("*").alias("transactions"),
        F.count_if("held").alias("held_transactions"),
        F.coalesce(F.sum(F.when(~F.col("held"), F.col("amount"))), F.lit(0.0)).alias("gross_amount"),
    )


def payment_velocity(silver: DataFrame, span_seconds: int = 600) -> DataFrame:
    """Each customer's most payments in any span of ten minutes, and when the first such span begins.

    A customer's payments are cut into slices of time that overlap by one span, so
    the busiest customer is spread over many tasks.
    """
    span = span_seconds * 1_000_000
    paid = silver.groupBy("customer_id", "transaction_id").agg(F.min(F.unix_micros("event_ts")).alias("at"))
    own = floor_div(F.col("at"), span * SLICE_SPANS)
    # A payment in a slice's first span may also end a span that began in the slice before.
    slices = F.when(F.col("at") - own * span * SLICE_SPANS < span, F.array(own, own - 1)).otherwise(F.array(own))
    rows = paid.withColumn("own", own).withColumn("slice", F.explode(slices))
    ahead = Window.partitionBy("customer_id", "slice").orderBy("at").rangeBetween(0, span - 1)
    counted = rows.withColumn("payments", F.count("*").over(ahead)).where("slice = own")
    best = counted.groupBy("customer_id").agg(F.max(F.struct("payments", (-F.col("at")).alias("back"))).alias("best"))
    return best.select("customer_id", F.col("best.payments").alias("peak_payments"), F.timestamp_micros(-F.col("best.back")).alias("peak_start"))


def customer_statements(payments: DataFrame, block_seconds: int = STATEMENT_BLOCK) -> DataFrame:
    """Each customer's payments in one currency by time, numbered from 1, with the total so far.

    Payments that are held are listed and add nothing.
    """
    rows = payments.select("customer_id", "transaction_id", "event_ts", "merchant", "amount", currency_code("currency").alias("currency"))
    block = floor_div(F.unix_micros("event_ts"), block_seconds * 1_000_000)
    sums = {"entry_no": F.lit(1), "running_total": F.when(is_held(), 0.0).otherwise(F.col("amount"))}
    listed = running_sums(rows, ["customer_id", "currency"], block, ["event_ts", "transaction_id"], sums)
    return listed.select("customer_id", "currency", "entry_no", "transaction_id", "event_ts", "merchant", "amount", "running_total")


def unusual_amounts(new: DataFrame, past: DataFrame) -> DataFrame:
    """For each new payment, how many past ones the customer made in its currency, and how many of at least its amount.

    Only the different amounts of a customer are ranked. NaN counts as the largest amount.
    """
    by = ["customer_id", "currency"]
    rows = lambda payments, *more: payments.select(*more, "customer_id", currency_code("currency").alias("currency"), "amount")
    both = rows(past, F.lit(1).alias("past")).unionByName(rows(new, F.lit(0).alias("past")))
    amounts = both.groupBy(*by, "amount").agg(F.sum("past").alias("past"))
    falling = -F.floor(F.least("amount", F.lit(LARGE_AMOUNT)))
    ranked = running_sums(amounts, by, falling, [F.desc("amount")], {"past_at_least": F.col("past")}).drop("past")
    whole = amounts.groupBy(*by).agg(F.sum("past").alias("past_payments"))
    found = rows(new, "transaction_id").join(ranked, [*by, "amount"]).join(whole, by)
    return found.select("transaction_id", *by, "amount", "past_payments", "past_at_least")
