"""The lake's validation rules, quarantine reasons and defaults for valid rows.

One ordered rule list drives both ``valid_filter`` and ``quarantine_classify``,
so they are exact complements: a row is valid when no rule fails, and a
rejected row carries the first rule that fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = list[tuple[str, Column]]


def lake_rules() -> Rules:
    """(reason, failing condition) pairs, first match wins.

    NaN and +Infinity amounts are above zero in Spark's ordering and so pass;
    -Infinity fails. A caller may append rules of its own.
    """
    return [
        ("null_transaction_id", F.col("transaction_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("non_positive_amount", F.col("amount") <= 0),
        ("bad_timestamp", F.col("event_ts").isNull()),
    ]


def failure_reason(rules: Rules | None = None) -> Column:
    """The first failing rule's reason, or null for a valid row."""
    rules = rules if rules is not None else lake_rules()
    expr = None
    for reason, failing in rules:
        expr = F.when(failing, F.lit(reason)) if expr is None else expr.when(failing, F.lit(reason))
    return expr


def is_valid(rules: Rules | None = None) -> Column:
    return failure_reason(rules).isNull()


def valid_filter(bronze: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Keep rows with both ids, an amount above zero and a readable event time."""
    return bronze.filter(is_valid(rules))


def quarantine_classify(bronze: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Keep rejected rows only, each with its first failing reason in ``failure_reason``."""
    return bronze.withColumn("failure_reason", failure_reason(rules)).filter(F.col("failure_reason").isNotNull())


def currency_default(valid: DataFrame, default: str = "USD") -> DataFrame:
    """Fill a null currency; empty text and other spellings are kept exactly."""
    return valid.withColumn("currency", F.coalesce(F.col("currency"), F.lit(default)))


def event_id_fallback(valid: DataFrame) -> DataFrame:
    """Give a row without event id ``transaction_id-customer_id-<raw timestamp text>``."""
    fallback = F.concat_ws(
        "-", F.col("transaction_id").cast("string"), F.col("customer_id").cast("string"), F.col("timestamp")
    )
    return valid.withColumn("event_id", F.coalesce(F.col("event_id"), fallback))
