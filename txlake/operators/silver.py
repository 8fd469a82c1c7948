"""Shape surviving rows into the Silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.functions import trigger_clock, utc_date
from txlake.operators.stamping import Clock
from txlake.schemas import SILVER_COLUMNS


def silver_project(df: DataFrame, clock: Clock | None = None, trigger_seconds: int = 10) -> DataFrame:
    """The 13 typed Silver columns; ``event_date`` is the UTC date of ``event_ts``."""
    clock = clock or (lambda b: trigger_clock(b, trigger_seconds))
    return df.select(
        F.col("event_id").cast("string"),
        F.col("transaction_id").cast("long"),
        F.col("customer_id").cast("long"),
        F.col("amount").cast("double"),
        F.col("currency").cast("string"),
        F.col("merchant").cast("string"),
        F.col("event_ts"),
        utc_date("event_ts").alias("event_date"),
        F.col("kafka_partition").cast("int"),
        F.col("kafka_offset").cast("long"),
        F.col("bronze_ingest_ts"),
        clock(F.col("batch_id")).alias("silver_processed_ts"),
        F.col("batch_id").cast("long"),
    ).select(*SILVER_COLUMNS)
