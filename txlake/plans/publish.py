"""Publishing outbox events as topic records.

Each function takes (spark, folder) where ``folder`` holds ``tx_outbox.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlake.operators.encode import event_encode as encode
from txlake.sources.records import read_table


def event_encode(spark: SparkSession, folder: str) -> DataFrame:
    return encode(read_table(spark, folder, "tx_outbox"))
