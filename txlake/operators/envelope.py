"""Topic record -> text key and value with ``kafka_*`` provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.functions import utf8_text


def envelope_project(records: DataFrame) -> DataFrame:
    """Decode key and value as UTF-8 (bad bytes become U+FFFD) and rename the provenance columns.

    Repeated records stay as separate rows; nothing is trimmed.
    """
    return records.select(
        utf8_text("key").alias("kafka_key"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ingest_ts"),
        utf8_text("value").alias("raw_value"),
    )
