"""Schemas and column orders of the topic, the payload and every lake layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven payload fields, in order, with the types the lake reads them as.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("merchant", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("event_id", T.StringType(), True),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# The Kafka source schema.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

ENVELOPE_COLUMNS = [
    "kafka_key",
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_ingest_ts",
    "raw_value",
]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_key", T.StringType(), True),
        T.StructField("kafka_topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ingest_ts", T.TimestampType(), True),
        T.StructField("bronze_ingest_ts", T.TimestampType(), True),
        T.StructField("raw_value", T.StringType(), True),
        *EVENT_SCHEMA.fields,
        T.StructField("event_date", T.DateType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

QUARANTINE_SCHEMA = T.StructType(
    [
        *[f for f in BRONZE_SCHEMA.fields if f.name != "batch_id"],
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("failure_reason", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE_SCHEMA.fields]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("merchant", T.StringType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("bronze_ingest_ts", T.TimestampType(), True),
        T.StructField("silver_processed_ts", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("transaction_count", T.LongType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("avg_transaction_value", T.DoubleType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("gold_processed_ts", T.TimestampType(), True),
        T.StructField("window_date", T.DateType(), True),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("total_transactions", T.LongType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("avg_transaction_value", T.DoubleType(), True),
        T.StructField("unique_customers", T.LongType(), True),
        T.StructField("as_of", T.TimestampType(), True),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# The snapshot table also stores the batch it describes, so that a writer can
# tell whether a stored snapshot is newer than the one it holds.
STORED_SNAPSHOT_SCHEMA = T.StructType(
    [*SNAPSHOT_SCHEMA.fields, T.StructField("batch_id", T.LongType(), True)]
)

# Layer name -> (folder under the lake root, schema, partition columns).
# ``write_id`` identifies one write (a streaming micro-batch, or one backfill);
# it is a directory level only, so that a retried write replaces its own files.
LAYERS = {
    "bronze": ("bronze/transactions", BRONZE_SCHEMA, ["event_date", "write_id"]),
    "quarantine": ("quarantine/transactions", QUARANTINE_SCHEMA, ["write_id"]),
    "silver": ("silver/transactions", SILVER_SCHEMA, ["event_date", "write_id"]),
    "restated": ("silver_restated/transactions", SILVER_SCHEMA, ["event_date", "write_id"]),
    "gold": ("gold/metrics", GOLD_SCHEMA, ["window_date", "write_id"]),
    "snapshot": ("gold/snapshot", STORED_SNAPSHOT_SCHEMA, []),
}
