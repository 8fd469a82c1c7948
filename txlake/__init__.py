"""txlake: a Spark-native medallion lake for payment events.

Topic records (the Kafka source schema) flow through Bronze (every record),
Quarantine (rejected records with a reason), Silver (valid, on-time,
per-batch deduplicated transactions) and Gold (per-customer one-minute window
partials and a per-batch snapshot). A second, stricter validator feeds a
dead-letter path. Reports read the stored layers back.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions; micro-batches are a ``batch_id`` column, so the same code serves a
single streaming micro-batch and a whole recorded history in parallel.
"""

__all__ = ["schemas"]
