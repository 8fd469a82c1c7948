"""First-arrival deduplication inside micro-batches (or over a whole history).

Arrival order is the record's broker time, then partition, then offset, so
the survivor is reproducible and every layer written from a batch agrees on
it. ``row_number() == 1`` lets Spark insert a partial group limit before the
shuffle, so a hot key sends at most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("kafka_ingest_ts", "kafka_partition", "kafka_offset")


def first_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Keep exactly one row per ``keys``: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_arrival_rank", F.row_number().over(w)).filter(F.col("_arrival_rank") == 1).drop(
        "_arrival_rank"
    )


def dedup_event_id(df: DataFrame, batch_col: str | None = "batch_id") -> DataFrame:
    """One row per event id in each batch (``batch_col=None``: over all batches)."""
    return first_arrival(df, [c for c in (batch_col, "event_id") if c])


def dedup_transaction_id(df: DataFrame, batch_col: str | None = "batch_id") -> DataFrame:
    """One row per transaction id in each batch; meant to run after ``dedup_event_id``."""
    return first_arrival(df, [c for c in (batch_col, "transaction_id") if c])


def dropped_duplicates(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Rows that ``first_arrival(df, keys)`` removes, with the survivor's partition and offset.

    The survivors are joined back on the key rather than found with a window
    over each key's rows, so a hot key is split by the join's skew handling.
    """
    kept = first_arrival(df, keys).select(
        *keys, F.col("kafka_partition").alias("kept_partition"), F.col("kafka_offset").alias("kept_offset")
    )
    joined = df.join(kept, list(keys), "inner")
    removed = (F.col("kafka_partition") != F.col("kept_partition")) | (F.col("kafka_offset") != F.col("kept_offset"))
    return joined.filter(removed).withColumn("dropped_by", F.lit(label))


def drop_retry_copies(silver: DataFrame) -> DataFrame:
    """Stored Silver rows without the copies that a retried write left: equal in all but their two processing times.

    The copy written first stays. Null equals null and NaN equals NaN. Grouping adds up
    within each input partition first, so a row stored very often is no burden.
    """
    clocks = ["silver_processed_ts", "bronze_ingest_ts"]
    kept = silver.groupBy(*[c for c in silver.columns if c not in clocks]).agg(F.min(F.struct(*clocks)).alias("_clocks"))
    return kept.select("*", "_clocks.*").select(*silver.columns)
