"""Batch assignment, processing clocks, event time and partition dates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.functions import parse_event_time, trigger_batch_id, trigger_clock, utc_date

Clock = Callable[[Column], Column]


def audit_stamp(
    df: DataFrame,
    ts_col: str = "kafka_ingest_ts",
    trigger_seconds: int = 10,
    clock: Clock | None = None,
    batch_col: str = "batch_id",
    clock_col: str = "bronze_ingest_ts",
) -> DataFrame:
    """Assign each record its micro-batch and that batch's processing time.

    A micro-batch is a trigger interval of broker time counted from the epoch.
    ``clock`` maps the batch column to one timestamp per batch; by default the
    end of the interval, so every layer and every retry sees the same value.
    """
    clock = clock or (lambda b: trigger_clock(b, trigger_seconds))
    stamped = df.withColumn(batch_col, trigger_batch_id(ts_col, trigger_seconds))
    return stamped.withColumn(clock_col, clock(F.col(batch_col)))


def event_time_parse(df: DataFrame, text_col: str = "timestamp", out_col: str = "event_ts") -> DataFrame:
    """Add the event time parsed from the payload's ISO-8601 text (null when unreadable)."""
    return df.withColumn(out_col, parse_event_time(text_col))


def bronze_event_date(df: DataFrame, text_col: str = "timestamp", ingest_col: str = "bronze_ingest_ts") -> DataFrame:
    """UTC date of the event time, or of the ingestion time when the event time is unreadable."""
    return df.withColumn("event_date", F.coalesce(utc_date(parse_event_time(text_col)), utc_date(ingest_col)))
