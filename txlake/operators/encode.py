"""Encoding typed events as keyed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.schemas import EVENT_FIELDS


def event_encode(events: DataFrame) -> DataFrame:
    """``(key, value)`` records: key is the customer id as decimal text, or ``unknown`` when null or 0.

    The value is one JSON object with exactly the seven fields; nulls are
    written as explicit JSON nulls, and NaN or infinite amounts as the texts
    ``"NaN"`` / ``"Infinity"``, which the lake's reader takes back as those values.
    """
    key = F.when(F.col("customer_id").isNull() | (F.col("customer_id") == 0), F.lit("unknown")).otherwise(
        F.col("customer_id").cast("string")
    )
    body = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(F.encode(key, "UTF-8").alias("key"), F.encode(body, "UTF-8").alias("value"))
