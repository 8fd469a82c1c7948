"""Time arithmetic on instants that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col: Column, n: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    return F.call_function("div", col - F.pmod(col, F.lit(n)), F.lit(n))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_c(ts)), MICROS_PER_DAY).cast("int"))


def minute_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC minute."""
    m = F.unix_micros(_c(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_MINUTE)))


def trigger_batch_id(ts: Column | str, trigger_seconds: int = 10) -> Column:
    """Micro-batch of a record: floor(unix seconds of its broker time / trigger)."""
    return floor_div(F.unix_micros(_c(ts)), trigger_seconds * MICROS_PER_SECOND)


def trigger_clock(batch_id: Column | str, trigger_seconds: int = 10) -> Column:
    """Processing time of a batch: the end of its trigger interval.

    One value per batch, reproducible on every retry, so all layers written
    from a batch carry the same clock and a rewrite is byte-identical.
    """
    return F.timestamp_seconds((_c(batch_id) + F.lit(1)) * F.lit(trigger_seconds))
