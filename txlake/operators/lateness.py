"""Per-batch lateness: drop valid events too far behind the batch's newest one.

The cutoff of a batch is an aggregate over its valid rows, computed as a
grouped aggregate (partial aggregation before the shuffle) and joined back on
``batch_id``. A window over ``batch_id`` would instead send a whole batch - a
whole replay, when the log is read as one batch - to one task.

The cutoff table has one row per batch, so it grows with the time span, not
with the data. ``sized_cutoffs`` materialises it in the checkpoint folder,
counts it, and marks it for broadcast only below a fixed row bound; above it
the join stays a shuffle join, which adaptive execution can split when a batch
is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LATENESS = "10 minutes"


def batch_cutoffs(valid: DataFrame, lateness: str = DEFAULT_LATENESS, batch_col: str = "batch_id") -> DataFrame:
    """One row per batch with valid rows: newest event time and the lateness cutoff."""
    return (
        valid.groupBy(batch_col)
        .agg(F.max("event_ts").alias("max_event_ts"))
        .withColumn("cutoff", F.col("max_event_ts") - F.expr(f"INTERVAL {lateness}"))
    )


# Up to this many batches (~3.5 days of 10-second batches; ~24 bytes a row) the
# cutoff table is broadcast.
MAX_BROADCAST_BATCHES = 30_000


def sized_cutoffs(cutoffs: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_BATCHES) -> DataFrame:
    """The cutoff table, checkpointed and counted; broadcast only when its row count is within the bound."""
    from txlake.session import work_root

    work_root(cutoffs.sparkSession)
    stored = cutoffs.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_broadcast_rows else stored


def with_cutoff(
    valid: DataFrame,
    lateness: str = DEFAULT_LATENESS,
    batch_col: str = "batch_id",
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Valid rows with their batch's ``max_event_ts`` and ``cutoff``.

    ``cutoffs`` may be given already computed (for example by ``sized_cutoffs``).
    """
    table = cutoffs if cutoffs is not None else batch_cutoffs(valid, lateness, batch_col)
    return valid.join(table, batch_col, "inner")


def late_filter(valid: DataFrame, lateness: str = DEFAULT_LATENESS, batch_col: str = "batch_id") -> DataFrame:
    """Keep rows with ``event_ts >= cutoff`` (inclusive, to the microsecond)."""
    return with_cutoff(valid, lateness, batch_col).filter(F.col("event_ts") >= F.col("cutoff")).drop(
        "max_event_ts", "cutoff"
    )


def late_rejects(with_cutoffs: DataFrame) -> DataFrame:
    """Rows dropped as late (from ``with_cutoff`` rows), with the cutoff and how many seconds before it they fall."""
    late = with_cutoffs.filter(F.col("event_ts") < F.col("cutoff"))
    return late.withColumn(
        "lateness_seconds", (F.unix_micros("cutoff") - F.unix_micros("event_ts")).cast("double") / F.lit(1e6)
    )


def cutoff_summary(with_cutoffs: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch: newest valid event, cutoff, valid rows and rows before the cutoff (from ``with_cutoff`` rows)."""
    return (
        with_cutoffs.groupBy(batch_col, "max_event_ts", "cutoff")
        .agg(F.count(F.lit(1)).alias("valid_rows"), F.count_if(F.col("event_ts") < F.col("cutoff")).alias("late_rows"))
        .select(batch_col, "max_event_ts", "cutoff", "valid_rows", "late_rows")
    )
