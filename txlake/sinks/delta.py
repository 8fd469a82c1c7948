"""Second copies of Silver and Gold in the Delta table format.

Needs the open-source Delta Lake package on the classpath. ``txnAppId`` and
``txnVersion`` make a retried batch a no-op: Delta skips a write whose
(application, version) pair it has already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def delta_sink(df: DataFrame, path: str, partition_col: str, app_id: str, batch_version: int) -> None:
    (
        df.write.format("delta")
        .mode("append")
        .option("txnAppId", app_id)
        .option("txnVersion", str(batch_version))
        .partitionBy(partition_col)
        .save(path)
    )


def delta_layers(silver: DataFrame, gold: DataFrame, lake_root: str, app_id: str, batch_version: int) -> None:
    """Append Silver by event date and Gold by window date under ``<lake>/delta/``."""
    root = lake_root.rstrip("/")
    delta_sink(silver, f"{root}/delta/silver_transactions", "event_date", f"{app_id}-silver", batch_version)
    delta_sink(gold, f"{root}/delta/gold_metrics", "window_date", f"{app_id}-gold", batch_version)
