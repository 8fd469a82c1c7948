"""The medallion plan: topic records -> Bronze, Quarantine, Silver, Gold, snapshot.

Every step is scoped by the ``batch_id`` column, so one plan handles a single
streaming micro-batch or a whole recorded topic at once, in parallel, and gives
the same rows either way. Order inside a batch: validate, fill defaults, drop
late rows, deduplicate on event id, then on transaction id, project.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.functions import trigger_clock, utc_date
from txlake.functions.rows import evaluate_once
from txlake.operators import dedup, gold, lateness, quality
from txlake.operators.decode import json_decode
from txlake.operators.envelope import envelope_project
from txlake.operators.silver import silver_project
from txlake.operators.stamping import Clock, audit_stamp, event_time_parse
from txlake.schemas import BRONZE_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS


@dataclass
class MedallionPlan:
    """Lazily built layers of one set of topic records.

    ``batch_of`` overrides how records map to batches (default: the trigger
    interval of their broker time); a streaming job passes a literal for
    Spark's own batch id. ``few_batches`` says the records span few batches
    (a streaming micro-batch), so the cutoff table is broadcast without being
    materialised and counted first.
    """

    records: DataFrame
    trigger_seconds: int = 10
    lateness: str = lateness.DEFAULT_LATENESS
    default_currency: str = "USD"
    clock: Clock | None = None
    batch_of: Column | None = None
    few_batches: bool = False

    def _clock(self) -> Clock:
        return self.clock or (lambda b: trigger_clock(b, self.trigger_seconds))

    @cached_property
    def envelope(self) -> DataFrame:
        return envelope_project(self.records)

    @cached_property
    def stamped(self) -> DataFrame:
        """Envelope + decoded payload + batch and clock, before the event date."""
        decoded = json_decode(self.envelope)
        if self.batch_of is None:
            return audit_stamp(decoded, trigger_seconds=self.trigger_seconds, clock=self._clock())
        with_batch = decoded.withColumn("batch_id", self.batch_of.cast("long"))
        return with_batch.withColumn("bronze_ingest_ts", self._clock()(F.col("batch_id")))

    @cached_property
    def timed(self) -> DataFrame:
        """Bronze columns plus ``event_ts``; the event time is parsed once and feeds the event date."""
        with_ts = event_time_parse(self.stamped)
        return with_ts.withColumn("event_date", F.coalesce(utc_date("event_ts"), utc_date("bronze_ingest_ts")))

    @cached_property
    def bronze(self) -> DataFrame:
        """Every record, good or bad, with provenance, raw text, payload fields, event date and batch."""
        return self.timed.select(*BRONZE_COLUMNS)

    @cached_property
    def checked(self) -> DataFrame:
        """Bronze plus ``event_ts`` and the lake's ``failure_reason`` (null when valid)."""
        verdict = self.timed.select(*BRONZE_COLUMNS, "event_ts").withColumn("failure_reason", quality.failure_reason())
        return evaluate_once(verdict)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rejected rows with their Bronze columns, event time, reason and batch."""
        return self.checked.filter(F.col("failure_reason").isNotNull()).select(*QUARANTINE_COLUMNS)

    @cached_property
    def valid(self) -> DataFrame:
        """Rows kept by the lake rules, with currency and event id defaults applied."""
        kept = self.checked.filter(F.col("failure_reason").isNull()).drop("failure_reason")
        return quality.event_id_fallback(quality.currency_default(kept, self.default_currency))

    @cached_property
    def cutoffs(self) -> DataFrame:
        """One row per batch with valid rows: ``max_event_ts`` and ``cutoff``, sized for the join."""
        table = lateness.batch_cutoffs(self.valid, self.lateness)
        return F.broadcast(table) if self.few_batches else lateness.sized_cutoffs(table)


    @cached_property
    def valid_with_cutoff(self) -> DataFrame:
        return lateness.with_cutoff(self.valid, self.lateness, cutoffs=self.cutoffs)

    @cached_property
    def on_time(self) -> DataFrame:
        v = self.valid_with_cutoff
        return v.filter(F.col("event_ts") >= F.col("cutoff")).drop("max_event_ts", "cutoff")

    @cached_property
    def late(self) -> DataFrame:
        return lateness.late_rejects(self.valid_with_cutoff)

    @cached_property
    def cutoff_summary(self) -> DataFrame:
        """Per batch: newest valid event time, cutoff, valid rows and late rows."""
        return lateness.cutoff_summary(self.valid_with_cutoff)

    @cached_property
    def after_event_dedup(self) -> DataFrame:
        return dedup.dedup_event_id(self.on_time)

    @cached_property
    def silver_wide(self) -> DataFrame:
        """Silver rows before projection; still carries the record's broker time."""
        return dedup.dedup_transaction_id(self.after_event_dedup)

    @cached_property
    def silver(self) -> DataFrame:
        return silver_project(self.silver_wide, self._clock(), self.trigger_seconds)

    def with_steps(self, **steps: DataFrame) -> MedallionPlan:
        """The same plan with the rows of the steps named already at hand, such as read back from a lake."""
        plan = replace(self)
        plan.__dict__.update(steps)
        return plan

    @cached_property
    def gold(self) -> DataFrame:
        return gold.gold_window_metrics(self.silver, self._clock(), self.trigger_seconds)

    @cached_property
    def snapshots(self) -> DataFrame:
        return gold.gold_snapshot(self.silver, self._clock(), self.trigger_seconds)

    @cached_property
    def duplicates(self) -> DataFrame:
        """On-time valid rows removed by either deduplication pass, with the survivor."""
        cols = ["kafka_partition", "kafka_offset", "batch_id", "event_id", "transaction_id", "dropped_by"]
        by_event = dedup.dropped_duplicates(self.on_time, ["batch_id", "event_id"], "event_id")
        by_txn = dedup.dropped_duplicates(self.after_event_dedup, ["batch_id", "transaction_id"], "transaction_id")
        keep = [*cols, "kept_partition", "kept_offset"]
        return by_event.select(*keep).unionByName(by_txn.select(*keep))

    @cached_property
    def batch_stats(self) -> DataFrame:
        """Per batch: rows kept or dropped by each stage. Bronze = quarantine + late + duplicates + Silver."""
        per_batch = self.checked.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(F.col("failure_reason").isNotNull()).alias("quarantine_rows"),
        )
        cut = self.cutoff_summary.select("batch_id", "valid_rows", "late_rows")
        silver_rows = self.silver.groupBy("batch_id").agg(F.count(F.lit(1)).alias("silver_rows"))
        joined = per_batch.join(cut, "batch_id", "left").join(silver_rows, "batch_id", "left")
        zero = F.lit(0).cast("long")
        return joined.select(
            "batch_id",
            "bronze_rows",
            "quarantine_rows",
            F.coalesce("late_rows", zero).alias("late_rows"),
            (F.coalesce("valid_rows", zero) - F.coalesce("late_rows", zero) - F.coalesce("silver_rows", zero)).alias(
                "duplicate_rows"
            ),
            F.coalesce("silver_rows", zero).alias("silver_rows"),
            (F.col("quarantine_rows") > 0).alias("has_rejects"),
            (F.col("bronze_rows") == F.col("quarantine_rows")).alias("no_valid_rows"),
        )

    @cached_property
    def silver_global(self) -> DataFrame:
        """Silver deduplicated across all batches: first arrival per event id, then per transaction id."""
        once = dedup.dedup_transaction_id(dedup.dedup_event_id(self.silver_wide, None), None)
        return silver_project(once, self._clock(), self.trigger_seconds).select(*SILVER_COLUMNS)
