"""Watermarked streaming views: state that spans micro-batches, kept in the checkpoint.

Unlike the medallion job, whose lateness and deduplication are scoped to one
micro-batch, these use an event-time watermark (newest valid event time seen
in earlier batches minus the delay): rows behind it are dropped, duplicates
are removed across batches while they fall within it, and a window is
appended once, when the watermark passes its end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlake.functions import floor_div
from txlake.operators.dedup import dedup_event_id, first_arrival
from txlake.operators.silver import silver_project
from txlake.plans.medallion import MedallionPlan
from txlake.schemas import LAYERS, SILVER_COLUMNS
from txlake.sinks.lake import read_stored

_MINUTE = 60_000_000
_BATCHES_A_MINUTE = 6
# What a Silver row is made of, besides its event id.
_EVENT = ["transaction_id", "customer_id", "amount", "currency", "merchant", "event_ts", "kafka_partition", "kafka_offset", "bronze_ingest_ts", "batch_id"]
_STATE = {
    "seen": "event_id string",
    "kept": "at long, customer_id long, amount double",
    "newest": "at long",
    "minutes": "minute long, at long",
    "remembered": "event_id string, until long",
    "events": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LAYERS["silver"][1].fields),
    "totals": "window_start timestamp, window_end timestamp, customer_id long, transaction_count long, total_revenue double",
}


def valid_events(records: DataFrame) -> DataFrame:
    """Valid, defaulted events of a (streaming) record DataFrame, with the broker time kept."""
    return MedallionPlan(records).valid


@dataclass
class _KeptState:
    """State under ``root``, in one folder for each micro-batch.

    A repeated micro-batch reads only the state before it and replaces its own.
    """

    root: str
    delay_seconds: int = 600

    def _stored(self, spark: SparkSession, name: str, before: int | None = None) -> DataFrame:
        rows = read_stored(spark, f"{self.root}/{name}", f"{_STATE[name]}, micro_batch long")
        return rows if before is None else rows.where(F.col("micro_batch") < before)

    def _write(self, rows: DataFrame, name: str, micro_batch: int) -> None:
        rows = rows.withColumn("micro_batch", F.lit(micro_batch).cast("long"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("micro_batch").parquet(f"{self.root}/{name}")

    def process(self, records: DataFrame, micro_batch: int) -> None:
        raise NotImplementedError

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()


class WatermarkedEvents(_KeptState):
    """Silver rows with event-id duplicates removed across batches while they fall within the watermark.

    The watermark moves once for each minute of broker time, not with each micro-batch, so
    the result does not depend on how many minutes Spark reads at once. It is the newest
    valid event time minus the delay, and a minute is held against the one that stood when
    the minute before it began. Rows at or behind it are dropped. An event id is remembered
    until the watermark reaches the delay after its event time; then it may come again.
    """

    def process(self, records: DataFrame, micro_batch: int) -> None:
        spark, delay = records.sparkSession, self.delay_seconds * 1_000_000
        last = lambda name: self._stored(spark, name).where(F.col("micro_batch") == micro_batch - 1).drop("micro_batch")
        minute = floor_div(F.col("batch_id"), _BATCHES_A_MINUTE).alias("minute")
        plan = MedallionPlan(records)
        checked = plan.__dict__["checked"] = plan.checked.persist()
        try:
            # The newest valid event time up to each minute; whole milliseconds.
            valid_ms = F.when(F.col("failure_reason").isNull(), F.unix_millis("event_ts"))
            newest = checked.select(minute, (valid_ms * 1000).alias("at")).unionByName(last("minutes")).groupBy("minute").agg(F.max("at").alias("at"))
            in_order = Window.orderBy("minute")
            so_far = newest.select("minute", F.max("at").over(in_order).alias("at"))
            marks = so_far.withColumn("watermark", F.lag("at", 2).over(in_order) - delay).persist()
            self._write(marks.orderBy(F.desc("minute")).limit(3).select("minute", "at"), "minutes", micro_batch)
            now = marks.orderBy(F.desc("minute")).first()

            events = plan.valid.select("*", minute, F.unix_micros("event_ts").alias("at")).join(marks.drop("at"), "minute")
            events = events.where(F.col("watermark").isNull() | (F.col("at") > F.col("watermark")))
            # Within a minute only an id's first arrival can count, so an id has at most one row a minute here.
            first = first_arrival(events, ["event_id", "minute"])
            arrivals = first.groupBy("event_id").agg(F.array_sort(F.collect_list(F.struct("minute", "watermark", "at", *_EVENT))).alias("rows"))
            start = F.struct(F.col("until"), F.array().cast("array<bigint>").alias("minutes"))
            free = lambda seen, row: seen["until"].isNull() | (row["watermark"] >= seen["until"])
            keep = lambda seen, row: F.struct((row["at"] + delay).alias("until"), F.concat(seen["minutes"], F.array(row["minute"])).alias("minutes"))
            seen = arrivals.join(last("remembered"), "event_id", "full").withColumn(
                "seen", F.aggregate(F.coalesce("rows", F.array()), start, lambda seen, row: F.when(free(seen, row), keep(seen, row)).otherwise(seen))
            )
            seen = seen.select("event_id", "rows", "seen").persist()
            kept = seen.select("event_id", F.inline(F.filter("rows", lambda row: F.array_contains("seen.minutes", row["minute"]))))
            self._write(silver_project(kept), "events", micro_batch)
            remembered = seen.select("event_id", "seen.until")
            if now is not None and now.watermark is not None:
                remembered = remembered.where(F.col("until") > now.watermark)
            self._write(remembered, "remembered", micro_batch)
            seen.unpersist()
            marks.unpersist()
        finally:
            checked.unpersist()

    def events(self, spark: SparkSession) -> DataFrame:
        """All rows kept so far."""
        return self._stored(spark, "events").select(*SILVER_COLUMNS)


class WatermarkedTotals(_KeptState):
    """Per customer and minute: count and revenue, each window appended once when it is final.

    The watermark moves with each batch of the records, not with each micro-batch: it
    is the newest valid event time of all earlier batches minus the delay. So the
    result does not depend on how many batches Spark reads at once. Event ids are
    remembered for the whole stream, and the first arrival counts even if it is late.
    """

    def process(self, records: DataFrame, micro_batch: int) -> None:
        spark, delay = records.sparkSession, self.delay_seconds * 1_000_000
        events = valid_events(records).withColumn("at", F.unix_micros("event_ts")).persist()
        try:
            earlier = self._stored(spark, "newest", micro_batch).agg(F.max("at")).first()[0]
            # A row for each batch of this micro-batch.
            newest = events.groupBy("batch_id").agg(F.max("at").alias("newest"))
            before = F.max("newest").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
            marks = newest.select("batch_id", (F.greatest(before, F.lit(earlier).cast("long")) - delay).alias("watermark"))

            first = dedup_event_id(events, batch_col=None).join(self._stored(spark, "seen", micro_batch), "event_id", "left_anti")
            first = first.join(marks, "batch_id").withColumn("kept", F.coalesce(F.col("at") >= F.col("watermark"), F.lit(True)))
            first = first.select("event_id", "kept", "at", "customer_id", "amount").persist()
            self._write(first.where("kept").select("at", "customer_id", "amount"), "kept", micro_batch)
            self._write(first.select("event_id"), "seen", micro_batch)
            first.unpersist()
            self._write(events.agg(F.max("at").alias("at")), "newest", micro_batch)
        finally:
            events.unpersist()

        now = self._stored(spark, "newest", micro_batch + 1).agg(F.max("at")).first()[0]
        if now is None:
            return
        # Windows that ended between the watermark before this micro-batch and the one after it.
        closed = lambda newest: (newest - delay) // _MINUTE * _MINUTE
        rows = self._stored(spark, "kept", micro_batch + 1).where(F.col("at") < closed(now))
        if earlier is not None:
            rows = rows.where(F.col("at") >= closed(earlier))
        start = F.col("at") - F.pmod("at", F.lit(_MINUTE))
        totals = rows.groupBy(start.alias("start"), "customer_id").agg(
            F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_revenue")
        )
        window = [F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + _MINUTE).alias("window_end")]
        self._write(totals.select(*window, "customer_id", "transaction_count", "total_revenue"), "totals", micro_batch)

    def totals(self, spark: SparkSession) -> DataFrame:
        """All windows appended so far."""
        return self._stored(spark, "totals").drop("micro_batch")
