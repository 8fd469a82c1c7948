"""The standalone strict validator as a stream: dead letters out, accepted events and totals kept.

It reads the topic with its own checkpoint, independent of the lake job.
Every failing record becomes exactly one dead letter on ``transactions.dlq``;
passing records are emitted as accepted events; per-batch totals of valid and
invalid records are appended to a small table. Writes are keyed by Spark's
batch id, so a redone batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlake.operators import deadletter, strict

DLQ_TOPIC = "transactions.dlq"


@dataclass
class DeadLetterStream:
    output_root: str
    publish: Callable[[DataFrame, int], None] | None = None

    def _write(self, df: DataFrame, name: str, spark_batch_id: int) -> None:
        out = df.withColumn("spark_batch_id", F.lit(spark_batch_id).cast("long"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("spark_batch_id")
            .parquet(f"{self.output_root.rstrip('/')}/{name}")
        )

    def process(self, batch: DataFrame, spark_batch_id: int) -> None:
        if batch.isEmpty():
            return
        validated = strict.strict_validate(batch).persist()
        try:
            letters = deadletter.dead_letters(validated)
            if self.publish is not None:
                self.publish(letters.select("key", "value"), spark_batch_id)
            self._write(letters, "dead_letters", spark_batch_id)
            self._write(strict.accepted_events(validated), "accepted", spark_batch_id)
            self._write(strict.validation_counts(validated), "totals", spark_batch_id)
        finally:
            validated.unpersist()

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()
