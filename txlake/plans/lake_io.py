"""Jobs that store layers in a lake and read them back, in batch form and as streams.

Each function takes (spark, folder) where ``folder`` holds the recorded topic
(``tx_records.parquet``) or the outbox (``tx_outbox.parquet``). Lakes,
checkpoints and replay segments go to a new folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) for every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.operators import reports
from txlake.operators.encode import event_encode as encode
from txlake.plans.medallion import MedallionPlan
from txlake.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from txlake.session import new_run_dir
from txlake.sinks.lake import create_lake, lake_scan, read_snapshot, read_stored, write_layer, write_name, write_snapshot
from txlake.sinks.topics import read_topic_folder, topic_folder_sink
from txlake.sources.records import read_records, read_table, record_file_stream, table_path
from txlake.sources.replay import write_even_segments
from txlake.streaming.medallion import InjectedFailure, MedallionStream
from txlake.streaming.validator import DLQ_TOPIC, DeadLetterStream
from txlake.streaming.watermarked import WatermarkedEvents, WatermarkedTotals


def _plan(spark: SparkSession, folder: str) -> MedallionPlan:
    return MedallionPlan(read_records(spark, table_path(folder, "tx_records")))


def build_lake(plan: MedallionPlan, lake_root: str, write_id: int = 0) -> None:
    """Write every layer of ``plan`` into ``lake_root`` as one write: Bronze first, then the layers derived from it.

    ``write_id`` numbers the backfills of a lake; running one again replaces its own rows only.
    """
    spark, write_id = plan.records.sparkSession, write_name("backfill", write_id)
    write_layer(plan.bronze, lake_root, "bronze", write_id)
    # Each layer starts from the stored rows before it, so payloads are decoded and resends dropped only once.
    plan = plan.with_steps(stamped=lake_scan(spark, lake_root, "bronze", write_id).drop("event_date"))
    write_layer(plan.quarantine, lake_root, "quarantine", write_id)
    write_layer(plan.silver, lake_root, "silver", write_id)
    plan = plan.with_steps(silver=lake_scan(spark, lake_root, "silver", write_id))
    write_layer(plan.gold, lake_root, "gold", write_id)
    write_snapshot(plan.snapshots, lake_root)


def bronze_sink(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    write_layer(_plan(spark, folder).bronze, lake, "bronze")
    return lake_scan(spark, lake, "bronze")


def quarantine_sink(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    write_layer(_plan(spark, folder).quarantine, lake, "quarantine")
    return lake_scan(spark, lake, "quarantine")


def silver_sink(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    write_layer(_plan(spark, folder).silver, lake, "silver")
    return lake_scan(spark, lake, "silver")


def gold_sink(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    write_layer(_plan(spark, folder).gold, lake, "gold")
    return lake_scan(spark, lake, "gold")


def snapshot_sink(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    create_lake(spark, lake)
    write_snapshot(_plan(spark, folder).snapshots, lake)
    return read_snapshot(spark, lake)


def lake_scan_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver written into a new lake root, then read back with the date recovered from directory names."""
    lake = new_run_dir(spark, "lake")
    write_layer(_plan(spark, folder).silver, lake, "silver")
    return lake_scan(spark, lake, "silver")


def lake_reports(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The eight fixed reports over whichever layers ``lake_root`` holds; a missing lake is an error."""
    out: dict[str, DataFrame] = {}
    snapshot = read_snapshot(spark, lake_root)
    if not snapshot.isEmpty():
        out["latest_snapshot"] = reports.report_latest_snapshot(snapshot)
    gold = lake_scan(spark, lake_root, "gold")
    if not gold.isEmpty():
        out["gold_totals"] = reports.report_gold_totals(gold)
        out["gold_top_customers"] = reports.report_gold_top_customers(gold)
        out["gold_windows"] = reports.report_gold_windows(gold)
    silver = lake_scan(spark, lake_root, "silver")
    if not silver.isEmpty():
        out["silver_totals"] = reports.report_silver_totals(silver)
        out["silver_top_customers"] = reports.report_silver_top_customers(silver)
        out["silver_per_minute"] = reports.report_silver_per_minute(silver)
    quarantine = lake_scan(spark, lake_root, "quarantine")
    if not quarantine.isEmpty():
        out["quarantine_reasons"] = reports.report_quarantine_reasons(quarantine)
    return out


def reports_table(spark: SparkSession, found: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table: the report's name and each of its rows as JSON. No reports give an empty table."""
    tables = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
        for name, df in found.items()
    ]
    out = spark.createDataFrame([], "report string, row string")
    for t in tables:
        out = out.unionByName(t)
    return out


def lake_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lake from the recorded topic, with the stored Silver history as earlier Silver, and report on it."""
    lake = new_run_dir(spark, "lake")
    build_lake(_plan(spark, folder), lake)
    history = read_table(spark, folder, "silver_history")
    write_layer(history, lake, "silver", write_name("history", 0))
    return reports_table(spark, lake_reports(spark, lake))


# Micro-batches of a replay. Each has a fixed cost and reads kept state again, so their
# number stays the same however long the recorded topic is. They hold whole trigger
# intervals, and the jobs' results follow from those, not from how many come at once.
MICRO_BATCHES = 8


def _replayed(spark: SparkSession, folder: str) -> tuple[str, int]:
    """The recorded topic as segment files, and how many of them make a micro-batch."""
    staged = new_run_dir(spark, "topic")
    records = read_records(spark, table_path(folder, "tx_records"))
    # Enough files for every core to read one, and none larger than an input split.
    wanted = max(MICRO_BATCHES * spark.sparkContext.defaultParallelism, records.rdd.getNumPartitions())
    files = write_even_segments(records, staged, wanted)
    return staged, max(1, -(-files // MICRO_BATCHES))


def _replay(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded topic as a stream of ``MICRO_BATCHES`` micro-batches."""
    return record_file_stream(spark, *_replayed(spark, folder))


def kafka_source(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded topic replayed as a stream from its earliest segment, copied unchanged into a file sink."""
    run = new_run_dir(spark, "source")
    query = (
        _replay(spark, folder)
        .writeStream.format("parquet")
        .option("path", f"{run}/records")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{run}/records").select(*RECORD_COLUMNS)


def medallion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming job over the replayed topic until it is consumed; return the final Silver table."""
    run = new_run_dir(spark, "stream")
    job = MedallionStream(f"{run}/lake")
    job.start(_replay(spark, folder), f"{run}/checkpoint", available_now=True).awaitTermination()
    return lake_scan(spark, f"{run}/lake", "silver")


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the job between two layer writes of its second micro-batch, restart it, return the final Silver."""
    run = new_run_dir(spark, "resume")
    topic = _replay(spark, folder)
    lake, checkpoint = f"{run}/lake", f"{run}/checkpoint"
    crashing = MedallionStream(lake, fail_after=(1, "silver"))
    query = crashing.start(topic, checkpoint, available_now=True)
    try:
        query.awaitTermination()
    except Exception as exc:
        if "InjectedFailure" not in str(exc) and not isinstance(exc, InjectedFailure):
            raise
    MedallionStream(lake).start(topic, checkpoint, available_now=True).awaitTermination()
    return lake_scan(spark, lake, "silver")


def replay_from_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer from the start of the log into a new lake and checkpoint, with no per-trigger cap.

    The whole backlog arrives as one micro-batch, so lateness and
    deduplication span the whole table.
    """
    run = new_run_dir(spark, "replay")
    staged, _ = _replayed(spark, folder)
    job = MedallionStream(f"{run}/lake", batch_key="trigger")
    source = record_file_stream(spark, staged, max_files_per_trigger=None)
    job.start(source, f"{run}/checkpoint", available_now=True).awaitTermination()
    return lake_scan(spark, f"{run}/lake", "silver")


def dlq_validator_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the replayed topic as a stream; return every dead letter published to the DLQ topic."""
    run = new_run_dir(spark, "dlq")
    topics = f"{run}/topics"

    def publish(letters: DataFrame, spark_batch_id: int) -> None:
        topic_folder_sink(letters, topics, DLQ_TOPIC, partitions=1)

    job = DeadLetterStream(f"{run}/out", publish=publish)
    job.start(_replay(spark, folder), f"{run}/checkpoint", available_now=True).awaitTermination()
    return read_stored(
        spark, f"{run}/out/dead_letters", "key binary, value binary, error string, source_partition int, source_offset long"
    )


def watermarked_gold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer one-minute totals with a ten-minute watermark; each window appended once when final."""
    run = new_run_dir(spark, "watermark")
    job = WatermarkedTotals(f"{run}/state")
    job.start(_replay(spark, folder), f"{run}/checkpoint", available_now=True).awaitTermination()
    return job.totals(spark)


def dedup_within_watermark_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of the replayed topic, event-id duplicates removed across batches within the watermark."""
    run = new_run_dir(spark, "dedup")
    job = WatermarkedEvents(f"{run}/state")
    job.start(_replay(spark, folder), f"{run}/checkpoint", available_now=True).awaitTermination()
    return job.events(spark)


def event_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the outbox and publish it to the transactions topic; return the topic read back."""
    run = new_run_dir(spark, "publish")
    topic_folder_sink(encode(read_table(spark, folder, "tx_outbox")), f"{run}/topics", "transactions")
    return read_topic_folder(spark, f"{run}/topics", "transactions").select("key", "value", "topic")


def kafka_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish encoded outbox records to the transactions topic; return key, value, topic and partition."""
    run = new_run_dir(spark, "kafka")
    topic_folder_sink(encode(read_table(spark, folder, "tx_outbox")), f"{run}/topics", "transactions")
    return read_topic_folder(spark, f"{run}/topics", "transactions")


