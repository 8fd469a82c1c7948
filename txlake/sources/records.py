"""Topic records in the Kafka source schema, from files or from a live topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txlake.schemas import RECORD_COLUMNS, RECORD_SCHEMA


def table_path(folder: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_records(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """A recorded topic (Parquet with the Kafka source columns) as a static DataFrame.

    Decoding payloads is the costly per-row step. When the files yield fewer
    input splits than the cluster has cores (a small dump, or one large
    unsplittable row group), the raw records are spread round-robin over
    ``min_partitions`` tasks (default: the default parallelism) before decoding;
    a dump with enough splits is read as it is, without a shuffle.
    """
    df = spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        df = df.repartition(wanted)
    return df


def kafka_source(
    spark: SparkSession,
    bootstrap: str,
    topic: str = "transactions",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a live topic; lost (expired) offsets are skipped, not fatal.

    Needs the ``spark-sql-kafka`` connector on the classpath; without it Spark
    fails with ``Failed to find data source: kafka``. Starting offsets apply
    to a fresh checkpoint only.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*RECORD_COLUMNS)


def record_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A recorded topic replayed as a stream of Parquet segment files, oldest first.

    Stands in for ``kafka_source`` where no broker is reachable: same columns,
    the checkpoint remembers which segments were consumed.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*RECORD_COLUMNS)
