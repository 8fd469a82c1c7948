"""Helpers shared by the training-text jobs: table reading, row identity, materialising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.session import work_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_ref(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Names a row by its content. Rows with the same id and the same text share the name,
    and so share every decision, which makes a join back to them safe."""
    return F.xxhash64(F.lit("row"), F.col(id_column), F.col(text_column))


def materialise(df: DataFrame) -> DataFrame:
    """Write a frame to the cluster's shared checkpoint folder and cut its lineage.

    Spark deletes the shuffle files behind it once its driver collects garbage. A large
    heap may put that off until the disks are full, so it is asked for here.
    """
    work_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    written = df.checkpoint(eager=True)
    del df  # it holds on to its shuffle files
    context._jvm.System.gc()
    return written
