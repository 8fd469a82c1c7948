"""Tables replaced as a whole, while readers go on with the version they have.

Every replacement is a new folder under the table's own, with a mark that is set once all
its files are there. Readers take the newest marked version. A replacement that fails
leaves no mark and changes nothing, and old versions stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARK = "_complete"


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def complete_versions(spark: SparkSession, table: str) -> list[str]:
    """The names of a table's complete versions, oldest first."""
    fs, folder = _folder(spark, table)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(n for n in names if n.startswith("version-") and fs.exists(path(f"{table}/{n}/{_MARK}")))


def write_version(df: DataFrame, table: str, partition: str) -> str:
    """Write ``df`` as the table's next version, with one folder and few large files for each value of ``partition``."""
    spark = df.sparkSession
    last = complete_versions(spark, table)[-1:]
    number = int(last[0].split("-")[1]) + 1 if last else 1
    version = f"{table}/version-{number:09d}-{uuid.uuid4().hex[:8]}"
    # The hint gathers each partition's rows, and adaptive execution cuts them to its advisory size.
    df.hint("rebalance", partition).write.partitionBy(partition).parquet(version)
    fs, mark = _folder(spark, f"{version}/{_MARK}")
    fs.create(mark).close()
    return version


def read_version(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest complete version, with the columns and types of ``schema``."""
    found = complete_versions(spark, table)
    if not found:
        return spark.createDataFrame([], schema)
    path = f"{table}/{found[-1]}"
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())
