"""Reproducible shuffling into shards, by a permutation that can be computed.

Every row gets a global number that follows from its content alone. A Feistel
network permutes the numbers below the row count: it mixes the two digits of a
number in a grid just large enough, and a result outside the count is sent through
again until it falls inside. The place in the shuffle gives shard and slot by
division, so shards differ by one row at most and no sort of the shuffled order is
needed to know where any row goes.

Only built-in column functions are used. Numbers are dealt in hash buckets whose
count follows the row count, so no window holds more than a small share of rows.

Defined cases: rows equal in all given columns are interchangeable and get places of
their own; nulls are ordinary values; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm.tables import materialise, read_table, row_ref

SHARDS = 24
ROUNDS = 6
BUCKET_ROWS = 4096


#: The longest walk for a number that starts outside the count. Under a hundred million
#: rows no walk can be longer; above, a number leaves with odds of thousands to one at each step.
LONGEST_WALK = 10_000


def permuted(number: Column, count: int, seed: int) -> Column:
    """The place of ``number`` in a seeded permutation of the numbers below ``count``."""
    high = max(1, math.isqrt(max(count, 1) - 1) + 1)
    low = -(-max(count, 1) // high)

    def once(value: Column) -> Column:
        def swap(pair: Column, k: Column) -> Column:
            upper = F.pmod(pair["h"] + F.pmod(F.xxhash64(F.lit(seed), k, pair["l"]), F.lit(high)), F.lit(high))
            lower = F.pmod(pair["l"] + F.pmod(F.xxhash64(F.lit(seed), k, pair["h"]), F.lit(low)), F.lit(low))
            even = k % 2 == 0
            return F.struct(F.when(even, upper).otherwise(pair["h"]).alias("h"), F.when(even, pair["l"]).otherwise(lower).alias("l"))

        lowest = F.pmod(value, F.lit(low))
        start = F.struct(((value - lowest) / low).cast("long").alias("h"), lowest.cast("long").alias("l"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, swap, lambda pair: pair["h"] * low + pair["l"])

    first, outside = once(number), min(high * low - count, LONGEST_WALK)
    if outside <= 0:
        return first
    walk = lambda value, _: F.when(value < count, value).otherwise(once(value))
    return F.aggregate(F.array(first), F.lit(0).cast("long"), lambda _, x: F.when(x < count, x).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(outside)), x, walk)))


def numbered(rows: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """The given columns of every row with a global ``number`` from 0, and the row count."""
    alike = materialise(rows.groupBy(*columns).agg(F.count("*").alias("copies")).withColumn("key", F.xxhash64(*columns)))
    count = alike.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    alike = alike.withColumn("bucket", F.pmod("key", F.lit(-(-count // BUCKET_ROWS) or 1)))
    sizes = alike.groupBy("bucket").agg(F.sum("copies").alias("size"))
    before = sizes.select("bucket", (F.sum("size").over(Window.orderBy("bucket")) - F.col("size")).alias("before"))
    order = Window.partitionBy("bucket").orderBy("key", *columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = alike.withColumn("start", F.sum("copies").over(order) - F.col("copies")).join(before, "bucket")
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    return placed.select(*columns, "before", "start", copy).select(*columns, F.expr("before + start + copy").alias("number")), count


def shard_rows(rows: DataFrame, columns: Sequence[str], shards: int = SHARDS, seed: int = 5) -> DataFrame:
    """The given columns of every row with its ``shard`` and its ``slot`` there, both from 0."""
    rows, count = numbered(rows, columns)
    place = rows.withColumn("place", permuted(F.col("number"), count, seed))
    return place.select(*columns, (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shard sizes differ by one row at most."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        row_ref().alias("ref"),
    )
    placed = shard_rows(docs, docs.columns)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
