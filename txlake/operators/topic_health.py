"""What the topic itself shows: late arrivals, load on its partitions, lost offsets, and the fields that producers send."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlake.functions import floor_div, minute_start
from txlake.functions.strict_json import typed_paths
from txlake.operators.ranks import exact_percentiles

#: Offsets that are searched for gaps together.
OFFSET_BLOCK = 1 << 20


def late_arrival_profile(valid: DataFrame) -> DataFrame:
    """For each batch, how many seconds its valid rows took from the event to the broker: extremes and percentiles.

    Every percentile is a delay that occurred. An event dated after its broker time has a negative delay.
    """
    delays = valid.select("batch_id", (F.unix_micros("kafka_ingest_ts") - F.unix_micros("event_ts")).alias("delay"))
    whole = delays.groupBy("batch_id").agg(F.count("*").alias("valid_rows"), F.min("delay").alias("min"), F.max("delay").alias("max"))
    ranked = exact_percentiles(delays, "batch_id", "delay", [50, 90, 99]).groupBy("batch_id").pivot("percent", [50, 90, 99]).agg(F.first("value"))
    seconds = lambda name: F.col(name) / F.lit(1e6)
    return whole.join(ranked, "batch_id").select(
        "batch_id", "valid_rows", seconds("min").alias("min_delay"), *(seconds(f"`{p}`").alias(f"p{p}_delay") for p in (50, 90, 99)), seconds("max").alias("max_delay")
    )


def hot_partition_load(records: DataFrame) -> DataFrame:
    """Records and bytes of each topic partition and minute, and how many belong to its busiest key.

    Records are counted by key first, so a hot key costs one row for each input
    partition. Records without a key belong to no key.
    """
    place = ["topic", "partition", "minute"]
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    by_key = records.withColumn("minute", minute_start("timestamp")).groupBy(*place, "key").agg(F.count("*").alias("n"), F.sum(size).alias("size"))
    busiest = F.coalesce(F.max(F.when(F.isnotnull("key"), F.col("n"))), F.lit(0))
    return by_key.groupBy(*place).agg(F.sum("n").alias("records"), F.sum("size").alias("bytes"), busiest.alias("top_key_records"))


def offset_gaps(records: DataFrame, read_before: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of offsets that should be in ``records`` and are not.

    ``read_before`` holds ``partition`` and ``upto``, the last offset that earlier runs
    have read. Each block of offsets is searched on its own; only the ends of the
    blocks meet, so a partition's whole log is never sorted in one task.
    """
    rows = records.groupBy("partition", "offset").agg(F.min("timestamp").alias("ts")).withColumn("block", floor_div(F.col("offset"), block))
    inside = Window.partitionBy("partition", "block").orderBy("offset")
    row = F.struct("offset", "ts")
    within = rows.select("partition", row.alias("after"), F.lag(row).over(inside).alias("before")).where(F.isnotnull("before"))
    ends = rows.groupBy("partition", "block").agg(F.min(row).alias("after"), F.max(row).alias("last"))
    # One row for each block of a million offsets.
    between = ends.select("partition", "after", F.lag("last").over(Window.partitionBy("partition").orderBy("block")).alias("before"))
    steps = within.unionByName(between).join(read_before, "partition", "left")
    first = F.greatest(F.col("before.offset") + 1, F.col("upto") + 1)  # null only if nothing comes before
    gaps = steps.select("partition", first.alias("first_offset"), (F.col("after.offset") - 1).alias("last_offset"), "before", "after").where("first_offset <= last_offset")
    return gaps.select(
        "partition", "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1).alias("lost_offsets"),
        F.when(F.col("before.offset") == F.col("first_offset") - 1, F.col("before.ts")).alias("before_ts"), F.col("after.ts").alias("after_ts"),
    )


def payload_fields(records: DataFrame) -> DataFrame:
    """Each path and type of value found in the payloads, with the records that hold it and when it was seen.

    Fields at any depth count, those outside the lake's event schema too. Records that
    don't parse as strict JSON are left out.
    """
    found = records.select("timestamp", F.explode(typed_paths("value")).alias("found"))
    kind, path = F.substring_index("found", " ", 1), F.expr("substring(found, instr(found, ' ') + 1)")
    seen = [F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")]
    return found.groupBy("found").agg(*seen).select(path.alias("path"), kind.alias("type"), "records", "first_seen", "last_seen")
