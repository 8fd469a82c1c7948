"""Dead-letter envelopes: the (key, value) records the strict validator publishes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.functions import utf8_text


def _json_string(col: Column) -> Column:
    """``col`` as a JSON string literal (quoted and escaped), or ``null``."""
    return F.regexp_replace(F.to_json(F.array(col)), r"^\[|\]$", "")


def dlq_parse_envelope(malformed: DataFrame) -> DataFrame:
    """Wrap an unparseable record as ``{error, raw, source_partition, source_offset}``, key kept."""
    body = F.struct(
        F.col("error").alias("error"),
        utf8_text("value").alias("raw"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    return malformed.select(
        F.col("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        F.col("error"),
        utf8_text("value").alias("raw"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def dlq_rule_envelope(validated: DataFrame) -> DataFrame:
    """Wrap a rule failure as ``{error, payload, source_partition, source_offset}``; payload stays nested JSON."""
    failed = validated.filter(F.col("reason").isNotNull() & (F.col("reason") != "json_parse"))
    payload = F.col("tokens").getField("payload")
    text = F.concat(
        F.lit('{"error":'),
        _json_string(F.col("error")),
        F.lit(',"payload":'),
        payload,
        F.lit(',"source_partition":'),
        F.col("partition").cast("string"),
        F.lit(',"source_offset":'),
        F.col("offset").cast("string"),
        F.lit("}"),
    )
    return failed.select(
        F.col("key"),
        F.encode(text, "UTF-8").alias("value"),
        F.col("error"),
        payload.alias("payload"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """Every failing record as exactly one dead letter: parse envelopes and rule envelopes together."""
    cols = ["key", "value", "error", "source_partition", "source_offset"]
    parse = dlq_parse_envelope(validated.filter(F.col("reason") == "json_parse")).select(*cols)
    return parse.unionByName(dlq_rule_envelope(validated).select(*cols))
