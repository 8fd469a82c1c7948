"""Payload decoding against the fixed seven-field event schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.schemas import EVENT_SCHEMA

# Spark's permissive JSON reader: single quotes, NaN/Infinity literals and text
# after the object are accepted; a non-object payload gives seven nulls.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "allowNonNumericNumbers": "true"}

# Numbers are read as variants first. A typed field would skip a value of the wrong
# JSON type and keep an earlier one of the same name; a variant takes the last.
_READ_AS = T.StructType([T.StructField(f.name, f.dataType if f.dataType == T.StringType() else T.VariantType()) for f in EVENT_SCHEMA])

# A variant refuses an object in which a name repeats, and the reader then gives up on all
# that follows. It marks such payloads, and only those are read again with typed fields.
_MARKED = T.StructType([*_READ_AS.fields, T.StructField("_unread", T.StringType())])
_MARK_OPTIONS = _JSON_OPTIONS | {"columnNameOfCorruptRecord": "_unread"}

# Texts that count as an amount.
_AMOUNT_TEXTS = ["NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF"]


def _typed(value: Column, kind: T.DataType) -> Column:
    """A payload value as ``kind``; null if it has another JSON type."""
    if kind == T.StringType():
        return value
    found = F.schema_of_variant(value)
    if kind == T.LongType():
        return F.when(found == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    special = (found == "STRING") & F.try_variant_get(value, "$", "string").isin(_AMOUNT_TEXTS)
    number = found.isin("BIGINT", "DOUBLE") | found.startswith("DECIMAL")
    return F.when(number | special, F.try_variant_get(value, "$", "double"))


def json_decode(df: DataFrame, text_col: str = "raw_value") -> DataFrame:
    """Add the seven payload fields read from ``text_col``; never drops a row.

    The payload is parsed once into a struct, then flattened. When a name repeats,
    its last value counts, even if that has the wrong JSON type and so gives null.
    """
    payload, text = F.col("_payload"), F.col(text_col)
    parsed = df.withColumn("_payload", F.from_json(text, _MARKED, _MARK_OPTIONS))
    unread = F.when(payload.getField("_unread").isNotNull(), F.from_json(text, EVENT_SCHEMA, _JSON_OPTIONS))
    parsed = parsed.withColumn("_again", unread)
    fields = {
        f.name: F.when(F.col("_again").isNotNull(), F.col("_again").getField(f.name)).otherwise(_typed(payload.getField(f.name), f.dataType))
        for f in EVENT_SCHEMA
    }
    return parsed.withColumns(fields).drop("_payload", "_again")
