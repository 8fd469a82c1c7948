"""Exact percentiles of groups of any size, found digit by digit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A value is read as three digits of 20 bits, so no task ever sorts more than 2**20 counts of one group.
_DIGIT_BITS, _DIGITS = 20, 3
_OFFSET = 1 << (_DIGIT_BITS * _DIGITS - 1)


def exact_percentiles(values: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """For each group and percent the smallest value that at least so many percent of its rows don't exceed.

    ``value`` is a whole number between -2**59 and 2**59. Each round counts the rows by
    one digit and goes on in the one that holds the rank looked for, so the rows of a
    large group stay where they are. Returns ``group``, ``percent`` and ``value``.
    """
    counted = values.groupBy(group, (F.col(value) + _OFFSET).alias("key")).agg(F.count("*").alias("n"))
    sizes = counted.groupBy(group).agg(F.sum("n").alias("rows"))
    wanted = sizes.select(group, F.explode(F.array(*map(F.lit, percents))).alias("percent"), "rows")
    # Ranks count from 1; the prefix is what is known of the value.
    wanted = wanted.select(group, "percent", F.expr("(percent * rows + 99) div 100").alias("at"), F.lit(0).cast("long").alias("prefix"))
    for digit in range(_DIGITS):
        low = (_DIGITS - 1 - digit) * _DIGIT_BITS
        longer = F.shiftright("key", low)
        by_digit = counted.groupBy(group, F.shiftright(longer, _DIGIT_BITS).alias("prefix"), longer.alias("longer")).agg(F.sum("n").alias("n"))
        by_digit = by_digit.join(wanted.select(group, "prefix").distinct(), [group, "prefix"], "left_semi")
        upto = F.sum("n").over(Window.partitionBy(group, "prefix").orderBy("longer").rowsBetween(Window.unboundedPreceding, 0))
        found = by_digit.withColumn("upto", upto).join(wanted, [group, "prefix"]).where("upto >= at AND upto - n < at")
        wanted = found.select(group, "percent", (F.col("at") - F.col("upto") + F.col("n")).alias("at"), F.col("longer").alias("prefix"))
    return wanted.select(group, "percent", (F.col("prefix") - _OFFSET).alias("value"))
