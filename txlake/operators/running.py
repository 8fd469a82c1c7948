"""Running sums over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, group: Sequence[str], block: Column, order: Sequence[str | Column], sums: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``sums``, added up over the group's rows so far, this one included.

    ``block`` is a number that never falls along ``order``. Each block is added up on its
    own and only the totals of the blocks meet, so a large group is spread over many tasks.
    ``rows`` is read twice. Its group columns hold no nulls.
    """
    rows = rows.withColumn("_block", block)
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group, "_block").agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    before = totals.select(*group, "_block", *(F.sum(name).over(earlier).alias(f"_before_{name}") for name in sums))
    found = rows.withColumns({name: F.sum(value).over(within) for name, value in sums.items()}).join(before, [*group, "_block"])
    added = {name: F.col(name) + F.coalesce(f"_before_{name}", F.lit(0)) for name in sums}
    return found.withColumns(added).drop("_block", *(f"_before_{name}" for name in sums))
