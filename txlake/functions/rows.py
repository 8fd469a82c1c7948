"""Row-level evaluation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with every column computed exactly once per row before later filters.

    The optimizer pushes a filter below the projection that defines its
    columns by inlining their definitions, so a filter on fields decoded from
    JSON would parse the payload again for each field it reads. Passing the
    row through a one-element ``explode`` (a generator, which filters cannot
    cross) keeps the decode in one projection, evaluated once per row.
    """
    cols = df.columns
    packed = df.select(F.explode(F.array(F.struct(*[F.col(c) for c in cols]))).alias("_row"))
    return packed.select(*[F.col("_row").getField(c).alias(c) for c in cols])
