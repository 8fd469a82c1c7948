"""Near-duplicate embeddings, by random rotation codes with stored correction factors.

Seeded random rotations turn a vector into the signs of its rotated components. Bands of
these bits put vectors of one label into buckets; bands are as many and as wide as the
number of vectors needs for a pair at the threshold to meet with odds of a million to
one. In a bucket, the inner product of one vector's signs with the other rotated vector,
divided by the stored factor of the first, is an unbiased estimate of their cosine.
Only pairs whose estimate plus its confidence bound reaches the threshold are computed
exactly, in double precision.

Equal vectors are one class with a weight. A bucket is cut into blocks, and pairs of
blocks are spread over the cluster. Tasks return counts and a spanning forest, not pairs.

Defined cases: vectors that are null, zero, empty or hold a null or non-finite component
link with nothing, nor do those with a null label; vectors of different length don't link.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm import textbytes as tb
from txlake.llm.components import components, forest
from txlake.llm.tables import materialise, read_table

COSINE = 0.98
#: Odds that a pair right at the threshold never meets in a bucket.
MISSED = 1e-6
#: Standard deviations between an estimate and its confidence bound.
DEVIATIONS = 6.0
BLOCK = 512
TASK_ROWS = 20_000


@cache
def rotation(dimension: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    normal = np.random.default_rng([dimension, number]).standard_normal((dimension, dimension))
    q, r = np.linalg.qr(normal)
    return q * np.sign(np.diag(r))


def bands(count: int, cosine: float = COSINE) -> tuple[int, int]:
    """The width of a band in bits and the number of bands for ``count`` vectors."""
    width = max(8, math.ceil(math.log2(count + 2)) - 6)
    meet = (1 - math.acos(cosine) / math.pi) ** width
    return width, math.ceil(math.log(MISSED) / math.log(1 - meet))


def _buckets(vectors: np.ndarray, width: int, number: int) -> np.ndarray:
    """The bucket of each vector in each band, as 64-bit names."""
    dimension = vectors.shape[1]
    turns = -(-width * number // dimension)
    bits = np.concatenate([vectors @ rotation(dimension, k) > 0 for k in range(turns)], axis=1)[:, : width * number]
    values = bits.reshape(len(vectors), number, width) @ (np.uint64(1) << np.arange(width, dtype=np.uint64))
    return tb.mix(values.astype(np.uint64) * np.uint64(number) + np.arange(number, dtype=np.uint64))


def _by_dimension(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors in double precision, for each vector length."""
    lengths, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy().astype(float)
    starts, out = np.cumsum(lengths) - lengths, []
    for dimension in np.unique(lengths):
        rows = np.flatnonzero(lengths == dimension)
        vectors = flat[starts[rows][:, None] + np.arange(dimension)]
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values leave the range
        out.append((rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
    return out


def _linked(group: np.ndarray, side: np.ndarray, band: np.ndarray, names: np.ndarray, vectors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that link; rows are sorted by group, and ``names`` holds their buckets in all bands."""
    dimension = vectors.shape[1]
    turned = vectors @ rotation(dimension, 0)
    signs = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dimension)
    factor = (signs * turned).sum(axis=1)
    slack = DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, dimension - 1))
    found = []
    for step in range(1, len(group)):
        a = np.flatnonzero(group[step:] == group[:-step])
        if not len(a):
            break
        b = a + step
        apart = (side[a] != side[b]) | (side[a] == 2)
        a, b = a[apart], b[apart]
        estimate = np.einsum("ij,ij->i", signs[a], turned[b]) / factor[a]
        near = estimate + slack[a] >= cosine
        a, b = a[near], b[near]
        exact = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
        a, b = a[exact], b[exact]
        # A pair counts in the first band where it meets.
        first = (names[a] == names[b]).argmax(axis=1) == band[a]
        found.append((a[first], b[first]))
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate([empty, *(f[k] for f in found)]) for k in (0, 1))


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Every row's ``vec_id`` with ``n_links``, ``component_id`` and ``kept``; takes ``vec_id``, ``embedding``, ``label``."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(F.col("label").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", "label", F.when(usable, F.xxhash64("label", "embedding")).alias("class"))
    classes = materialise(
        rows.where("class is not null").groupBy("class")
        .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("least"), F.count("*").alias("weight"))
    )
    width, number = bands(classes.count(), cosine)

    def place(batches):
        for batch in batches:
            names = np.zeros((batch.num_rows, number), np.uint64)
            label = tb.mix(batch.column("label_hash").to_numpy().view(np.uint64))
            for at, units in _by_dimension(batch.column("embedding")) if batch.num_rows else ():
                names[at] = tb.mix(_buckets(units, width, number) + (label[at] + np.uint64(units.shape[1]))[:, None])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * number), pa.array(names.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("class"), lists], ["class", "buckets"])

    buckets = materialise(classes.select("class", F.xxhash64("label").alias("label_hash"), "embedding").mapInArrow(place, "class long, buckets array<long>"))
    members = buckets.select("class", F.posexplode("buckets").alias("band", "bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    # Each block of a bucket meets every other block, and itself, in a group of its own.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.col("class"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    groups = members.join(sizes, "bucket").select("class", "band", "bucket", own.alias("own"), other.alias("other"))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    group = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    groups = groups.select("class", "band", side.alias("side"), group.alias("group"))
    tasks = F.lit(max(1, classes.count() * number // TASK_ROWS))
    full = groups.join(classes.select("class", "weight", "embedding").join(buckets, "class"), "class").withColumn("task", F.pmod("group", tasks))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").combine_chunks()
        get = lambda name: table.column(name).to_numpy()
        ids, weight = get("class"), get("weight")
        names = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(ids), number)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at, units in _by_dimension(table.column("embedding").combine_chunks()):
            a, b = _linked(get("group")[at], get("side")[at], get("band")[at], names[at], units, cosine)
            np.add.at(links, at[a], weight[at[b]])
            np.add.at(links, at[b], weight[at[a]])
            root[at] = at[forest(a, b, len(at))]
        some = np.flatnonzero(links)
        return pa.table({"a": ids[some], "b": ids[root[some]], "links": links[some]})

    found = materialise(full.groupBy("task").applyInArrow(compare, "a long, b long, links long"))
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "class")
    roots = components(found.select("a", "b")).toDF("class", "root")
    whole = materialise(
        classes.select("class", "least", "weight").join(links, "class", "left").join(roots, "class", "left")
        .select("class", "least", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "class").alias("root"))
    )
    smallest = whole.groupBy("root").agg(F.min("least").alias("component"))
    known = whole.join(smallest, "root").select("class", "n_links", "component")
    out = rows.select("vec_id", "class").join(known, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
