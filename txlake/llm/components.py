"""Connected components of a link table, found in the cluster by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.llm.tables import materialise

#: Links that one task holds in memory.
TASK_LINKS = 2_000_000


def forest(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that the links lead to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[root]
        if (new == root).all():
            return root
        root = new


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(x.column("a").to_numpy(), x.column("b").to_numpy()) for x in batches]
    if links:
        a, b = (np.concatenate(side) for side in zip(*links))
        nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = forest(place[: len(a)], place[len(a) :], len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``, ``b``; nodes are long integers.

    Each task turns its share of the links into stars. With one share that is the
    answer. With more, every node joins the neighbour that comes first in that
    pass's own random order, links between joined nodes vanish, and the rest goes
    on; a fixed share of the nodes goes each time. Links are dealt by both ends, so
    a node with very many of them is spread over all tasks.
    """
    edges, steps = materialise(links.select("a", "b").where("a != b").distinct()), []
    while True:
        shares = -(-edges.count() // TASK_LINKS) or 1
        # The last share must be one partition; a count given with keys may come out higher.
        dealt = edges.repartition(1) if shares == 1 else edges.repartition(shares, "a", "b")
        stars = materialise(dealt.mapInArrow(_stars, "node long, root long"))
        if shares == 1:
            steps.append(stars)
            break
        stars = stars.where("node != root").toDF("a", "b")
        both = stars.union(stars.select("b", "a"))
        rank = lambda name, turn=len(steps): F.struct(F.xxhash64(F.lit(turn), name).alias("rank"), F.col(name).alias("node"))
        nearest = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        step = materialise(nearest.select(F.col("a").alias("node"), F.least("near", rank("a"))["node"].alias("root")))
        steps.append(step)
        for side in ("a", "b"):
            stars = stars.join(step.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("root", f"new_{side}")
        edges = materialise(stars.toDF("a", "b").where("a != b").distinct())
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found if len(steps) == 1 else materialise(found)
