"""Near-duplicate documents by an exact Jaccard join over five-word shingles.

Two documents link when their sets of distinct shingles have a Jaccard similarity
of 0.8 or more. Documents whose prefix, size and whole set agree are one group, so
copies cost one row from there on. Two sets that similar share a shingle among the
first fifth of each, in any order common to all; the order puts shingles found in
many documents last and is a hash otherwise. Groups that share a prefix shingle,
and whose sizes and positions allow the similarity, are verified: first each with
the leaders of its shingles, and then every pair that the links found so far leave
in different components. Short parities of the sets show most pairs to be too
different, so whole sets are moved for the few others only.

Defined cases: words are cut at ASCII white space and only A-Z is lower-cased; a
text under five words is one shingle; null and empty texts have none and link with
nothing. Rows with a null id take part, and have no id to offer as component id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm import textbytes as tb
from txlake.llm.components import components
from txlake.llm.tables import materialise, read_table, row_ref

WORDS = 5
#: The similarity as a percentage, so that the test is exact in integers.
PERCENT = 80
#: At most so many shingles are moved to the end of the order.
MAX_COMMON = 200_000
#: Up to so many documents to verify, their 8-byte names are broadcast; beyond, texts are shuffled to them.
BROADCAST_NAMES = 2_000_000
#: Bits of a set's parity. They tell sets apart up to about twice as many shingles.
PARITY_BITS = 1024

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and each document's bounds in them."""
    texts = tb.texts_of(column)
    texts.data = _LOWER[texts.data]
    starts, ends = texts.spans(tb.SPACES)
    words = texts.bounds(starts)
    hashes = texts.hashes(starts, ends)
    at = np.flatnonzero(tb.inside_documents(words, WORDS))
    shingles, owners = tb.window_hashes(hashes, WORDS)[at], texts.owners(starts[at]) if len(at) else at
    short = np.flatnonzero((np.diff(words) > 0) & (np.diff(words) < WORDS))
    if len(short):
        shingles = np.concatenate([shingles, tb.range_hashes(hashes, words[short], words[short + 1])])
        owners = np.concatenate([owners, short])
    order = np.argsort(shingles, kind="stable")
    order = order[np.argsort(owners[order], kind="stable")]
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    shingles, owners = shingles[new], owners[new]
    return shingles, np.searchsorted(owners, np.arange(column.__len__() + 1))


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of more than about a thousandth of all documents, at most ``MAX_COMMON``.

    Where a shingle stands in the order changes the work, never the result. Each
    batch names those it holds often; their counts are added up. The shingles kept
    have at least 1 / MAX_COMMON of all occurrences each, which bounds their number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.in_pieces(batches):
            shingles, _ = _sets(batch.column("text"))
            values, times = np.unique(shingles, return_counts=True)
            often = times >= max(3, batch.num_rows // 1000)
            values = np.append(values[often].view(np.int64), 0)
            times = np.append(times[often], 0)
            sizes = np.zeros((2, len(values)), np.int64)
            sizes[:, -1] = batch.num_rows, len(shingles)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (values, times, *sizes)], ["shingle", "times", "rows", "occurrences"])

    counted = docs.select("text").mapInArrow(count, "shingle long, times long, rows long, occurrences long")
    counted = materialise(counted.groupBy("shingle").agg(*(F.sum(c).alias(c) for c in ("times", "rows", "occurrences"))))
    total = counted.agg(F.sum("rows"), F.sum("occurrences")).first()
    least = max(5, (total[0] or 0) / 1000, (total[1] or 0) / MAX_COMMON)
    found = counted.where(F.col("times") >= least).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def _shingle_sets(docs: DataFrame, ref: str = "ref") -> DataFrame:
    """``ref`` and the whole set of distinct ``shingles``, as an array."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.in_pieces(batches):
            shingles, bounds = _sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("ref"), _lists(shingles, bounds)], ["ref", "shingles"])

    return docs.select(F.col(ref).alias("ref"), "text").mapInArrow(collect, "ref long, shingles array<long>")


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _parities(shingles: np.ndarray, owners: np.ndarray, count: int) -> pa.Array:
    """For each set, whether an odd number of its shingles falls on each of ``PARITY_BITS`` places.

    A shingle that two sets share changes both alike, so they differ in at most as
    many places as there are shingles in one set only.
    """
    odd = np.zeros(count * PARITY_BITS, np.uint8)
    np.add.at(odd, owners * PARITY_BITS + (tb.mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64), np.uint8(1))
    return _lists(np.packbits(odd & 1).view(np.int64), np.arange(count + 1) * (PARITY_BITS // 64))


def shingle_prefixes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``ref``, ``doc_id``, ``n_shingles``, the whole set's name and ``parity``, how many shingles are ``rare``, and its prefix in the common order."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = shared.value
        for batch in tb.in_pieces(batches):
            shingles, bounds = _sets(batch.column("text"))
            sizes = np.diff(bounds)
            owners = np.repeat(np.arange(len(sizes)), sizes)
            names = tb.range_hashes(tb.mix(shingles), bounds[:-1], bounds[1:])
            parities = _parities(shingles, owners, len(sizes))
            often = np.zeros(len(shingles), bool)
            if len(late):
                often = late[np.minimum(np.searchsorted(late, shingles), len(late) - 1)] == shingles
                shingles = shingles[np.lexsort((often, owners))]
            rare = tb.count_in(~often, bounds)
            kept = sizes - -(-PERCENT * sizes // 100) + (sizes > 0)
            inside = np.arange(len(shingles)) - bounds[owners] < kept[owners]
            prefix = _lists(shingles[inside], np.concatenate([[0], np.cumsum(kept)]))
            found = [batch.column("ref"), batch.column("doc_id"), pa.array(sizes), pa.array(names.view(np.int64)), parities, pa.array(rare), prefix]
            yield pa.RecordBatch.from_arrays(found, ["ref", "doc_id", "n_shingles", "name", "parity", "rare", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(row_ref().alias("ref"), "doc_id", "text")
    return rows.mapInArrow(sketch, f"ref long, doc_id {kind}, n_shingles long, name long, parity array<long>, rare long, prefix array<long>")


def _postings(groups: DataFrame) -> DataFrame:
    """Prefix shingles that two groups or more share, with each group's size, its position and the shingle's leader.

    The leader has the fewest rare shingles. Among near copies that is a text close
    to the original, which is more similar to all the others than they are to each other.
    All of it comes from one shuffle, as most shingles are in one group only.
    """
    rows = groups.select("name", "rare", "size", F.posexplode("prefix").alias("at", "shingle"))
    alike = Window.partitionBy("shingle")
    found = {"holders": F.count("*").over(alike), "leader": F.min(F.struct("rare", "name")).over(alike)["name"]}
    return materialise(rows.withColumns(found).where("holders > 1").select("shingle", "name", "size", "at", "leader"))


def _prefix(side: str) -> str:
    """How much of a side's order holds the first shingle that two similar sets share: less on the smaller side."""
    smaller = "(size_a < size_b or size_a = size_b and a < b)"
    return f"({100 - PERCENT} * size_{side} div if({smaller if side == 'a' else f'not {smaller}'}, {100 + PERCENT}, 100) + 1)"


_SIZES_ALLOW = f"100 * least(size_a, size_b) >= {PERCENT} * greatest(size_a, size_b)"
#: Whether a common shingle of groups ``a`` and ``b`` counts.
_MEET = f"{_SIZES_ALLOW} and at_a < {_prefix('a')} and at_b < {_prefix('b')}"
#: Whether all that the groups may share before a common shingle, and all that follows it, is enough.
_ENOUGH = f"{100 + PERCENT} * (least(held_a, held_b) + least(size_a - at_a, size_b - at_b)) >= {PERCENT} * (size_a + size_b)"


def _possible(pairs: DataFrame) -> DataFrame:
    """Pairs that may still be similar enough, from their common shingles that ``_MEET``.

    Up to the last common one, all that the sets share has been counted. Behind it,
    one of the two prefixes holds nothing more in common, as both are in one order.
    """
    counted = pairs.groupBy("a", "b").agg(
        F.count("*").alias("common"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b"),
        *(F.first(c).alias(c) for c in ("size_a", "size_b")),
    )
    most = F.col("common") + F.greatest(
        F.least(F.expr(f"size_a - {_prefix('a')}"), F.expr("size_b - at_b - 1")), F.least(F.expr("size_a - at_a - 1"), F.expr(f"size_b - {_prefix('b')}"))
    )
    return counted.where((100 + PERCENT) * most >= PERCENT * (F.col("size_a") + F.col("size_b"))).select("a", "b", "common")


def _texts(docs: DataFrame, groups: DataFrame, names: DataFrame) -> DataFrame:
    """``name`` and the whole set of ``shingles`` of the groups named."""
    named = materialise(names.join(groups.select("name", "ref"), "name"))
    wanted = named.select("ref")
    if named.count() <= BROADCAST_NAMES:
        wanted = F.broadcast(wanted)
    texts = docs.select(row_ref().alias("ref"), "text").join(wanted, "ref", "left_semi").dropDuplicates(["ref"])
    return _shingle_sets(texts).join(named, "ref").select("name", "shingles")


def _with_held(rows: DataFrame) -> DataFrame:
    """Adds ``held``, how many shingles before this one any other group's prefix holds.

    Two groups share no others before a common shingle. So many texts with one passage
    in common, or copies with many edits, make few pairs.
    """
    return rows.withColumn("held", F.row_number().over(Window.partitionBy("name").orderBy("at")) - 1)


def _side(side: str, *more: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{side}") for name in ("size", "at", *more)]


def _perhaps_similar(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose parities do not differ in more places than similar sets may have shingles of their own."""
    side = lambda name: groups.select(F.col("name").alias(name), F.col("size").alias(f"size_{name}"), F.col("parity").alias(f"parity_{name}"))
    apart = "aggregate(zip_with(parity_a, parity_b, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(f"{100 + PERCENT} * {apart} <= {100 - PERCENT} * (size_a + size_b)").select("a", "b")


def _similar(docs: DataFrame, groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = materialise(_perhaps_similar(groups, pairs))
    sets = materialise(_texts(docs, groups, pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()))
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return materialise(both.where((100 + PERCENT) * shared >= PERCENT * (F.size("set_a") + F.size("set_b"))).select("a", "b"))


def _leader_pairs(rows: DataFrame) -> DataFrame:
    """Each group with the leader it shares most with: that settles most of a large set of near copies."""
    leaders = rows.where("name = leader").select("shingle", F.col("name").alias("a"), *_side("a"))
    led = rows.where("name != leader").select("shingle", F.col("name").alias("b"), *_side("b"))
    first = _possible(led.join(leaders, "shingle").where(_MEET)).groupBy("b").agg(F.max(F.struct("common", "a"))["a"].alias("a"))
    return materialise(first.select("a", "b"))


def _other_pairs(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """All pairs that are still in different components.

    The leader's component stands on one side only, so a large settled group is not
    compared with itself.
    """
    placed = _with_held(rows.join(roots, "name", "left")).withColumn("root", F.coalesce("root", "name"))
    main = F.max(F.when(F.col("name") == F.col("leader"), F.col("root"))).over(Window.partitionBy("shingle"))
    placed = materialise(placed.withColumn("main", main).drop("leader"))
    others = placed.where("root != main").select("shingle", "main", F.col("name").alias("a"), F.col("root").alias("root_a"), *_side("a", "held"))
    every = placed.select("shingle", F.col("name").alias("b"), F.col("root").alias("root_b"), *_side("b", "held"))
    rest = others.join(every, "shingle").where(f"root_a != root_b and (root_b = main or a < b) and {_MEET} and {_ENOUGH}")
    swap = F.col("a") > F.col("b")
    order = lambda one, two: F.when(swap, F.col(two)).otherwise(F.col(one))
    named = [(x, y) for n in ("{}", "at_{}", "size_{}") for x, y in ((n.format("a"), n.format("b")), (n.format("b"), n.format("a")))]
    return materialise(_possible(rest.select(*(order(x, y).alias(x) for x, y in named))).select("a", "b"))


def similar_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows' sketches; and ``name`` and ``root`` for every group that links with another, one root for each component.

    A table gives way to what is still needed of it, as Spark keeps a stored one for as long as a variable names it.
    """
    sketches = materialise(shingle_prefixes(docs, common_shingles(docs)))
    first = [F.first(c).alias(c) for c in ("parity", "rare", "prefix")]
    groups = sketches.where("n_shingles > 0").groupBy("name").agg(F.min("ref").alias("ref"), F.first("n_shingles").alias("size"), *first)
    groups = materialise(groups)
    sketches = materialise(sketches.drop("parity", "rare", "prefix"))
    rows = _postings(groups)
    groups = materialise(groups.drop("rare", "prefix"))
    links = _similar(docs, groups, _leader_pairs(rows))
    rows = _other_pairs(rows, components(links).toDF("name", "root"))
    return sketches, components(links.union(_similar(docs, groups, rows))).toDF("name", "root")


def _rooted(docs: DataFrame, least: Column) -> tuple[DataFrame, DataFrame]:
    """All rows' sketches; and ``name``, ``least`` over its rows and ``root`` for every group with words."""
    sketches, roots = similar_groups(docs)
    smallest = sketches.where("n_shingles > 0").groupBy("name").agg(least.alias("least"))
    return sketches, materialise(smallest.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row's ``ref``, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    sketches, smallest = _rooted(docs, F.min("doc_id"))
    whole = smallest.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = smallest.join(whole, "root").select("name", "component_id")
    linked = sketches.join(ids, "name", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return linked.select("ref", "doc_id", "n_shingles", own.alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its component of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("ref")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id; repeated rows count once.

    Null ids come last, and among texts with the same id a hash decides. Documents
    without words link with nothing and all stay.
    """
    sketches, smallest = _rooted(docs, F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "ref")))
    first = smallest.groupBy("root").agg(F.min("least")["ref"].alias("ref")).select("ref")
    kept = first.union(sketches.where("n_shingles = 0").select("ref")).distinct()
    rows = docs.select(F.struct("*").alias("row"), row_ref().alias("ref")).join(kept, "ref", "left_semi")
    return rows.dropDuplicates(["ref"]).select("row.*")
