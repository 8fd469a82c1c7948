"""Phrases whose words stand together more often than apart, for each language.

Words that occur often enough are ranked by frequency, and neighbouring ranks are
counted as cells of a square table cut into tiles. A tile that a batch of text fills
well is counted by direct address in a dense array; all other cells are counted as a
sorted list of coordinates. Spark adds up the counts of all batches. The frequent pairs
are then ranked themselves and paired with their neighbours in the same way, which
gives phrases of one word more each time.

Ranks and tiles only save work. Words beyond the ranked ones take part under their
64-bit names, and a bit table of fixed size tells which may be frequent enough.

Defined cases: null and empty texts hold no words; a null language is ``und``; repeated
rows count each; among cuts with equal scores the earliest counts; texts of any length
are read whole; a table without phrases gives an empty result; further columns of any name
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm import textbytes as tb
from txlake.llm.key_table import KeyTable, most_frequent
from txlake.llm.tables import materialise, read_table

#: At most so many words or phrases get a rank; the driver sends their names to all tasks.
RANKED = 1 << 19
#: A tile has as many rows and columns; a batch counts it densely if it holds a pair for every 16 cells.
TILE_BITS = 10
_TILE = 1 << TILE_BITS
#: Bits of the table of frequent names, 8 MB.
MEMBER_BITS = 26

#: Bytes of text that a task works on at a time.
PIECE = 3 << 20

_BETWEEN = np.zeros(256, bool)
_BETWEEN[list(b".,;:!?\n\x0b\x0c\r")] = True
_APART = _BETWEEN.copy()
_APART[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NAME = np.uint64(1 << 63)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of the phrase that ``left`` and ``right`` cover, which overlap in all words but one each."""
    return tb.mix(left * _STEP + right) | _NAME


@dataclass
class Words:
    """The words of a batch, with a name for each that also holds its language."""

    texts: tb.Texts
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray
    #: Whether a word and the next one stand in one piece of text.
    neighbours: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Words:
        texts, langs = tb.texts_of(batch.column("text")), tb.texts_of(batch.column("lang"))
        texts.data = _LOWER[texts.data]
        starts, ends = texts.spans(_APART)
        owners = texts.owners(starts)
        own = tb.mix(langs.hashes(langs.offsets[:-1], langs.offsets[1:]), 3)
        piece = np.searchsorted(np.flatnonzero(_BETWEEN[texts.data]), starts)
        together = (piece[1:] == piece[:-1]) & (owners[1:] == owners[:-1])
        return cls(texts, starts, ends, tb.mix(texts.hashes(starts, ends) ^ own[owners]) | _NAME, together)

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of all runs of ``length`` words, and which of them overlap with the next in one piece."""
        names, follows = self.names, self.neighbours
        for _ in range(length - 1):
            names, follows = joined_names(names[:-1], names[1:]), follows[:-1] & follows[1:]
        return names, follows

    def written(self, at: np.ndarray) -> pa.Array:
        sizes = self.ends[at] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(self.starts[at] - offsets[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(self.texts.data[places])).cast(pa.string())


def word_counts(docs: DataFrame) -> DataFrame:
    """``name``, ``lang``, ``phrase`` and ``n`` of every word; a language's row without a phrase counts all its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.in_pieces(batches, size=PIECE):
            words, langs = Words.of(batch), batch.column("lang")
            names, first, times = np.unique(words.names, return_index=True, return_counts=True)
            found = [pa.array(names.view(np.int64)), langs.take(pa.array(words.texts.owners(words.starts[first]))), words.written(first), pa.array(times)]
            yield pa.RecordBatch.from_arrays(found, ["name", "lang", "phrase", "n"])
            sizes = np.diff(words.texts.bounds(words.starts))
            nothing = pa.nulls(len(sizes), pa.int64()), pa.nulls(len(sizes), pa.string())
            yield pa.RecordBatch.from_arrays([nothing[0], langs, nothing[1], pa.array(sizes)], ["name", "lang", "phrase", "n"])

    counted = docs.mapInArrow(count, "name long, lang string, phrase string, n long")
    return counted.groupBy("name", "lang", "phrase").agg(F.sum("n").alias("n"))


def member_bits(units: DataFrame) -> np.ndarray:
    """A table with a bit set for the leading bits of each unit's name."""
    place = F.shiftrightunsigned(F.shiftleft("name", 1), 64 - MEMBER_BITS) + 1
    rows = units.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(1 << (MEMBER_BITS - 3), np.uint8)
    for row in rows.toLocalIterator():  # at most 2,048 rows of 4 kB
        bits = np.frombuffer(row.bits, np.uint8)
        table[(row.part - 1) * 4096 :][: len(bits)] = bits
    return table


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of ranks and how often it occurs."""
    side = np.int64(-(-RANKED // _TILE))
    tile = (left >> TILE_BITS) * side + (right >> TILE_BITS)
    cell = (left & (_TILE - 1)) << TILE_BITS | (right & (_TILE - 1))
    filled = np.bincount(tile, minlength=1)
    full = filled >= _TILE * _TILE // 16
    tiles, cells, counts = [], [], []
    for t in np.flatnonzero(full):
        dense = np.bincount(cell[tile == t], minlength=_TILE * _TILE)
        cells.append(np.flatnonzero(dense))
        counts.append(dense[cells[-1]])
        tiles.append(np.full(len(cells[-1]), t))
    rest = ~full[tile]
    codes, times = np.unique(tile[rest] << (2 * TILE_BITS) | cell[rest], return_counts=True)
    tile = np.concatenate([*tiles, codes >> (2 * TILE_BITS)])
    cell = np.concatenate([*cells, codes & (_TILE * _TILE - 1)])
    left = (tile // side) << TILE_BITS | cell >> TILE_BITS
    return left, (tile % side) << TILE_BITS | cell & (_TILE - 1), np.concatenate([*counts, times])


def _overlapping(docs: DataFrame, units: DataFrame, length: int, least: int) -> DataFrame:
    """``left``, ``right``, ``name`` and ``n`` of every phrase of one word more that occurs often enough."""
    context = docs.sparkSession.sparkContext
    ranks, members = context.broadcast(most_frequent(units, RANKED)[0]), context.broadcast(member_bits(units))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = KeyTable(ranks.value), members.value
        for batch in tb.in_pieces(batches, size=PIECE):
            names, follows = Words.of(batch).phrases(length)
            place = (names << np.uint64(1)) >> np.uint64(64 - MEMBER_BITS)
            often = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            at = np.flatnonzero(follows & often[:-1] & often[1:])
            rank = table.find(names).astype(np.int64)
            ranked = (rank[at] >= 0) & (rank[at + 1] >= 0)
            left, right, times = tile_counts(rank[at[ranked]], rank[at[ranked] + 1])
            # Pairs with a unit beyond the ranks are known by name; names are negative as signed numbers.
            at = at[~ranked]
            _, first, more = np.unique(joined_names(names[at], names[at + 1]), return_index=True, return_counts=True)
            at, known = at[first], np.where(rank >= 0, rank, names.view(np.int64))
            columns = np.concatenate([left, known[at]]), np.concatenate([right, known[at + 1]]), np.concatenate([times, more])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["left", "right", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks.value
        for batch in batches:
            sides = [batch.column(c).to_numpy() for c in ("left", "right")]
            if len(known):
                sides = [np.where(x >= 0, known[np.maximum(x, 0)], x.view(np.uint64)) for x in sides]
            else:
                sides = [x.view(np.uint64) for x in sides]
            columns = [pa.array(x.view(np.int64)) for x in (*sides, joined_names(*sides))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("n")], ["left", "right", "name", "n"])

    pairs = docs.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
    return pairs.where(F.col("n") >= least).mapInArrow(name, "left long, right long, name long, n long")


#: The lowest score of all ways to cut a phrase in two, the earliest of equals; products may need 38 digits.
_CUT = """array_min(transform(sequence(1, size(firsts)), k -> struct(
  1000000BD * cast(n AS decimal(15, 0)) * cast(n AS decimal(15, 0))
    div (cast(firsts[k - 1] AS decimal(18, 0)) * cast(lasts[size(lasts) - k] AS decimal(18, 0))) AS score,
  k, firsts[k - 1] AS l, lasts[size(lasts) - k] AS r)))"""


def phrases(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50) -> tuple[DataFrame, DataFrame]:
    """The scored phrases of two words or more, and the number of words of each language.

    A phrase goes if a longer one that holds it occurs at least ``absorbed`` percent as
    often. Whatever holds it has a part of one word more that does too, and is counted
    at least as often, so only those are compared.
    """
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counted = materialise(word_counts(docs).where(F.isnull("phrase") | (F.col("n") >= least)))
    totals = counted.where("phrase IS NULL").select("lang", F.col("n").alias("words"))
    # firsts[k - 1] counts a unit's first k words, lasts[k - 1] its last k words.
    units = counted.where("phrase IS NOT NULL").withColumns({"last": F.col("phrase"), "firsts": F.array("n"), "lasts": F.array("n")})
    found = []
    for length in range(1, longest):
        pairs = materialise(_overlapping(docs, units, length, least))
        left = units.select(F.col("name").alias("left"), "lang", "phrase", "firsts")
        right = units.select(F.col("name").alias("right"), "last", "lasts")
        longer = pairs.join(left, "left").join(right, "right").withColumn("cut", F.expr(_CUT))
        grown = {"phrase": F.concat_ws(" ", "phrase", "last"), "firsts": F.concat("firsts", F.array("n")), "lasts": F.concat("lasts", F.array("n"))}
        units = materialise(longer.withColumns(grown))
        found.append(units)
    kept = [found[-1].select("lang", "phrase", "n", "cut")] if found else []
    for shorter, longer in zip(found, found[1:]):
        around = longer.select(F.explode(F.array("left", "right")).alias("name"), "n").groupBy("name").agg(F.max("n").alias("around"))
        free = shorter.join(around, "name", "left").where(F.isnull("around") | (100 * F.col("around") < absorbed * F.col("n")))
        kept.append(free.select("lang", "phrase", "n", "cut"))
    out = kept[0]
    for more in kept[1:]:
        out = out.unionByName(more)
    return out.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"), totals


def top_phrases(docs: DataFrame, most: int = 2000, **options: int) -> DataFrame:
    """Each language's ``most`` best phrases by score, then frequency, then text."""
    scored, totals = phrases(docs, **options)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents."""
    return top_phrases(read_table(spark, folder, "documents"))
