"""What each filter of a cleaning chain removes, for every order in which the chain can run.

Five filters judge a text: A under 200 words, B fewer than half of the words distinct,
C more than one character in fifty a capital A-Z, D any of ``#$%&*|``, E a copy of a
text with a smaller id. Which of them a document fails is a mask of five bits, so the
corpus comes down to a count per part, mask and label: its cells. A recursive query
then extends every order of filters by each letter that it does not hold yet. It
carries the bits applied so far, joins the cells and gives what that step does.

Copies need no join and no window: of all rows with one text, one is the original, and
the rest of their cell fails E. So a text that stands in a third of all rows costs one
row for each input partition.

Defined cases: null and empty texts are equal; a null part is the empty string; a row
without label counts as neither good nor toxic, and of several labels the largest counts;
of repeated rows one is the original, and a null id comes last; an empty table gives an
empty result; texts of any length are read whole; further columns of any name are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm import textbytes as tb
from txlake.llm.tables import materialise, read_table

LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")

_CAPITALS, _SIGNS = np.zeros(256, bool), np.zeros(256, bool)
_CAPITALS[65:91] = True
_SIGNS[list(b"#$%&*|")] = True

_METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

#: Every beginning of every order, one row for each part, with what its last step does.
STEPS_SQL = """
WITH RECURSIVE steps AS (
  SELECT part, '' AS letters, 0 AS applied,
    0L AS kept, 0L AS removed, 0L AS redundant, 0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {cells}
  UNION ALL
  SELECT s.part, concat(s.letters, s.letter), s.applied | s.bit,
    aggregate(c.cells, 0L, (sum, x) -> sum + if(x.mask & (s.applied | s.bit) = 0, x.n, 0L)),
    aggregate(c.cells, 0L, (sum, x) -> sum + if(x.mask & s.bit != 0 AND x.mask & s.applied = 0, x.n, 0L)),
    aggregate(c.cells, 0L, (sum, x) -> sum + if(x.mask & s.bit != 0 AND x.mask & s.applied != 0, x.n, 0L)),
    aggregate(c.cells, 0L, (sum, x) -> sum + if(x.mask = s.bit, x.n, 0L)),
    aggregate(c.cells, 0L, (sum, x) -> sum + if(x.mask & s.bit != 0 AND x.mask & s.applied = 0, x.good, 0L)),
    aggregate(c.cells, 0L, (sum, x) -> sum + if(x.mask & s.bit != 0 AND x.mask & s.applied = 0, x.toxic, 0L))
  FROM (
    SELECT part, letters, applied, inline(filter(
      transform(sequence(0, 4), i -> struct(substr('ABCDE', i + 1, 1) AS letter, shiftleft(1, i) AS bit)),
      filter -> applied & filter.bit = 0))
    FROM steps
  ) s
  JOIN {cells} c ON c.part = s.part
)
SELECT part, letters, kept, removed, redundant, unique_fails, good_lost, toxic_lost
FROM steps WHERE letters != '' LIMIT ALL
"""


def _failures(column: pa.Array) -> np.ndarray:
    """The bits of A to D for each text."""
    texts = tb.texts_of(column)
    starts, ends = texts.spans(tb.SPACES)
    words = texts.bounds(starts)
    sizes = np.diff(words)
    # A word's hash behind the number of its document; the first of equals in sorted order is the distinct one.
    bits = max(1, len(sizes).bit_length())
    keys = np.sort(texts.hashes(starts, ends) >> np.uint64(bits) | texts.owners(starts).astype(np.uint64) << np.uint64(64 - bits))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = tb.count_in(new, words)
    count = lambda flags: tb.count_in(flags, texts.offsets)
    points = count((texts.data & 0xC0) != 0x80)
    fails = (sizes < 200, 100 * distinct < 50 * sizes, 100 * count(_CAPITALS[texts.data]) > 2 * points, count(_SIGNS[texts.data]) > 0)
    return sum(x.astype(np.int32) << i for i, x in enumerate(fails))


def judged(docs: DataFrame, part: str = "source") -> DataFrame:
    """Every row's ``doc_id``, ``part``, the ``mask`` of filters A to D that it fails and two hashes that name its text."""
    text = F.coalesce("text", F.lit(""))
    names = [F.xxhash64(text).alias("name"), F.xxhash64(F.lit("other"), text).alias("other_name")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.in_pieces(batches):
            kept = [batch.column(i) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(_failures(batch.column("text")))], ["doc_id", "part", "name", "other_name", "mask"])

    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *names, "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {kind}, part string, name long, other_name long, mask int")


def mask_cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """For each part its ``cells``: a mask of all five filters with rows ``n``, ``good`` and ``toxic``."""
    known = labels.groupBy("doc_id").agg(*((F.max(c) == 1).cast("long").alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    rows = judged(docs, part).join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
    rows = materialise(rows)
    # All rows count as copies first; then the original of each text changes its cell.
    copies = rows.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    first = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "part", "mask", "good", "toxic")
    originals = rows.groupBy("name", "other_name").agg(F.min(first).alias("row")).groupBy("row.part", "row.mask", "row.good", "row.toxic")
    originals = originals.agg(F.count("*").alias("n"))
    moved = originals.withColumn("mask", F.col("mask").bitwiseOR(COPY)).withColumn("n", -F.col("n"))
    every = copies.withColumn("mask", F.col("mask").bitwiseOR(COPY)).unionByName(moved).unionByName(originals)
    cells = every.groupBy("part", "mask").agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(x)).alias(x) for x in ("good", "toxic")))
    return materialise(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))


def audit(cells: DataFrame) -> DataFrame:
    """Each step of each order of the filters in each part, and what a filter removes over all orders together."""
    steps = cells.sparkSession.sql(STEPS_SQL, cells=cells)
    orders = ["".join(x) for x in permutations(LETTERS)]
    places = [(x, k, x[:k]) for x in orders for k in range(1, len(LETTERS) + 1)]
    orders = cells.sparkSession.createDataFrame(places, "filter_order string, step int, letters string")
    rows = steps.join(F.broadcast(orders), "letters")
    # Each filter stands in each order once, so a group holds as many rows as there are orders.
    own = Window.partitionBy("part", F.substring("letters", -1, 1))
    return rows.select("part", "filter_order", "step", *_METRICS, F.sum("removed").over(own).alias("shapley"))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit(mask_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
