"""Line deduplication by overlapping three-line windows.

Every three consecutive lines of a document make a window. The first occurrence
of a window in the corpus, by document id and then by line, stays; each later one
covers its three lines, and covered lines are removed. A single line that recurs,
such as a heading, is therefore never removed alone. Where a later occurrence
overlaps the first in the same document, the first keeps its lines, so a line
repeated many times over is left three times.

Defined cases: documents under three lines, null texts and empty texts stay as
they are; windows of blank lines don't count. Ids sort nulls first, and rows
that share an id sort by a hash of the text. Rows with the same id and the same
text are one document with one outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.tables import read_table, row_ref

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """A row for each window with text in it: its hash and where it stands."""
    lines = docs.select("doc_id", row_ref().alias("ref"), F.split("text", "\n", -1).alias("lines"))
    hashed = lines.where(F.size("lines") >= WINDOW).select(
        "doc_id", "ref", F.transform("lines", lambda x: F.when(F.trim(x) != "", F.xxhash64(x))).alias("lines")
    )
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)
    windows = F.transform(
        starts,
        lambda i: F.when(
            F.coalesce(*(F.get("lines", i + k) for k in range(WINDOW))).isNotNull(),
            F.xxhash64(*(F.get("lines", i + k) for k in range(WINDOW)), *(F.get("lines", i + k).isNull() for k in range(WINDOW))),
        ),
    )
    return hashed.select("doc_id", "ref", F.posexplode(windows).alias("line", "window")).where("window is not null")


def later_lines(docs: DataFrame) -> DataFrame:
    """For each document with any: ``ref`` and ``removed``, the sorted numbers of lines that later occurrences cover."""
    windows = _windows(docs)
    place = F.struct("doc_id", "ref", "line")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("ref") == F.col("first.ref"))
    later = windows.join(first, "window").where(~(same & (F.col("line") == F.col("first.line"))))
    begin = F.when(same, F.greatest("line", F.col("first.line") + WINDOW)).otherwise(F.col("line"))
    covered = later.select("ref", F.explode(F.sequence(begin, F.col("line") + WINDOW - 1)).alias("line"))
    return covered.groupBy("ref").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Every row in ``row``, with ``clean_text``, ``n_lines`` and ``n_removed``."""
    rows = docs.select(F.struct("*").alias("row"), row_ref().alias("ref"))
    joined = rows.join(later_lines(docs), "ref", "left")
    lines, removed = F.split("row.text", "\n", -1), F.col("removed")
    # What stays are the runs of lines between neighbouring removed ones.
    before = lambda j: F.when(j == 0, -1).otherwise(F.get(removed, j - 1))
    runs = F.transform(
        F.sequence(F.lit(0), F.size(removed)),
        lambda j: F.slice(lines, before(j) + 2, F.coalesce(F.get(removed, j), F.size(lines)) - before(j) - 1),
    )
    return joined.select(
        "row",
        F.when(removed.isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(runs), "\n")).alias("clean_text"),
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size(removed), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line passages that an earlier place already holds."""
    found = dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_removed", F.col("clean_text").alias("text"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their remaining lines; those of which none is left are dropped, others stay."""
    found = dedup_lines(docs).where("n_removed = 0 or trim(clean_text) != ''")
    changed = {"text": F.col("clean_text"), "n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("clean_text").cast("long"))}
    return found.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
