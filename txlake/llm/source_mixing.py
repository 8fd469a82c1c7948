"""Mixing sources to target weights, by budgets passed down a tree.

The leaves of the tree are the distinct values of the level columns, such as
domain, language and source. The token budget goes from the root to the leaves in
proportion to weights. No branch gets more than its texts fill in ``max_epochs``
passes; what it can't use goes to its siblings, so a shortage is met as deep in the
tree as can be. A leaf spends its budget on whole passes over its documents and then
on the first documents of one more pass, in that pass's own seeded order.

Only built-in column functions are used. The running sum that finds where a leaf's
last pass ends works on slices of the order, sized by the leaf, so a leaf with a
third of all documents is spread over many tasks.

Defined cases: null level values are a branch of their own; texts without words,
null texts included, cost nothing and come along in every pass that is begun; rows
with the same id and text are chosen together; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm.tables import materialise, read_table, row_ref

LEVELS = ("domain", "lang", "source")
#: Sources of bulk crawls; all others count as curated.
BULK_SOURCES = ("src0",)
#: Weights of branches by level; a value that isn't named weighs 1.
WEIGHTS: dict[str, dict[str, float]] = {"domain": {"bulk": 3.0, "curated": 7.0}, "lang": {"en": 6.0, "de": 2.0, "fr": 1.5, "es": 1.5}}
MAX_EPOCHS = 4
#: Documents in a slice of a leaf's order, on average.
SLICE_ROWS = 1000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float | None, max_epochs: int) -> DataFrame:
    """Adds each leaf's ``budget`` to a table of leaves with their ``tokens``.

    At each node, children are sorted by how soon they are full. The common level to
    which the others are filled is the highest that any cut in that order allows.
    """
    out = leaves.withColumn("budget", F.lit(budget).cast("double") if budget is not None else F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double"))
    for depth, level in enumerate(levels, 1):
        above, here = [F.lit(0), *levels[: depth - 1]], [F.lit(0), *levels[:depth]]
        out = out.withColumns({
            "room": F.sum(F.col("tokens") * float(max_epochs)).over(Window.partitionBy(*here)),
            "weight": _weight(level, weights),
            "first": F.row_number().over(Window.partitionBy(*here).orderBy(*levels)) == 1,
        })
        # One leaf of each child stands for it in the sums over siblings.
        order = Window.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), *levels[:depth])
        sums = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        one = lambda value: F.when(F.col("first"), F.col(value)).otherwise(0.0)
        out = out.withColumns({
            "fuller": F.sum(one("room")).over(sums) - F.col("room"),
            "heavier": F.sum(one("weight")).over(Window.partitionBy(*above)) - F.sum(one("weight")).over(sums) + F.col("weight"),
        })
        out = out.withColumn("level", F.max((F.col("budget") - F.col("fuller")) / F.col("heavier")).over(Window.partitionBy(*above)))
        out = out.withColumn("budget", F.least("room", F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))))
    return out.select(*leaves.columns, "budget")


def choose_copies(
    docs: DataFrame, levels: Sequence[str] = LEVELS, weights: Mapping[str, Mapping[str, float]] | None = None,
    budget: float | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 11,
) -> DataFrame:
    """How many ``copies`` of each document the mix holds.

    Takes ``ref``, the level columns and ``tokens``, and returns a row for each
    distinct one with its number of equal rows in ``n_rows``. The budget is in
    tokens; by default it is all that the documents have.
    """
    weights = WEIGHTS if weights is None else weights
    units = materialise(docs.groupBy("ref", *levels).agg(F.max("tokens").alias("each"), F.count("*").alias("n_rows")))
    units = units.withColumn("tokens", F.col("each") * F.col("n_rows"))
    leaves = units.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("leaf_rows"))
    plan = leaf_budgets(leaves, levels, weights, budget, max_epochs)
    passes = F.when(F.col("tokens") == 0, 1).otherwise(F.floor(F.try_divide(F.col("budget"), F.col("tokens"))))
    plan = plan.withColumn("passes", F.coalesce(passes, F.lit(0)).cast("int"))
    plan = plan.withColumn("left", F.col("budget") - F.col("passes") * F.col("tokens")).drop("tokens")
    plan = materialise(plan.select(*(F.col(c).alias(f"leaf_{c}") for c in levels), "budget", "leaf_rows", "passes", "left"))

    at_leaf = [F.col(c).eqNullSafe(F.col(f"leaf_{c}")) for c in levels]
    # The hash of the next pass orders the leaf; its upper bits name the slice.
    placed = units.join(plan, at_leaf).withColumn("order", F.xxhash64(F.lit(seed), "passes", "ref"))
    share = F.shiftrightunsigned("order", 11) / F.lit(float(1 << 53))
    placed = materialise(placed.withColumn("slice", F.floor(share * F.ceil(F.col("leaf_rows") / SLICE_ROWS))))
    placed = placed.withColumn("rank", F.shiftrightunsigned("order", 1))
    slices = placed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("slice_tokens"))
    slices = slices.withColumn("before", F.sum("slice_tokens").over(Window.partitionBy(*levels).orderBy("slice")) - F.col("slice_tokens"))
    slices = slices.select(*(F.col(c).alias(f"slice_{c}") for c in levels), F.col("slice").alias("slice_number"), "before")
    inside = Window.partitionBy(*levels, "slice").orderBy("rank", "ref")
    summed = placed.withColumn("within", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("tokens"))
    summed = summed.join(slices, [*(F.col(c).eqNullSafe(F.col(f"slice_{c}")) for c in levels), F.col("slice") == F.col("slice_number")])
    extra = ((F.col("before") + F.col("within")) < F.col("left")).cast("int")
    return summed.select("ref", *levels, F.col("each").alias("tokens"), "n_rows", (F.col("passes") + extra).alias("copies"))


def _with_levels(docs: DataFrame) -> DataFrame:
    domain = F.when(F.col("source").isin(*BULK_SOURCES), "bulk").otherwise("curated")
    return docs.select(row_ref().alias("ref"), "doc_id", domain.alias("domain"), "lang", "source", word_count().alias("tokens"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix holds each document: 0 where its leaf's budget ended before it."""
    docs = materialise(_with_levels(read_table(spark, folder, "documents")))
    ids = docs.groupBy("ref").agg(F.first("doc_id").alias("doc_id"))
    return choose_copies(docs.drop("doc_id")).join(ids, "ref").select("doc_id", *LEVELS, "tokens", "n_rows", "copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every chosen document, as often as it was chosen."""
    copies = choose_copies(_with_levels(docs).drop("doc_id")).where("copies > 0").select("ref", "copies")
    rows = docs.select(F.struct("*").alias("row"), row_ref().alias("ref")).join(copies, "ref")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
