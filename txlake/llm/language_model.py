"""Log probabilities of whole texts under a hashed maximum-entropy language model.

A token's probability is that of its class in its context times that of the token in its
class. The first factor is a softmax whose inputs are sums of hashed features: the word
before, the one before that, the third before, and the last two together. Every task
follows the gradient over its own share of the training texts, and Spark averages what
the tasks have learned, feature by feature. The second factor comes from counts. Classes
hold words that stand next to the same frequent words and are about as frequent.

The frequent words travel to all tasks in tables of fixed size. All others form one
class; their counts, which grow with the corpus, are joined to the texts that use them.

Training reads every document but one in five, chosen by a checksum of its id. Each text
is its words in lower case and then an end, which counts as a token.

Defined cases: null and empty texts are the end alone; a null id is for training;
repeated rows count each and get a row each; without training texts every token has
probability one under the word counts; texts of any length are read whole; an empty table
gives an empty result; further columns of any name are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm import textbytes as tb
from txlake.llm.key_table import KeyTable, most_frequent
from txlake.llm.tables import materialise, read_table

#: Words whose counts every task knows, those that get a class, and those that are features on their own.
RANKED, CLASSED, NAMED = 1 << 19, 1 << 16, 1 << 11
CLASSES = 32
#: Neighbours that tell words apart when classes are made.
ANCHORS = 32
#: Rows of the table of hashed features.
FEATURES = 1 << 15
#: Tokens that one training task reads, and that it scores before each update.
SHARE, STEP = 6_000_000, 4096
RATE = 0.3
#: The larger, the less a feature learns from its first tokens.
CAUTION = 1.0

#: Bytes of text that a task works on at a time.
PIECE = 3 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_END = np.uint64(1)
_ROWS = 256


def held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Names of all tokens, and where each text's tokens begin and end."""
    texts = tb.texts_of(column)
    texts.data = _LOWER[texts.data]
    starts, ends = texts.spans(tb.SPACES)
    bounds = texts.bounds(starts) + np.arange(len(texts.offsets))
    names = np.full(bounds[-1], _END, np.uint64)
    names[np.arange(len(starts)) + texts.owners(starts)] = texts.hashes(starts, ends)
    return names, bounds


def token_counts(docs: DataFrame) -> DataFrame:
    """``name`` and ``n`` of every distinct token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.in_pieces(batches, size=PIECE):
            names, times = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(times)], ["name", "n"])

    return docs.select("text").mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))


def _blocks(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's table, in blocks of rows that ``_summed`` adds up."""
    for at in range(0, len(table), _ROWS):
        if table[at : at + _ROWS].any():
            data = table[at : at + _ROWS].astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([data], pa.binary())], ["at", "data"])


def _summed(blocks: DataFrame, rows: int, width: int) -> np.ndarray:
    """The sum of all tasks' tables, which have a fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, data in zip(batch.column("at").to_pylist(), batch.column("data")):
                part = np.frombuffer(data.as_buffer(), np.float32)
                sums[at] = sums[at] + part if at in sums else part.astype(np.float64)
        for at, part in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part.astype(np.float32).tobytes()], pa.binary())], ["at", "data"])

    table = np.zeros((rows, width), np.float32)
    for row in blocks.repartition("at").mapInArrow(add, blocks.schema).collect():
        part = np.frombuffer(row.data, np.float32).reshape(-1, width)
        table[row["at"] : row["at"] + len(part)] = part
    return table


def neighbour_counts(docs: DataFrame, names: np.ndarray) -> np.ndarray:
    """How often each word with a class stands next to each of the most frequent words, or any other."""
    shared = docs.sparkSession.sparkContext.broadcast(names[:CLASSED])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sums = KeyTable(shared.value), np.zeros(len(shared.value) * ANCHORS, np.int64)
        for batch in tb.in_pieces(batches, size=PIECE):
            rank = table.find(_tokens(batch.column("text"))[0]).astype(np.int64)
            anchor = np.where(rank < 0, ANCHORS - 1, np.minimum(rank, ANCHORS - 1))
            for word, near in ((rank[1:], anchor[:-1]), (rank[:-1], anchor[1:])):
                sums += np.bincount(word[word >= 0] * ANCHORS + near[word >= 0], minlength=len(sums))
        yield from _blocks(sums.reshape(-1, ANCHORS))

    return _summed(docs.select("text").mapInArrow(count, "at long, data binary"), len(names[:CLASSED]), ANCHORS)


def word_classes(counts: np.ndarray, near: np.ndarray, classes: int = CLASSES - 1, groups: int = 12, seed: int = 1) -> np.ndarray:
    """A class for each word: words with similar neighbours form a group, which is cut into equal shares of the text."""
    if not len(counts):
        return np.zeros(0, np.int64)
    usual = near.sum(0) + 1
    usual /= usual.sum()
    shape = np.log((near + 20 * usual) / (near.sum(1, keepdims=True) + 20) / usual)
    # The centres start at the words that lie furthest from those before them, among the frequent ones.
    first, centres = shape[:1000], shape[:1]
    while len(centres) < min(groups, len(first)):
        apart = ((first[:, None] - centres) ** 2).sum(2).min(1)
        centres = np.concatenate([centres, first[[int(apart.argmax())]]])
    weight = np.sqrt(counts)[:, None]
    for _ in range(15):
        group = (-2 * shape @ centres.T + (centres**2).sum(1)).argmin(1)
        centres = np.stack([(shape * weight)[group == g].sum(0) / weight[group == g].sum() if (group == g).any() else centres[g] for g in range(len(centres))])
    mass = np.bincount(group, counts, len(centres))
    shares = 1 + np.floor((classes - len(centres)) * mass / mass.sum()).astype(np.int64)
    begins = np.cumsum(shares) - shares
    out = np.zeros(len(counts), np.int64)
    for g in range(len(centres)):
        own = np.flatnonzero(group == g)
        before = np.cumsum(counts[own]) - counts[own]
        out[own] = begins[g] + np.minimum(before * shares[g] // max(mass[g], 1), shares[g] - 1)
    return out


@dataclass
class Vocabulary:
    """What all tasks know about words: ranks, classes, and logarithms of their shares of all tokens and of their class."""

    names: np.ndarray
    classes: np.ndarray
    share: np.ndarray
    within: np.ndarray
    prior: np.ndarray

    def read(self, table: KeyTable, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Names, bounds, ranks, classes and features of all tokens."""
        names, bounds = _tokens(column)
        rank = table.find(names)
        known = (rank >= 0) & (rank < len(self.classes))
        kind = np.where(known, self.classes[np.where(known, rank, 0)], CLASSES - 1) if len(self.classes) else np.full(len(rank), CLASSES - 1)
        word = np.where((rank >= 0) & (rank < NAMED), rank, NAMED + kind).astype(np.uint64)
        place = np.arange(len(names)) - np.repeat(bounds[:-1], np.diff(bounds))
        back = []
        for k in (1, 2, 3):
            before = np.full(len(names), NAMED + CLASSES, np.uint64)  # nothing stands before a text
            before[k:] = np.where(place[k:] >= k, word[:-k], before[k:])
            back.append(before)
        keys = (back[0], back[1] + np.uint64(1 << 20), back[2] + np.uint64(2 << 20), (back[0] << np.uint64(12)) + back[1] + np.uint64(1 << 40))
        features = np.stack([(key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES.bit_length() + 1) for key in keys])
        return names, bounds, rank, kind, features.astype(np.uint16)


class Scorer:
    """Unnormalised class scores of a few thousand tokens at a time, in buffers that are used again."""

    def __init__(self, weights: np.ndarray, prior: np.ndarray) -> None:
        self.weights, self.prior = np.ascontiguousarray(weights, np.float32), prior
        self.sums, self.part = (np.empty((STEP, CLASSES), np.float32) for _ in range(2))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        sums, part = self.sums[: features.shape[1]], self.part[: features.shape[1]]
        np.take(self.weights, features[0], 0, out=sums, mode="clip")
        for f in features[1:]:
            sums += np.take(self.weights, f, 0, out=part, mode="clip")
        sums += self.prior
        sums -= sums.max(1, keepdims=True)
        return sums


def _slopes(error: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct features of some tokens, how often each occurs, and the sum of its tokens' errors for each class."""
    rows, place, times = np.unique(features, return_inverse=True, return_counts=True)
    place, slope = place.ravel(), np.empty((CLASSES, len(rows)), np.float32)
    spread = np.empty(features.shape)
    for c, column in enumerate(np.ascontiguousarray(error.T)):
        spread[:] = column
        slope[c] = np.bincount(place, spread.ravel(), len(rows))
    return rows, times, slope.T


def train(docs: DataFrame, vocabulary: Vocabulary, tokens: int, rounds: int = 1) -> np.ndarray:
    """The weights of all hashed features for each class."""
    context = docs.sparkSession.sparkContext
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    for _ in range(rounds):
        shared = context.broadcast((vocabulary, weights))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, start = shared.value
            table, scorer = KeyTable(words.names), Scorer(start.copy(), words.prior)
            own = scorer.weights
            seen, squares = np.zeros(FEATURES, np.float32), np.full(FEATURES, CAUTION, np.float32)
            for batch in tb.in_pieces(batches, size=PIECE):
                _, _, _, kind, features = words.read(table, batch.column("text"))
                for at in range(0, len(kind), STEP):
                    f, y = features[:, at : at + STEP], kind[at : at + STEP]
                    error = np.exp(scorer(f))
                    error /= error.sum(1, keepdims=True)
                    error[np.arange(len(y)), y] -= 1
                    rows, times, slope = _slopes(error, f)
                    seen[rows] += times
                    squares[rows] += (slope * slope).mean(1)
                    own[rows] -= RATE * slope / np.sqrt(squares[rows])[:, None]
            yield from _blocks(np.concatenate([seen[:, None], seen[:, None] * own], 1))

        sums = _summed(docs.select("text").mapInArrow(learn, "at long, data binary"), FEATURES, CLASSES + 1)
        weights = np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), weights)
    return weights


def score(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Each row's sums over the words that all tasks know, and its other words with how often they occur."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, learned = shared.value
        table, scorer = KeyTable(words.names), Scorer(learned, words.prior)
        share, within = np.append(words.share, 0), np.append(words.within, 0)  # rank -1 is the last
        for batch in tb.in_pieces(batches, size=PIECE):
            names, bounds, rank, kind, features = words.read(table, batch.column("text"))
            model = within[rank]
            for at in range(0, len(kind), STEP):
                part = scorer(features[:, at : at + STEP])
                own = part[np.arange(len(part)), kind[at : at + STEP]]
                model[at : at + STEP] += (own - np.log(np.exp(part).sum(1))) / np.log(10)
            rare = np.flatnonzero(rank < 0)
            owner = np.searchsorted(bounds, rare, "right") - 1
            order = np.lexsort((names[rare], owner))
            rare, owner = names[rare][order], owner[order]
            new = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1])])[: len(rare)])
            ends = np.searchsorted(owner[new], np.arange(batch.num_rows + 1))
            lists = (pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(x)) for x in (rare[new].view(np.int64), np.diff(np.append(new, len(rare)))))
            sums = (np.diff(bounds), tb.count_in(rank >= 0, bounds), np.add.reduceat(share[rank], bounds[:-1]), np.add.reduceat(model, bounds[:-1]))
            columns = [batch.column("doc_id"), batch.column("held_out"), *(pa.array(x) for x in sums), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<long>, times array<long>"
    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(measure, schema)


def log_probabilities(docs: DataFrame, rounds: int = 1) -> DataFrame:
    """Every row's tokens and its log10 probability by word counts (``base_score``) and by the model (``score``)."""
    learned = docs.where(~held_out())
    counts = materialise(token_counts(learned))
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    names, n = most_frequent(counts, RANKED)
    context = docs.sparkSession.sparkContext
    shares = learned.coalesce(max(context.defaultParallelism, tokens // SHARE))

    classes = word_classes(n[:CLASSED], neighbour_counts(shares, names)) if len(n) else np.zeros(0, np.int64)
    sizes = np.bincount(classes, n[:CLASSED], CLASSES)
    # The last class has all other words, and one more that stands for those never seen.
    sizes[-1] = tokens - sizes.sum()
    rare = sizes[-1] + 0.5 * (distinct - len(classes) + 1)
    every = tokens + 0.5 * (distinct + 1)
    within = np.log10(np.concatenate([n[:CLASSED] / sizes[classes], (n[CLASSED:] + 0.5) / rare]))
    prior = np.log((sizes + 0.5) / (sizes + 0.5).sum()).astype(np.float32)
    vocabulary = Vocabulary(names, classes, np.log10((n + 0.5) / every), within, prior)
    weights = train(shares, vocabulary, tokens, rounds)

    rows = materialise(score(docs, vocabulary, weights)).withColumn("row", F.monotonically_increasing_id())
    words = rows.select("row", F.inline(F.arrays_zip(F.col("rare").alias("name"), "times"))).toDF("row", "name", "times")
    known = words.join(counts, "name", "left").na.fill(0, ["n"])
    sums = known.groupBy("row").agg(
        F.sum("times").alias("others"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("seen"),
        F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("logs"),
    )
    whole = rows.drop("rare", "times").join(sums, "row", "left").na.fill(0, ["others", "seen", "logs"])
    over = lambda size: F.col("logs") - F.col("others") * F.lit(float(np.log10(size)))
    return whole.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("seen")).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + over(every)).alias("base_score"), (F.col("model") + over(rare)).alias("score"),
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, by a model of four fifths of them."""
    return log_probabilities(read_table(spark, folder, "documents"))
