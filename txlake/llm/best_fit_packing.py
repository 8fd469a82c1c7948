"""Best-fit packing of tokenised documents into fixed-length training sequences.

Each document becomes its token ids and an end id. Only documents longer than a
sequence are cut. Pieces are then placed longest first, each into the open sequence
with the smallest gap that holds it. A length is a small integer, so equal pieces and
equal gaps form blocks, and one step matches a whole block of pieces with a whole
block of gaps, in order of rank. The steps work on the counts per length, whose size
depends on the sequence length alone; every piece then finds its place from its rank
among pieces of its length. The packing is the one that placing piece by piece gives.

Defined cases: a null or empty text is the end id alone; repeated rows are packed each;
an empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txlake.llm import textbytes as tb
from txlake.llm.tables import materialise, read_table

SEQUENCE = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Parts of words that a worker remembers before it starts over.
REMEMBERED = 2_000_000
#: Bytes of text that a worker encodes at a time.
PIECE = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Kinds of bytes: white space, letter, sign, digit, and all that may belong with its neighbours.
_SPACE, _LETTER, _SIGN, _DIGIT, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _SIGN
_KIND[ord("'")] = _OTHER
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[tb.SPACES] = _SPACE
#: Whether a part of a word ends between two kinds.
_APART = np.array([[a != b and _OTHER not in (a, b) or _SPACE in (a, b) and a != b or a == b == _DIGIT for b in range(5)] for a in range(5)]).ravel()


def word_parts(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts of words that the tokenizer looks at on their own: letters, signs, and each digit."""
    kind = np.zeros(len(texts.data) + 2, np.uint8)
    kind[1:-1] = _KIND[texts.data]
    edge = _APART[kind[:-1] * 5 + kind[1:]]
    edge[texts.offsets] = True  # no part goes on in the next text
    return np.flatnonzero(edge & (kind[1:] != _SPACE)), np.flatnonzero(edge & (kind[:-1] != _SPACE))


class WordEncoder:
    """Token ids of whole texts, for tokenizers that ignore case and never join letters, digits and signs.

    Each distinct part of a word is encoded once and looked up by its hash afterwards.
    """

    def __init__(self, file: str) -> None:
        # Spark runs a worker for each core, and threads of the tokenizer's own would each keep memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(file)
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32)

    def learn(self, texts: tb.Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw, sizes, ids = texts.data.tobytes(), [], []
        words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        for k in range(0, len(words), 2000):  # the tokenizer's own results are large, so few are held at a time
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[k : k + 2000], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), self.ids.dtype, sizes[-1].sum()))
        sizes = np.concatenate(sizes)
        begins = (len(self.ids) + np.cumsum(sizes) - sizes).astype(np.int32)
        self.ids = np.concatenate([self.ids, *ids])
        at = np.searchsorted(self.words, hashes)
        self.words, self.starts, self.sizes = (np.insert(old, at, new) for old, new in ((self.words, hashes), (self.starts, begins), (self.sizes, sizes)))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, an end id after each text, and the bounds of each text in them."""
        texts = tb.texts_of(column)
        texts.data = _LOWER[texts.data]
        starts, ends = word_parts(texts)
        distinct, first, place = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        # A batch is looked up whole, so its own words are all kept, however many there are.
        if len(self.words) + len(distinct) > REMEMBERED:
            self.forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            self.learn(texts, distinct[new], starts[first[new]], ends[first[new]])
        at = np.searchsorted(self.words, distinct)[place]
        sizes, sources = self.sizes[at], self.starts[at]
        owners = texts.owners(starts)
        documents = len(texts.offsets) - 1
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        totals = np.bincount(owners, sizes, documents).astype(np.int64) + 1
        bounds = np.concatenate([[0], np.cumsum(totals)])
        # Where each id comes from, were all of them in a row; then each earlier text adds its end id.
        steps = np.arange(sizes.sum()) + np.repeat(sources - before, sizes)
        ids = np.full(bounds[-1], END_ID, np.uint32)
        inner = np.ones(len(ids), bool)
        inner[bounds[1:] - 1] = False
        ids[inner] = self.ids[steps]
        return ids, bounds


_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    The tokenizer's folder defaults to TOKENIZER_DIR on each worker.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        if file not in _encoders:
            _encoders[file] = WordEncoder(file)
        for batch in tb.in_pieces(batches, size=PIECE):
            ids, bounds = _encoders[file].encode(batch.column("text"))
            totals = np.diff(bounds)
            pieces = -(-totals // length)
            owners = np.repeat(np.arange(len(totals)), pieces)
            number = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * length
            size = np.minimum(length, totals[owners] - start)
            begin = bounds[owners] + start
            raw = memoryview(ids.astype("<u4").view(np.uint8))
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + size).tolist())]
            columns = [batch.column("doc_id").take(pa.array(owners)), *(pa.array(x) for x in (number.astype(np.int32), start, size)), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit_blocks(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as blocks (length, first rank, pieces, first sequence, offset).

    Pieces of one block lie at the same offset of consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    blocks, opened = [], 0

    def put(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                count = max(1, left // (capacity // length))
                put(capacity, opened, count)
                opened += count
                continue
            gap = sizes[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            used = min(count, left)
            blocks.append((length, rank, used, first, capacity - gap))
            put(gap, first + used, count - used)
            put(gap - length, first, used)
            rank, left = rank + used, left - used
    return blocks


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``."""
    if "ids" in pieces.columns:  # places are found without the ids, which are then shuffled once
        whole = materialise(pieces).withColumn("place", F.monotonically_increasing_id())
        return whole.join(pack(whole.select("place", "length"), capacity).drop("length"), "place").drop("place")
    columns = pieces.columns
    pieces = materialise(pieces).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"))
    tallies = materialise(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")))
    # At most one row for each length up to the capacity.
    counts = {r.length: r.pieces for r in tallies.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    blocks = best_fit_blocks(counts, capacity)
    plan = pieces.sparkSession.createDataFrame(blocks, "length long, first_rank long, count long, first_sequence long, offset long")
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    tallies = tallies.select("length", "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("line")) - 1
    ranked = pieces.withColumn("within", within).join(tallies, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within"))
    # The blocks' number follows from the capacity, not from the input.
    placed = ranked.join(F.broadcast(plan), (ranked.length == plan.length) & (F.col("rank") >= plan.first_rank) & (F.col("rank") < plan.first_rank + plan["count"]))
    return placed.select(*(ranked[c] for c in columns), (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    return pack(token_pieces(docs, with_ids=with_ids))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
