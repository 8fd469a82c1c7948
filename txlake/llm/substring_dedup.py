"""Removal of repeated passages: every word in a run of 35 words that stands elsewhere too.

Recompression finds the candidates. Each round splits all symbols into two classes by
a hash and joins each pair of a first-class and a second-class neighbour into one new
symbol; before the first round, a run of one word becomes one symbol. New symbols are
named by a hash of what they join, so every task gives the same name to the same
words without exchanging a dictionary. Whether two neighbours join depends on them
alone, so equal passages get equal symbols but for a few at their edges, and it is
known from a window's own words which symbols those are. A window's anchor is the
stretch of its certain symbols at the highest level that has enough of them.

Spark counts anchors over the whole corpus, and windows whose anchor occurs once are
done with. So are those whose anchor always stands in the same words. The others, at
the ends of passages, are compared by 95-bit hashes of all their words.

Defined cases: words are cut at ASCII white space and compared unchanged; null and
empty texts have no words; texts shorter than a window keep all. Both places of a
repeat go, in one text or in two. Rows with equal id and text repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm import textbytes as tb
from txlake.llm.tables import read_table, row_ref

WINDOW = 35
ROUNDS = 9
#: Words that an anchor has at least, unless only the whole window is certain.
ANCHOR_WORDS = 3

_THREE = np.uint64(3)


def anchors(words: np.ndarray, bounds: np.ndarray, width: int = WINDOW, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every window, and where its anchor starts and ends."""
    total = len(words)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    window = np.flatnonzero(tb.inside_documents(bounds, width))
    start, end = window.copy(), window + width
    if not len(window):
        return window, start, end

    def joined(new: np.ndarray) -> np.ndarray:
        """For each old symbol boundary, the number of new symbols before it."""
        return np.concatenate([[0], np.cumsum(new)])

    new = np.ones(total, bool)
    new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    at = np.append(np.flatnonzero(new), total)
    names = tb.mix(words[at[:-1]] + np.diff(at).astype(np.uint64))
    # The runs at both edges may go on outside of the window.
    number = joined(new)
    first, last = number[window + 1], number[window + width] - 1

    for level in range(rounds + 1):
        low, high = at[np.minimum(first, len(names))], at[np.maximum(last, 0)]
        certain = high - low >= ANCHOR_WORDS
        start, end = np.where(certain, low, start), np.where(certain, high, end)
        if level == rounds:
            return window, start, end
        opens = np.append(tb.mix(names, level) >> np.uint64(63) == 1, True)
        # A symbol that closes pairs may belong to one before the window, and one that opens them to one behind.
        first = np.minimum(first + ~opens[np.minimum(first, len(names))], len(names))
        last = np.maximum(last - opens[np.maximum(last - 1, 0)], 0)
        begins = owner[at[:-1]]
        pair = opens[:-2] & ~opens[1:-1] & (begins[1:] == begins[:-1])
        names[:-1] = np.where(pair, tb.mix(names[:-1] * _THREE + tb.mix(names[1:])), names[:-1])
        new = np.append(True, ~pair)
        number = joined(new)
        first, last = number[first], number[last]
        names, at = names[new], np.append(at[:-1][new], total)


#: What a row of a repeat count says of its windows: all repeat, or each must be compared.
SURE, COMPARE = 1, 2


def _packed(at: np.ndarray, size: np.ndarray, say: np.ndarray) -> np.ndarray:
    return at * 256 + size * 4 + say


_UNPACKED = {"at": "cast(place div 256 as int)", "size": "cast((place % 256) div 4 as int)", "say": "cast(place % 4 as int)"}


def _spread(refs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys of their own for rows that need no counting, which spreads a passage that very many documents share."""
    return tb.mix(refs.view(np.uint64) + at.astype(np.uint64) * _THREE, 9)


def _firsts(keys: np.ndarray) -> np.ndarray:
    out = np.zeros(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = True
    return out


def _word_hashes(column: pa.Array, seed: int = 0) -> tuple[np.ndarray, np.ndarray, tb.Texts, np.ndarray, np.ndarray]:
    texts = tb.texts_of(column)
    starts, ends = texts.spans(tb.SPACES)
    return texts.hashes(starts, ends, seed), texts.bounds(starts), texts, starts, ends


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each anchor with 32 hash bits of the span of words that its windows cover.

    At most two rows of an anchor, with different spans, go under its key from one
    batch; they tell the other batches all there is to know.
    """
    for batch in tb.in_pieces(batches):
        words, bounds, *_ = _word_hashes(batch.column("text"))
        window, start, end = anchors(words, bounds)
        new = np.ones(len(window), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        heads = np.flatnonzero(new)
        size = np.diff(np.append(heads, len(window)))
        first = window[heads]
        owner = np.searchsorted(bounds, first, "right") - 1
        refs, at = batch.column("ref").to_numpy()[owner], first - bounds[owner]
        keys = tb.range_hashes(words, start[heads], end[heads])
        spans = tb.range_hashes(words, first, first + size + WINDOW - 1)
        _, place = np.unique(keys, return_inverse=True)
        opening = np.flatnonzero(_firsts(keys))
        leading = np.zeros(len(opening), np.uint64)
        leading[place[opening]] = spans[opening]
        differs = spans != leading[place]
        mixed = np.bincount(place[differs], minlength=len(opening))[place] > 0
        speaks = _firsts(keys)
        speaks[np.flatnonzero(differs)[_firsts(keys[differs])]] = True
        say = tb.repeated(spans) * SURE + mixed * COMPARE
        rows = [np.where(speaks, keys, _spread(refs, at)).view(np.int64), refs, _packed(at, size, say), (spans >> np.uint64(32)).astype(np.uint32).view(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["key", "ref", "place", "span"])


def _judged_anchors(rows: DataFrame) -> DataFrame:
    """Ranges of windows that repeat, or may, with what is known of them.

    If all spans around an anchor are equal, all their windows repeat. If they
    differ, as at the ends of a passage, the windows must be compared.
    """
    group = Window.partitionBy("key")
    known = rows.select("*", F.count("*").over(group).alias("times"), F.min("span").over(group).alias("low"), F.max("span").over(group).alias("high"))
    columns = {n: F.expr(e) for n, e in _UNPACKED.items()}
    say = F.when(F.col("low") != F.col("high"), columns["say"].bitwiseOR(COMPARE)).when(F.col("times") > 1, columns["say"].bitwiseOR(SURE)).otherwise(columns["say"])
    return known.select("ref", columns["at"].alias("at"), columns["size"].alias("size"), say.alias("say")).where("say > 0")


def _marked(starts: pa.Array, sizes: pa.Array, bounds: np.ndarray, total: int) -> np.ndarray:
    """Which of all words in a batch lie in the windows that the lists name, one list for each document."""
    steps = np.zeros(total + 1, np.int64)
    lengths = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    begin = np.repeat(bounds[:-1], lengths) + starts.flatten().to_numpy(zero_copy_only=False)
    np.add.at(steps, begin, 1)
    np.add.at(steps, begin + sizes.flatten().to_numpy(zero_copy_only=False) + WINDOW - 1, -1)
    return np.cumsum(steps)[:total] > 0


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each range that is known to repeat and one for each window to compare."""
    for batch in tb.in_pieces(batches):
        words, bounds, texts, starts, ends = _word_hashes(batch.column("text"))
        all_refs = batch.column("ref").to_numpy()
        at, size, say = (batch.column(n).flatten().to_numpy().astype(np.int64) for n in ("at", "size", "say"))
        owner = np.repeat(np.arange(batch.num_rows), batch.column("at").value_lengths().to_numpy())
        sure = say & SURE > 0
        refs = all_refs[owner[sure]]
        keys = _spread(refs, at[sure])
        ranges = [keys.view(np.int64), refs, _packed(at[sure], size[sure], np.full(len(refs), SURE)), np.zeros(len(refs), np.int32)]

        steps = np.zeros(len(words) + 1, np.int64)
        compare = say & COMPARE > 0
        np.add.at(steps, (bounds[owner] + at)[compare], 1)
        np.add.at(steps, (bounds[owner] + at + size)[compare], -1)
        window = np.flatnonzero(np.cumsum(steps)[: len(words)])
        owner = np.searchsorted(bounds, window, "right") - 1
        refs, at = all_refs[owner], window - bounds[owner]
        keys = tb.window_hashes(words, WINDOW)[window]
        more = (tb.window_hashes(texts.hashes(starts, ends, 1), WINDOW)[window] >> np.uint64(33)).astype(np.int32)
        keys, again = np.where(_firsts(keys), keys, _spread(refs, at)), tb.repeated(keys)
        windows = [keys.view(np.int64), refs, _packed(at, np.ones(len(at), np.int64), again * SURE), more]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(ranges, windows)], ["key", "ref", "place", "more"])


def _repeats(rows: DataFrame) -> DataFrame:
    """Ranges of windows that repeat: those known to, and windows found more than once."""
    times = F.count("*").over(Window.partitionBy("key", "more"))
    found = rows.select("ref", "place", times.alias("times")).where("times > 1 or place % 4 > 0")
    return found.select("ref", *(F.expr(_UNPACKED[n]).alias(n) for n in ("at", "size")))


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.in_pieces(batches):
        _, bounds, texts, starts, ends = _word_hashes(batch.column("text"))
        gone = _marked(batch.column("at"), batch.column("size"), bounds, len(starts))
        left = np.flatnonzero(~gone)
        owner = np.searchsorted(bounds, left, "right") - 1
        # Each kept word is followed by one space, but for the last of its document.
        steps = np.zeros(len(texts.data) + 2, np.int8)
        joined = np.append(owner[1:] == owner[:-1], False) if len(left) else np.zeros(0, bool)
        stop = ends[left] + joined
        np.add.at(steps, starts[left], 1)
        np.add.at(steps, stop, -1)
        inside = np.cumsum(steps, dtype=np.int8)[: len(texts.data)] > 0
        data = texts.data.copy()
        data[ends[left[joined]]] = 0x20
        offsets = np.concatenate([[0], np.cumsum(tb.count_in(inside, texts.offsets))])
        kept = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())
        counts = [pa.array(np.diff(bounds)), pa.array(tb.count_in(gone, bounds)), kept]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *counts], ["row", "n_words", "n_removed", "kept_text"])


def drop_repeated_passages(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The named columns in ``row``, with ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by spaces."""
    rows = docs.select(F.struct(*keep).alias("row"), row_ref().alias("ref"), "text")
    lists = lambda found: found.groupBy("ref").agg(*(F.collect_list(c).alias(c) for c in found.columns[1:]))

    candidates = _judged_anchors(rows.select("ref", "text").mapInArrow(_anchor_rows, "key long, ref long, place long, span int"))
    windows = rows.join(lists(candidates), "ref").mapInArrow(_window_rows, "key long, ref long, place long, more int")
    cleaned = rows.join(lists(_repeats(windows)), "ref", "left")
    kind = rows.schema["row"].dataType.simpleString()
    return cleaned.mapInArrow(_kept_rows, f"row {kind}, n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    found = drop_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
