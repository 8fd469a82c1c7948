"""Token counts by a unigram vocabulary, without making the tokens.

A best segmentation needs only the best score and its number of pieces at each
position of a word. An Aho-Corasick automaton lists the vocabulary's pieces that end
there, longest first; a later candidate wins only by a strictly better score, which is
how unigram tokenizers settle ties. A character that no piece covers costs ten more
than the worst piece, and neighbouring unknown characters are one token.

No piece crosses white space, so each distinct word is segmented once for each worker
and looked up by its hash afterwards.

Defined cases: null and empty texts have no tokens and score 0; repeated rows are
counted each; a text's length is not limited.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txlake.llm import textbytes as tb
from txlake.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
#: Words a worker remembers before it starts over.
REMEMBERED = 2_000_000


def ranked_vocabulary(file: str) -> dict[str, float]:
    """The pieces of a model file with log scores that fall with their rank, as word frequencies do.

    Left out are control and byte pieces and those of white space alone.
    """
    model = SentencePieceProcessor(model_file=file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [p for p in map(model.id_to_piece, ids) if p == WORD_START or p.strip(WORD_START)]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 2)}


class UnigramCounter:
    """Counts and scores of best segmentations."""

    def __init__(self, vocabulary: Mapping[str, float]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.forget()

    def forget(self) -> None:
        self.words, self.counts, self.scores = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0)

    def segment(self, word: str) -> tuple[int, float]:
        """The number of tokens of one word, and their score."""
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for last, piece in self.automaton.iter(word):
            ending[last].append(piece)
        score, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            best, start = -math.inf, -1
            single = False
            for length, value in ending[end - 1]:
                single |= length == 1
                if score[end - length] + value > best:
                    best, start = score[end - length] + value, end - length
            missing = not single and score[end - 1] + self.unknown > best
            if missing:
                best, start = score[end - 1] + self.unknown, end - 1
            score[end], unknown[end] = best, missing
            count[end] = count[start] + (not (missing and unknown[start]))
        return count[size], score[size]

    def measure(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and scores of whole texts."""
        texts = tb.texts_of(column)
        starts, ends = texts.spans(tb.SPACES)
        distinct, first, place = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.words) + len(distinct) > REMEMBERED:
            self.forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
        found = [self.segment(WORD_START + texts.data[a:b].tobytes().decode("utf-8", "replace")) for a, b in spans]
        at = np.searchsorted(self.words, distinct[new])
        self.words = np.insert(self.words, at, distinct[new])
        self.counts = np.insert(self.counts, at, [c for c, _ in found])
        self.scores = np.insert(self.scores, at, [s for _, s in found])
        at, owners, size = np.searchsorted(self.words, distinct)[place], texts.owners(starts), len(texts.offsets) - 1
        return np.bincount(owners, self.counts[at], size).astype(np.int64), np.bincount(owners, self.scores[at], size)


_counters: dict[str, UnigramCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every row's columns but ``text`` in ``row``, with ``n_tokens`` and ``score``.

    The vocabulary's folder defaults to TOKENIZER_DIR on each worker.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
        if file not in _counters:
            _counters[file] = UnigramCounter(ranked_vocabulary(file))
        for batch in tb.in_pieces(batches):
            counts, scores = _counters[file].measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts), pa.array(scores)], ["row", "n_tokens", "score"])

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")
    return rows.mapInArrow(count, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, score double")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document and the log score of its best segmentation."""
    found = count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_tokens", "score")
