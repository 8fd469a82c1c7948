"""The language model's counts against plain loops, and its gain on unseen texts; all rows are made up."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from txlake.llm import language_model


def made_up(count=400):
    """Texts in two invented languages, whose words never mix."""
    rng = random.Random(2)
    rows = []
    for i in range(count):
        words = [f"{'ab'[i % 2]}{int(60 * rng.random() ** 3)}" for _ in range(rng.randrange(5, 60))]
        rows.append((i, " ".join(w.upper() if rng.random() < 0.1 else w for w in words)))
    return rows + [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "never seen " * 3000), (1004, "é\x0bÉ"), (5, "a1 a2"), (5, "a1 a2"), (None, "b1")]


def plain(rows):
    """Tokens, known tokens and the score by counts of each row, and all training tokens."""
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total = sum(counts.values())
    whole = total + 0.5 * (len(counts) + 1)
    return total, [(i, held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), sum(math.log10((counts[w] + 0.5) / whole) for w in tokens(t))) for i, t in rows]


@pytest.mark.parametrize("ranked", [language_model.RANKED, 40])
def test_counts_equal_plain_loops(spark, monkeypatch, ranked):
    monkeypatch.setattr(language_model, "RANKED", ranked)
    rows = made_up()
    frame = spark.createDataFrame([(*r, "x", 1.5) for r in rows], "doc_id long, text string, name string, base double")
    found = language_model.log_probabilities(frame).collect()
    total, wanted = plain(rows)
    key = lambda r: (str(r[0]), r[2])
    for got, want in zip(sorted(found, key=key), sorted(wanted, key=key), strict=True):
        assert tuple(got)[:4] == want[:4] and got.train_tokens == total
        assert got.base_score == pytest.approx(want[4], abs=1e-6) and got.score <= 0
    unseen = [r for r in found if r.held_out and r.doc_id < 1000]
    if ranked > 40:  # the model knows from its context which language goes on
        assert sum(r.score for r in unseen) > 0.98 * sum(r.base_score for r in unseen)


def test_nothing_to_learn_from(spark):
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1)
    frame = spark.createDataFrame([(held, "one two")], "doc_id long, text string")
    row = language_model.log_probabilities(frame).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert language_model.log_probabilities(frame.where("false")).count() == 0
