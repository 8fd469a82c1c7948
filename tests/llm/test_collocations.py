"""Collocations and their lookup table against plain loops on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from txlake.llm import collocations
from txlake.llm.key_table import KeyTable


def made_up():
    """Random sentences over few words, with fixed phrases, odd separators and empty texts."""
    rng = random.Random(4)
    fixed = ["new york city", "New York", "as well as", "é ö", "a a a a"]
    rows = [(None, "en"), ("", "en"), (" \t\n.,", None), ("x\x0by\x0cx y\rx\ty", "en")]
    for i in range(300):
        words = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice("bcdefgh") for _ in range(30)]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "!"]) for w in words)
        rows.append((text, rng.choice(["en", "de", None, "und"])))
    return rows + rows[5:8]


def plain(rows, longest=3, least=10, most=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            within = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 50 * a and within(q) for q, b in often.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, name string, n int")


def test_phrases_equal_plain_loops(spark):
    rows = made_up()
    found = sorted(tuple(r) for r in collocations.top_phrases(frame(spark, rows)).collect())
    assert found == plain(rows) and len(found) > 50


def test_few_ranks_and_longer_phrases(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANKED", 6)
    rows = made_up()[:150]
    found = sorted(tuple(r) for r in collocations.top_phrases(frame(spark, rows), most=40, longest=4, least=4).collect())
    assert found == plain(rows, 4, 4, 40)


def test_no_rows(spark):
    assert collocations.top_phrases(frame(spark, made_up()).where("false")).count() == 0


def test_scores_stay_exact(spark):
    a, l, r = 9_000_000_000_001, 90_000_000_000_007, 80_000_000_000_003
    row = spark.createDataFrame([(a, [l], [r])], "n long, firsts array<long>, lasts array<long>").selectExpr(collocations._CUT + " AS cut").first()
    assert row.cut.score == 10**6 * a * a // (l * r)


def test_dense_and_sparse_tiles():
    rng = np.random.default_rng(1)
    left, right = (np.concatenate([rng.integers(0, 500, 200_000), rng.integers(0, 400_000, 5000)]) for _ in range(2))
    found = collocations.tile_counts(left, right)
    assert Counter(dict(zip(zip(*(x.tolist() for x in found[:2])), found[2].tolist()))) == Counter(zip(left.tolist(), right.tolist()))


def test_key_table():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 2**64, 20_000, np.uint64, endpoint=False))
    rng.shuffle(keys)
    table = KeyTable(keys[:15_000])
    assert (table.find(keys) == np.where(np.arange(len(keys)) < 15_000, np.arange(len(keys)), -1)).all()
    assert (KeyTable(keys[:0]).find(keys) == -1).all()
