"""The Jaccard join on crowds of made-up texts that share passages or are edited copies, against brute force."""

import random
import re

import numpy as np

from txlake.llm import ngram_join


def crowd():
    """Copies of one text with few to many edits, and texts of all lengths around one passage."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base, passage = [word() for _ in range(120)], " ".join(word() for _ in range(40))
    copies = [" ".join(word() if rng.random() < share else w for w in base) for share in (0, 0.01, 0.02, 0.03, 0.05) for _ in range(25)]
    around = [" ".join([passage, *(word() for _ in range(extra))]) for extra in (0, 2, 4, 8, 12, 40) for _ in range(15)]
    return list(enumerate(copies + around + copies[:5]))


def plain(rows):
    """Each row's smallest id in reach."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in range(len(rows))}


def test_crowds_keep_all_their_links(spark):
    rows = crowd()
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == plain(rows)
    assert 30 < len(set(found.values())) < len(rows) - 30


def test_parities_leave_only_pairs_that_may_be_similar(spark):
    words = [f"w{i}" for i in range(300)]
    # Made-up texts: one, a near copy of it, and one that shares its first third.
    texts = [words, words[:297] + ["x", "y", "z"], words[:100] + [f"v{i}" for i in range(200)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sketches = ngram_join.shingle_prefixes(docs, np.empty(0, np.uint64))
    groups = sketches.selectExpr("doc_id as name", "n_shingles as size", "parity")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in ngram_join._perhaps_similar(groups, pairs).collect()] == [(0, 1)]
