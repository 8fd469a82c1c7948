"""The filter audit against plain loops on small made-up rows."""

import re
from itertools import permutations

from txlake.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(210))
ROWS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG, "b"), (3, LONG, "b"), (4, LONG + " #", "b"), (5, LONG.upper(), None), (6, None, "a"), (7, "", "a"),
    (8, "same " * 300, ""), (9, "Tag | tag", "b"), (10, "é" * 99 + "A", "b"), (11, "é" * 49 + "A\n\x0bé", "b"), (12, " \t", "a"), (13, "AA #", "a"), (14, "AA #", "c"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (4, 0, 1), (6, None, 1), (8, 1, 1), (9, 0, None), (9, 1, 0), (99, 1, 1)]


def failing(doc_id, text, earlier):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text), re.search(r"[#$%&*|]", text), text in earlier)
    return {letter for letter, failed in zip("ABCDE", tests) if failed}


def plain():
    docs, earlier = [], set()
    for doc_id, text, source in ROWS:
        docs.append((doc_id, source or "", failing(doc_id, text, earlier)))
        earlier.add(text or "")
    good = {i for i, quality, _ in LABELS if quality == 1}
    toxic = {i for i, _, bad in LABELS if bad == 1}
    out = {}
    for part in {p for _, p, _ in docs}:
        mine = [(i, f) for i, p, f in docs if p == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order):
                before = set(order[:step])
                removed = [i for i, f in mine if letter in f and not f & before]
                removed_by[letter] += len(removed)
                out[part, "".join(order), step + 1] = [
                    sum(not f & (before | {letter}) for _, f in mine), len(removed), sum(letter in f and bool(f & before) for _, f in mine),
                    sum(f == {letter} for _, f in mine), sum(i in good for i in removed), sum(i in toxic for i in removed),
                ]
        for (p, order, step), found in out.items():
            if p == part:
                found.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_equals_plain_loops(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, text string, source string, mask string, n int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.mask_cells(docs, labels)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain()
    assert len(found) == 4 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.mask_cells(docs, labels)).count() == 0
