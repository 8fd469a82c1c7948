"""The text operators against brute force on small made-up rows."""

import hashlib
import re
from collections import Counter

from txlake.llm import license_scan, line_dedup, ngram_join, quality_rules, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_text(rows):
    return sorted(rows, key=str)


def test_statistics_count_whole_texts(docs, texts):
    found = quality_rules.text_statistics(docs).select("row.doc_id", *quality_rules.COUNTS).collect()
    wanted = []
    for doc_id, text in texts:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        triples = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        wanted.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)))
    assert by_text(map(tuple, found)) == by_text(wanted)


def test_rules_judge_held_out_documents(spark, data_dir):
    import numpy as np

    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    values, bad = quality_rules.examples(read("documents"), read("labels"))
    held = np.random.default_rng(3).random(len(bad)) < 0.3
    rules = quality_rules.learn_rules({k: v[~held] for k, v in values.items()}, bad[~held])
    hit = np.zeros(len(bad), bool)
    for rule in rules:
        hit |= quality_rules._matches(rule, values, len(bad))
    assert hit[held & bad].mean() > 0.95
    assert hit[held & ~bad].mean() < 0.01


def test_no_examples_give_no_rules(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {2, 3, 5, 6, 14, None} - {None}


def test_later_line_windows_go(docs):
    found = {r.row.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert found[4].clean_text == "zeta" and found[4].n_removed == 3
    assert found[2].n_removed == 0
    assert found[13].clean_text == "same\nsame\nsame"
    assert found[7].clean_text is None and found[8].clean_text == ""
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns


def test_similar_sets_share_a_component(docs, texts):
    found = ngram_join.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    sets = []
    for doc_id, text in texts:
        words = WORD.findall((text or "").translate(UPPER))
        sets.append((doc_id, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    component = list(range(len(sets)))
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b) and a:
                    component[i] = component[j] = min(component[i], component[j])
    smallest = lambda c: min((sets[i][0] for i in range(len(sets)) if component[i] == c and sets[i][0] is not None), default=None)
    assert by_text(map(tuple, found)) == by_text((d, len(s), smallest(component[i])) for i, (d, s) in enumerate(sets))
    kept = [r.doc_id for r in ngram_join.keep_one_each(docs).collect()]
    assert kept.count(2) == 1 and kept.count(10) == 1 and not {3, 5, 6, 11} & set(kept)


def test_one_text_of_each_group_stays(spark):
    near = lambda word, last: " ".join([*(f"{word}{i}" for i in range(100)), last])
    rows = [(1, near("a", "x")), (1, near("a", "y")), (None, near("a", "z")), (None, near("b", "x")), (None, near("b", "y")), (None, None), (2, "")]
    kept = ngram_join.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert by_text((r.doc_id, (r.text or "")[:1]) for r in kept) == by_text([(1, "a"), (None, "b"), (None, ""), (2, "")])


def test_passages_found_elsewhere_go(docs, texts):
    words = [WORD.findall(t or "") for _, t in texts]
    windows = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    wanted = []
    for (doc_id, _), w in zip(texts, words):
        gone = {k + j for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for j in range(35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        wanted.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    rows = substring_dedup.drop_repeated_passages(docs).collect()
    assert by_text((r.row.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in rows) == by_text(wanted)


def test_license_findings(docs):
    found = {r.row.doc_id: r for r in license_scan.scan(docs).collect()}
    one = found[12]
    assert (one.n_words, one.n_base, one.first_word, one.last_word) == (13, 2, 8, 11)
    assert (one.base_labels, one.labels, one.score) == ("cc-by,reserved", "apache,cc-by,reserved", 1.0)
    assert (found[7].n_words, found[7].labels, found[7].first_word, found[7].score) == (0, "", None, 0.0)
    assert 200 < len(license_scan.rules())


def test_license_notices_as_they_are_written(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": "gpl",
        "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT) AND Zlib": "gpl,mit,zlib",
        "Dual licensed under MIT or Apache-2.0": "apache,mit",
        "License: MIT": "mit",
        "Released as GPLv3.": "gpl",
        "LGPL v2.1 or later": "lgpl",
        "MPL-2.0": "mozilla",
        "BSD-3-Clause": "bsd",
        "This work is under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported": "cc-by-nc-nd",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n of this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "boost",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published": "gpl",
        "including commercial applications, and to alter it and redistribute it freely": "zlib",
        "has waived all copyright and related or neighboring rights": "cc0",
        "The committee was simply amazed by an example of the Apache tribe.": "",
    }
    rows = spark.createDataFrame(list(enumerate(notices)), "doc_id int, text string")
    found = {r.row.doc_id: r.labels for r in license_scan.scan(rows).collect()}
    assert {text: found[i] for i, text in enumerate(notices)} == notices


def test_empty_tables(docs):
    none = docs.where("false")
    assert line_dedup.dedup_lines(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert substring_dedup.drop_repeated_passages(none).count() == 0
    assert license_scan.scan(none).count() == 0
    assert quality_rules.text_statistics(none).count() == 0
