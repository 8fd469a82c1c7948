"""License scans: ordered signature rules over the words of every text.

A rule is a pattern over lower-case words with two keywords, a label, a priority and a
weight. A text is read by a rule only if both keywords are in it. There are rules for
full names, short forms with a version, SPDX identifiers and the texts of standard
notices. A detection
inside another of the same or a higher priority is dropped, so "licensed under the
apache license" is one finding and not two. Three fixed phrases are reported beside
the rules, at all places.

Only built-in column functions are used. Detections, not texts, are grouped, and each
text's detections are swept in one ordered pass however many there are.

Defined cases: a null text is empty; a text without findings has empty labels, null
positions and score 0; repeated rows are reported each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm.tables import read_table

#: Phrases whose places are counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Labels of licenses and the names they go by, in lower-case words.
LICENSES = {
    "academic-free": ("academic free license",),
    "agpl": ("affero general public license", "agpl license"),
    "apache": ("apache license", "apache software license"),
    "artistic": ("artistic license",),
    "boost": ("boost software license",),
    "bsd": ("bsd license", "bsd 2 clause license", "bsd 3 clause license", "license bsd"),
    "cc-by": ("cc by",),
    "cc-by-nc": ("cc by nc",),
    "cc-by-nc-nd": ("cc by nc nd",),
    "cc-by-nc-sa": ("cc by nc sa",),
    "cc-by-nd": ("cc by nd",),
    "cc-by-sa": ("cc by sa",),
    "cc0": ("cc0", "creative commons zero"),
    "cddl": ("common development and distribution license",),
    "eclipse": ("eclipse public license",),
    "eupl": ("european union public licence",),
    "gfdl": ("gnu free documentation license",),
    "gpl": ("gnu general public license", "gpl license"),
    "isc": ("isc license", "license isc"),
    "lgpl": ("lesser general public license", "lgpl license"),
    "microsoft-public": ("microsoft public license",),
    "mit": ("mit license", "expat license", "x11 license", "license mit"),
    "mozilla": ("mozilla public license",),
    "odbl": ("open database license",),
    "open-font": ("open font license",),
    "open-software": ("open software license",),
    "php": ("php license",),
    "postgresql": ("postgresql license",),
    "public-domain": ("public domain",),
    "python": ("python software foundation license",),
    "unlicense": ("the unlicense",),
    "zlib": ("zlib license",),
}

#: What may stand around a name, with priority and weight; each name gives a rule with each.
VERSION = r"(?: version)?(?: v?[0-9]+(?: [0-9]+)*)?"
PHRASINGS = (
    (r"licen[sc]ed under (?:the |an? )?(?:terms of )?(?:the )?{name}" + VERSION, 3, 1.0),
    (r"(?:released|published|distributed|available) under (?:the |an? )?(?:terms of )?(?:the )?{name}" + VERSION, 3, 0.9),
    (r"(?:dedicated to|governed by|subject to|covered by) (?:the |an? )?(?:terms of )?(?:the )?{name}" + VERSION, 3, 0.8),
)
WORDINGS = ((r"{name}", 1, 0.5), (r"{name} (?:version )?v?[0-9]+(?: [0-9]+)*", 2, 0.6), *PHRASINGS)
#: For names that have their version inside.
VERSIONED_WORDINGS = ((r"{name}", 2, 0.6), *PHRASINGS)

#: Short forms that name a license only together with a version: first word, pattern and label.
ANY_LATER = r"(?: only| or later)?"
SHORT_FORMS = (
    *((name, name + r" ?(?:version )?v?[0-9]+(?: [0-9]+)*" + ANY_LATER, label) for name, label in (
        ("agpl", "agpl"), ("cddl", "cddl"), ("eupl", "eupl"), ("gfdl", "gfdl"), ("gpl", "gpl"), ("lgpl", "lgpl"), ("mpl", "mozilla"),
    )),
    ("apache", r"apache (?:version )?v?2 0(?! [0-9])", "apache"),
    ("bsd", r"(?:bsd [0-4] clause|[0-4] clause bsd)", "bsd"),
)

#: The conditions of Creative Commons licenses as they are written out.
CONDITIONS = {"nc": r"non ?commercial", "nd": r"no ?deriv(?:ative)?s?(?: works)?", "sa": r"share ?alike"}
CREATIVE_COMMONS = tuple(
    (
        "creative commons",
        r"creative commons (?:attribution" + "".join(f" {CONDITIONS[c]}" for c in chosen) + "|(?:cc )?" + " ".join(("by", *chosen)) + ")"
        + VERSION + r"(?: (?:international|unported|generic))?(?: public)?(?: licen[sc]e)?",
        "-".join(("cc-by", *chosen)),
    )
    for chosen in ((), ("nc",), ("nc", "nd"), ("nc", "sa"), ("nd",), ("sa",))
)

#: SPDX identifiers without their versions, in lower-case words, with their labels.
IDENTIFIERS = {
    "0bsd": "bsd", "afl": "academic-free", "agpl": "agpl", "apache": "apache", "artistic": "artistic", "bsd": "bsd", "bsl 1 0": "boost",
    "cc by": "cc-by", "cc by nc": "cc-by-nc", "cc by nc nd": "cc-by-nc-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa", "cc0": "cc0", "cddl": "cddl", "epl": "eclipse", "eupl": "eupl", "gfdl": "gfdl", "gpl": "gpl", "isc": "isc",
    "lgpl": "lgpl", "mit": "mit", "mpl": "mozilla", "ms pl": "microsoft-public", "odbl": "odbl", "ofl": "open-font", "osl": "open-software",
    "php": "php", "postgresql": "postgresql", "psf": "python", "python": "python", "unlicense": "unlicense", "x11": "mit", "zlib": "zlib",
}
#: What identifiers stand behind, with priority and weight.
OPENINGS = (("spdx license identifier", 4, 1.0), ("licensed under", 3, 1.0))
#: Last words before "or" and "and" in an expression such as "MIT OR GPL-2.0-only WITH Classpath-exception-2.0".
EXPRESSION_WORDS = "|".join(
    sorted({w for name in IDENTIFIERS for w in name.split()} | {"only", "later", "clause", "license", "exception", "note"})
) + "|v?[0-9]{1,2}"

#: Texts of standard notices: keyword, pattern and label. The longer of two that start alike wins.
NOTICES = (
    ("permission is hereby granted", r"permission is hereby granted free of charge(?: to any person obtaining a copy)?", "mit"),
    ("permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy", "boost"),
    ("redistribution and use", r"redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?", "bsd"),
    ("permission to use copy modify", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted", "bsd"),
    ("permission to use copy modify", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that", "isc"),
    ("without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted", "postgresql"),
    ("redistribute it and or modify", r"redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribute it and or modify", r"redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license", "lgpl"),
    ("redistribute it and or modify", r"redistribute it and or modify it under the terms of the gnu affero general public license", "agpl"),
    ("redistribute it freely", r"including commercial applications and to alter it and redistribute it freely", "zlib"),
    ("free and unencumbered software", r"free and unencumbered software released into the public domain", "unlicense"),
    ("waived all copyright", r"waived all copyright and related or neighbou?ring rights", "cc0"),
)

#: Every text that a rule fits holds one of these.
GATE = (
    r"(?i)licen[sc]e|reserved|public|hereby|redistribut|waived|commons|apache|bsd|gpl|gfdl|eupl|cddl|mpl[^a-uw-z]"
    r"|cc0|cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by"
)
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

Rule = tuple[str, str, str, str, int, float, bool]


def _identified(opening: str, name: str) -> str:
    """An identifier behind ``opening``, at once or as a later part of an expression."""
    version = r"(?: ?v?[0-9]+(?: [0-9]+)*)?(?: clause)?" + ANY_LATER
    later = rf"(?={name})(?<={opening} [a-z0-9 ]{{0,100}}(?<= )(?:{EXPRESSION_WORDS}) (?:or|and) (?:the )?)"
    return rf"(?:{opening} (?:the )?(?:gnu )?|{later}){name}{version}"


def rules() -> list[Rule]:
    """All rules in order: two keywords, pattern, label, priority, weight, and whether it is a fixed phrase."""
    fixed: list[Rule] = [(phrase, phrase, phrase, label, 1, 0.5, True) for phrase, label in PHRASES.items()]
    named = [(name, name, label) for label, names in LICENSES.items() for name in names]
    versioned = [*SHORT_FORMS, *CREATIVE_COMMONS]
    return fixed + [
        (keyword, keyword, wording.format(name=name), label, priority, weight, False)
        for wordings, names in ((WORDINGS, named), (VERSIONED_WORDINGS, versioned))
        for wording, priority, weight in wordings for keyword, name, label in names
    ] + [
        (opening, name, _identified(opening, name), label, priority, weight, False)
        for opening, priority, weight in OPENINGS for name, label in IDENTIFIERS.items()
    ] + [(keyword, keyword, pattern, label, 3, 1.0, False) for keyword, pattern, label in NOTICES]


def _rule_table(chosen: list[Rule]) -> Column:
    names = ("keyword", "second", "pattern", "label", "priority", "weight", "fixed")
    return F.array(*(F.struct(F.lit(i).alias("number"), *(F.lit(v).alias(n) for n, v in zip(names, rule))) for i, rule in enumerate(chosen)))


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[^ ]+"))


def detections(docs: DataFrame, chosen: list[Rule] | None = None) -> DataFrame:
    """``row``, ``n_words`` and a finding's ``rule``, ``first`` and ``last`` word and ``kept``; rows without one have nulls there."""
    text = F.coalesce("text", F.lit(""))
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, NO_WORD, " ")), F.lit(" "))
    rows = docs.select(
        F.struct(*(c for c in docs.columns if c != "text")).alias("row"), F.monotonically_increasing_id().alias("line"),
        F.regexp_count(text, F.lit(WORD_IN_ANY_CASE)).cast("long").alias("n_words"), F.when(text.rlike(GATE), words).alias("words"),
    )
    chosen = rules() if chosen is None else chosen
    # A keyword may be the start of a word, as in "gplv3".
    holds = lambda keyword: F.contains(F.col("words"), F.concat(F.lit(" "), keyword))
    fitting = F.filter(_rule_table(chosen), lambda r: holds(r["keyword"]) & holds(r["second"]))
    rows = rows.withColumn("rule", F.explode_outer(F.when(F.col("words").isNotNull(), fitting)))
    # The text is cut at each match: words before it and words in it give its place.
    pattern = F.concat(F.lit("(?<= )(?:"), F.col("rule.pattern"), F.lit(")(?= )"))
    between = F.transform(F.split("words", pattern, -1), _count_words)
    matched = F.transform(F.regexp_extract_all("words", pattern, F.lit(0)), _count_words)
    found = F.slice(F.arrays_zip(between.alias("between"), matched.alias("matched")), F.lit(1), F.size(matched))
    rows = rows.select("row", "line", "n_words", "rule", F.posexplode_outer(F.when(F.col("rule").isNotNull(), found)).alias("nth", "match"))

    each = Window.partitionBy("line", "rule.number").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.sum(F.col("match.between") + F.col("match.matched")).over(each) - 1
    rows = rows.repartition("line").withColumn("last", last).withColumn("first", F.col("last") - F.col("match.matched") + 1)
    sweep = Window.partitionBy("line").orderBy("first", F.desc("last"), F.desc("rule.priority"), "rule.number").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for priority in sorted({rule[4] for rule in chosen}):
        reach = F.max(F.when(F.col("rule.priority") >= priority, F.col("last"))).over(sweep)
        covered = covered | ((F.col("rule.priority") == priority) & F.coalesce(reach >= F.col("last"), F.lit(False)))
    return rows.withColumn("kept", F.col("first").isNotNull() & ~covered).drop("nth", "match")


def scan(docs: DataFrame) -> DataFrame:
    """For every row: its columns but ``text`` in ``row``, places of the fixed phrases, labels and a score."""
    fixed = F.col("rule.fixed") & F.col("first").isNotNull()
    names = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("rule.label")))), ",")
    return detections(docs).groupBy("line").agg(
        F.first("row").alias("row"), F.first("n_words").alias("n_words"),
        F.count(F.when(fixed, 1)).alias("n_base"),
        F.min(F.when(fixed, F.col("first"))).alias("first_word"), F.max(F.when(fixed, F.col("first"))).alias("last_word"),
        names(fixed).alias("base_labels"), names(fixed | F.col("kept")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("kept"), F.col("rule.weight"))), F.lit(0.0)).alias("score"),
    ).drop("line")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements in every document."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", *found.columns[1:])
