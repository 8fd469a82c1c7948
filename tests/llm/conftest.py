import pytest
from pyspark.sql import functions as F

#: Texts made up for the tests: repeats, copies, odd white space, license lines and empty ones.
PASSAGE = " ".join(f"p{i}" for i in range(60))
TEXTS = [
    (1, "one two three four five six seven eight nine ten " * 6),
    (2, "alpha beta\ngamma delta\nepsilon\n" + PASSAGE),
    (3, "other start " + PASSAGE + " other end"),
    (4, "alpha beta\ngamma delta\nepsilon\nzeta"),
    (5, PASSAGE),
    (6, PASSAGE + " x"),
    (6, PASSAGE + " x"),
    (7, None),
    (8, ""),
    (9, " \t\n "),
    (10, "tiny"),
    (11, "Tiny"),
    (12, "Licensed under the Apache License, Version 2.0.\nAll rights reserved. CC-BY"),
    (None, "é ü 日本語 " * 30),
    (13, "same\nsame\nsame\nsame\nsame"),
    (14, "w" * 5000 + " " + " ".join(map(str, range(6000)))),
]


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, "en" if (i or 0) % 2 else None, f"src{(i or 0) % 3}", len(t or "")) for i, t in TEXTS]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Names that the operators use themselves must not disturb them.
    return frame.withColumns({"row": F.lit("r"), "ref": F.lit(1), "kept": F.lit(True), "size": F.lit(2), "rule": F.lit("x")})


@pytest.fixture(scope="session")
def texts():
    return TEXTS
