"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, target string, label string"


def words(rnd: random.Random, n: int) -> list[str]:
    return ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(4, 8))) for _ in range(n)]


def odd_documents(spark, texts: list[str] = ()):
    """Documents with NULLs, empty and very long texts and repeated rows, and columns whose names operators might use."""
    rnd = random.Random(5)
    long = " ".join(words(rnd, 20_000))
    given = [None, "", " \n\t ", "one", "two words", long, "x" * 5_000, "ÉÀ ß 漢字 🙂", *texts]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "src", None, 1, "t", None) for i, t in enumerate(given)]
    rows += [rows[5], (None, "no key", "en", "src", 6, 1, "t", "l"), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
