"""Small made-up corpora for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("lo", "mi", "ra", "ten", "su", "va", "pe") for b in ("na", "ri", "to", "bel", "k", "shu", "dor")]


def prose(seed: int, words: int) -> str:
    """Invented prose: short lines of random words."""
    r = random.Random(seed)
    out = [r.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(out[i:i + 12]) for i in range(0, words, 12))


def odd_rows() -> list[tuple]:
    """Rows that any operator must survive: nulls, no words, one word, repeats, a long text."""
    return [(900, None, None, None, None), (901, "", "en", "s", 0), (902, " \n\t ", "en", "s", 4), (903, "word", None, "s", 4),
            (904, prose(1, 40), "en", "s", 1), (904, prose(1, 40), "en", "s", 1), (905, "— 123 …", "en", None, 7),
            (906, prose(2, 6000), "en", "s", 1)]


def table(spark, rows):
    """A documents table with extra columns whose names the operators also use."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("id", "kind", "label", "value", "score", "hub", "component", "draws", "spans", "removed_runs"):
        docs = docs.withColumn(name, F.lit("x"))
    return docs
