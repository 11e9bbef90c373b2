"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, id string, component_id int, score int"
ODD_TEXTS = [None, "", "   \n\t", "word", "Ünï çödé 日本語", "x" * 3000, "a b", "0", "....", "a b c"]


def invented(rng: random.Random, n: int, words: int = 400) -> str:
    """``n`` invented words, upper case and signs mixed in."""
    return " ".join(rng.choice(("", "", "É", "T")) + f"w{rng.randrange(words)}" + rng.choice(("", "", ".", ",\n"))
                    for _ in range(n))


def documents(spark, texts, first_id: int = 0, extra=()):
    """A table of the texts in order, with columns named like results; ``extra`` rows are (id, text)."""
    rows = [(i, t, "other", 7, 7) for i, t in enumerate(texts, first_id)] + [(i, t, None, None, None) for i, t in extra]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
