"""Contained benchmark items against a version that compares every document with every item."""

import random
import re

from postlens.llm.decontaminate import contained_items
from tests.llm.rows import ODD_TEXTS, documents, invented


def shingles(text, n):
    words = re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()).split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}, len(words)


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    items = [invented(rng, n) for n in (1, 3, 5, 6, 20, 33, 90)] + ["", None, "..."]
    texts = list(ODD_TEXTS)
    for item in items[:7]:
        words = item.split()
        for cut in (0, 1, len(words) // 12, len(words) // 5, len(words) // 2):
            texts.append(f"{invented(rng, 500)} {' '.join(words[cut:]).upper()} {invented(rng, 200)}")
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id int, text string, id string")
    got = {(r.id, r.item_id, round(r.containment, 9)) for r in contained_items(documents(spark, texts), table).collect()}
    want = set()
    for i, item in enumerate(items):
        n = min(5, shingles(item, 1)[1])
        own = shingles(item, n)[0] if n else ()
        for d, text in enumerate(texts):
            if own and (share := len(own & shingles(text, n)[0]) / len(own)) >= 0.8:
                want.add((d, i, round(share, 9)))
    assert got == want and len({i for _, i, _ in got}) == 7


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert contained_items(documents(spark, ["a b"]), none).count() == 0
    assert contained_items(documents(spark, []), spark.createDataFrame([(1, "a b")], none.schema)).count() == 0
