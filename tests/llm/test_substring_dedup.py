"""Repeated runs against a version that looks at every window."""

import hashlib
import random
import re

import pytest

from postlens.llm.substring_dedup import repeated_runs
from tests.llm.rows import ODD_TEXTS, documents, invented


def plain(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (key, _), own in zip(rows, words, strict=True):
        for i in range(len(own) - window + 1) if key is not None else ():
            run = tuple(own[i:i + window])
            first[run] = min(first.get(run, key), key)
    for (key, _), own in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(own) - window + 1) if key is not None else ():
            if first[tuple(own[i:i + window])] < key:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        yield str(key), len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("window", [4, 50])
def test_equals_every_window(spark, window):
    rng = random.Random(window)
    passage, other = invented(rng, 60), invented(rng, 130)
    texts = ODD_TEXTS + [passage, other]
    for _ in range(25):
        a, b = invented(rng, rng.randrange(90)), invented(rng, rng.randrange(90))
        cut = " ".join(other.split()[rng.randrange(80):][:rng.randrange(40, 60)])
        texts.append(f"{a} {rng.choice([passage, other, cut, passage + ' ' + cut])} {b}")
    rng.shuffle(texts)
    texts += texts[:6] + [" ".join(passage.split()[:50]), " ".join(passage.split()[:49])]
    extra = [(None, passage), (4, passage), (4, passage), (2, other)]
    rows = [*enumerate(texts), *extra]
    got = [(str(r.id), r.n_words, r.n_removed, r.kept_sha256)
           for r in repeated_runs(documents(spark, texts, extra=extra), window=window).collect()]
    assert sorted(got) == sorted(plain(rows, window))


def test_empty_table(spark):
    assert repeated_runs(documents(spark, [])).count() == 0
