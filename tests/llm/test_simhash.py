"""SimHash groups against a version that compares all pairs."""

import random
import re

import pytest
import xxhash

from postlens.llm.simhash import fingerprint, fingerprint_links, simhash_groups
from tests.llm.rows import ODD_TEXTS, documents, invented


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, most):
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most:
                parent[root(i)] = root(j)
    groups = {}
    for i, key in enumerate(ids):
        groups.setdefault(root(i), []).append(key)
    return [min((k for k in groups[root(i)] if k is not None), default=None) for i in range(len(ids))]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [invented(rng, n) for n in (5, 40, 300, 1200)]
    texts = ODD_TEXTS + base + base + [b + " more" for b in base] + [b.replace("w7", "v7", 1) for b in base]
    extra = [(None, base[2]), (3, "word"), (3, "word"), (900, "only here")]
    got = simhash_groups(documents(spark, texts, extra=extra), shingle_words=3, max_bits=2).collect()
    ids = [*range(len(texts)), *(i for i, _ in extra)]
    prints = [plain_fingerprint(t) for t in [*texts, *(t for _, t in extra)]]
    want = zip(ids, prints, plain_components(ids, prints, 2), strict=True)
    assert sorted((str(r.id), r.fingerprint % 2**64, r.component_id) for r in got) == sorted(
        (str(i), p, c) for i, p, c in want)


def test_long_text_counts_every_shingle():
    text = invented(random.Random(5), 70_000)
    assert fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, most):
    rng = random.Random(most)
    prints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(40):  # chains of small changes
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    prints = sorted({p - 2**64 if p >> 63 else p for p in prints})
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), most).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= most for a, b in links)
    parent = {p: p for p in prints}
    for a, b in links:
        low, high = sorted((parent[a], parent[b]))
        parent = {k: low if v == high else v for k, v in parent.items()}
    assert [parent[p] for p in prints] == plain_components(prints, [p % 2**64 for p in prints], most)


def test_empty_table(spark):
    assert simhash_groups(documents(spark, []), shingle_words=3, max_bits=2).count() == 0
