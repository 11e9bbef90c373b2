"""Roots and proofs against a plain tree built in memory."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from postlens.llm import jobs
from postlens.llm.merkle import fold_proof, with_proofs

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string, proof int"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def plain_tree(nodes, proofs):
    """Join (digest, rows below) in eights until one is left; siblings are added to each row's proof."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for row in below:
                    proofs[row].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1:])))
        nodes = [(digest(*(d for d, _ in run)), [row for _, below in run for row in below]) for run in runs]
    return nodes[0]


def plain_manifest(rows):
    leaves, proofs, subroots = [leaf_of(r, r[4]) for r in rows], [[] for _ in rows], {}
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        members = sorted((i for i, r in enumerate(rows) if r[2] == lang),
                         key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i]))
        subroots[lang] = plain_tree([(leaves[i], [i]) for i in members], proofs)
    root = plain_tree(list(subroots.values()), proofs)[0]
    for row, leaf, proof in zip(rows, leaves, proofs):
        folded = leaf
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
            folded = leaf_of(row, row[4] and row[4].translate(CAPITALS))
        for before, after in proof:
            folded = digest(before, folded, after)
        yield (row[0], leaf, subroots[row[2]][0], root, digest(*(b + a for b, a in proof)), folded, folded == root)


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    langs = ["en"] * 600 + ["de"] * 65 + ["fr"] * 8 + ["ß", "z"] + [None] * 9 + [f"l{i}" for i in range(12)]
    rows = [(i * 7 % 1009, "s" if i % 5 else None, lang, i if i % 3 else None, f"Text É {i % 40}" if i % 11 else None)
            for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3], (rows[4][0], "other", "en", 1, "same id"), (None, None, None, None, None), (None, "a", "en", 0, "")]
    spark.createDataFrame([(*r, "other", 7) for r in rows], SCHEMA).repartition(5).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = jobs.document_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_manifest(rows), key=str)
    assert {r.verified for r in found} == {True, False}


@pytest.mark.parametrize("langs", [["en"], ["en", "de"], ["en"] * 9])
def test_small_trees(spark, langs):
    rows = spark.createDataFrame([(i, lang, digest(str(i))) for i, lang in enumerate(langs)], "id int, lang string, leaf string")
    found = with_proofs(rows, "leaf", "lang", "id")
    assert found.where(fold_proof(F.col("row.leaf"), F.col("proof")) == F.col("root")).count() == len(langs)
    assert with_proofs(rows.limit(0), "leaf", "lang", "id").count() == 0
