"""Benchmark decontamination: test items whose word shingles a document contains."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import SPACES, WordHasher, map_texts, rolling, slices

#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 8_000_000
#: ASCII punctuation separates words as white space does.
_GAPS = SPACES | ((np.arange(256) > 32) & (np.arange(256) < 127) & ~np.isin(
    np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")))
_TO_SPACE = bytes(32 if _GAPS[i] else i for i in range(256))


def _plain(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_TO_SPACE)


def _shingles(words: list[bytes], n: int) -> set[bytes]:
    return {b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)}


class ItemIndex:
    """MinHash sketches of test items, by size, and their shingles for exact checks.

    Items are partitioned by their number of shingles, up to powers of two. A
    sketch holds the smallest hashes of an item, as many as may be missing at
    the containment asked for plus one, with the partition's upper size. So a
    document that contains enough of an item always holds a hash of its sketch,
    however long the document is.
    """

    def __init__(self, items: list[tuple[object, str]], shingle_words: int, containment: float) -> None:
        self.containment, self._hasher = containment, WordHasher()
        self.items: list[tuple[object, int, set[bytes]]] = []
        sketches: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for key, text in items:
            words = _plain(text).split()
            if not words:
                continue
            n = min(shingle_words, len(words))
            hashes = np.unique(rolling(self._hasher(np.frombuffer(b" ".join(words), np.uint8))[2], n))
            upper = 1 << (len(hashes) - 1).bit_length()
            for h in hashes[:int((1 - containment) * upper + 1e-9) + 1].tolist():
                sketches[n][h].append(len(self.items))
            self.items.append((key, n, _shingles(words, n)))
        self._sketches = {}
        for n, found in sketches.items():
            known = np.array(sorted(found), np.uint64)
            seen = np.zeros(1 << 20, bool)
            seen[known >> np.uint64(44)] = True
            self._sketches[n] = known, seen, found

    def search(self, texts: list[str | None]) -> list[tuple[int, object, float]]:
        """(index of the text, item, containment) of every item that a text contains."""
        parts = [_plain(t) for t in texts]
        offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
        starts, _, hashes = self._hasher(np.frombuffer(b"\n".join(parts), np.uint8))
        candidates = set()
        for n, (known, seen, found) in self._sketches.items():
            grams = rolling(hashes, n)
            at = np.flatnonzero(seen[grams >> np.uint64(44)])
            at = at[np.isin(grams[at], known)]
            owner = np.searchsorted(offsets, starts[at], "right") - 1
            for text, gram in {*zip(owner.tolist(), grams[at].tolist(), strict=True)}:
                candidates.update((text, item) for item in found[gram])
        out, cut = [], {}
        for text, item in sorted(candidates):
            key, n, wanted = self.items[item]
            if (text, n) not in cut:
                cut = {(text, n): _shingles(parts[text].split(), n)} | {k: v for k, v in cut.items() if k[0] == text}
            share = len(wanted & cut[text, n]) / len(wanted)
            if share >= self.containment:
                out.append((text, key, share))
        return out


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                    containment: float = 0.8) -> DataFrame:
    """(id, item_id, containment) for every row and test item that the row's text contains.

    Texts are compared lower-cased, with ASCII punctuation as gaps. An item with
    fewer words than a shingle is one shingle; items without words match
    nothing. Items are taken in blocks of bounded size, one pass over the
    documents each, so any number of them can be searched. Null texts contain
    nothing; repeated rows repeat their results. Other columns are not read.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()
    items = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_CHARS) + 1
    schema = f"id {id_type}, item_id {item_type}, containment double"
    types = items.schema["item_id"].dataType
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = sorted(((r["item_id"], r["text"]) for r in rows), key=str)

        def make(wanted=wanted):
            index = ItemIndex(wanted, shingle_words, containment)

            def apply(batch: pa.RecordBatch):
                texts = batch.column(1).to_pylist()
                for a, b in slices(texts):
                    found = index.search(texts[a:b])
                    if found:
                        which, keys, shares = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([a + w for w in which])),
                             pa.array(keys, _arrow(types)), pa.array(shares, pa.float64())],
                            ["id", "item_id", "containment"])
            return apply

        part = map_texts(docs, [F.col(id_col).alias("id"), F.col(text_col).alias("text")], schema, make)
        result = part if result is None else result.unionByName(part)
    return result


def _arrow(data_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(data_type)
