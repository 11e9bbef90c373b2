"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import SLICE_CHARS, map_texts, slices

UNKNOWN = "und"
BUCKETS = 4096
#: Classes of text length: powers of two of the trigrams. The last holds all longer texts, since
#: beyond some hundred trigrams texts in unknown languages come no nearer.
SIZES = 10
#: Cosines that a length class needs before a distance is learned from it.
MIN_SEEN = 20
_LETTER = re.compile(r"[^\W\d_]")
#: Bytes after lower-casing: ASCII letters and all non-ASCII bytes stay, everything else is a gap.
_GAPPED = np.where((np.arange(256) > 127) | ((np.arange(256) > 96) & (np.arange(256) < 123)),
                   np.arange(256), 32).astype(np.uint8)


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """How often each bucket of hashed byte trigrams occurs in each text."""
    parts = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = _GAPPED[np.frombuffer(b"\n\n".join(parts), np.uint8)]
    offsets = np.cumsum([0, *(len(p) + 2 for p in parts)])
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 2), 2 * SLICE_CHARS):
        piece = data[at:at + 2 * SLICE_CHARS + 2].astype(np.uint32)
        middle = np.flatnonzero(piece[1:-1] != 32)
        gram = piece[middle] | piece[middle + 1] << np.uint32(8) | piece[middle + 2] << np.uint32(16)
        bucket = (gram * np.uint32(2654435761)) >> np.uint32(20)
        text = np.searchsorted(offsets, middle + at, "right") - 1 if len(texts) > 1 else 0
        counts += np.bincount(text * BUCKETS + bucket.astype(np.int64), minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids (rows), the language of each, and the inverse document frequencies.

    ``lowest`` holds the lowest cosine that texts of a centroid's language have, by length class.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    lowest: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language and cosine of the nearest centroid, and the lowest cosine known for such texts.

        Without any letter they are ``und``, 0 and 0.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        counts = gram_counts(texts)
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        known = np.array([any(m[0].isalpha() for m in _LETTER.finditer(t or "")) for t in texts])  # no "½" or "Ⅷ"
        score = np.where(known, np.clip(cosine[np.arange(len(texts)), best], 0, 1), 0)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], score,
                np.where(known, self.lowest[best, _size(counts)], 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _size(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(1, counts.sum(axis=1))).astype(np.int64), SIZES - 1)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from spread-out starting vectors."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centres = vectors[chosen]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(vectors[own == j].mean(axis=0)) if (own == j).any() else centres[j]
                            for j in range(len(centres))])
    return centres


def sample_rows(df: DataFrame, key: str, bound: int, weight: int | None = None) -> DataFrame:
    """About ``bound`` rows, or all if there are fewer, chosen by a hash of the key."""
    share = min(1.0, bound / max(1, weight if weight is not None else df.count()))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))


def _learn(counts: np.ndarray, langs: np.ndarray, centroids_per_language: int) -> LanguageModel:
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = _unit(np.log1p(counts) * idf)
    names, centres = [], [np.zeros((0, BUCKETS))]
    for lang in sorted(set(langs)):
        found = _cluster(vectors[langs == lang], centroids_per_language)
        names += [str(lang)] * len(found)
        centres.append(found)
    return LanguageModel(names, np.concatenate(centres), idf, np.zeros((len(names), SIZES)))


def _own_cosines(examples: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """(lang, size, cosine): how near each text and its beginnings are to their language in the model of their half."""

    def apply(batch: pa.RecordBatch):
        for lang, half, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            model = models[half]
            own = [i for i, name in enumerate(model.languages) if name == lang]
            if own:
                counts = gram_counts([*(text[:1 << k] for k in range(2, (len(text) - 1).bit_length())), text])
                cosine = (model.vectors(counts) @ model.centroids[own].T).max(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), pa.array(_size(counts)),
                                                  pa.array(cosine, pa.float64())], ["lang", "size", "cosine"])

    return map_texts(examples, [F.col("lang"), F.col("half"), F.col("text")],
                     "lang string, size bigint, cosine double", lambda: apply)


def _lowest(seen: list, languages: list[str], known_rejected: float) -> np.ndarray:
    """The lowest cosine to expect of each language's texts, by length class.

    That is the quantile ``known_rejected``, or three standard deviations below the mean if that
    is lower, as with few texts. A language with too few in a class takes the value of all
    languages, and a class with too few altogether the next shorter one's.
    """
    cosines = defaultdict(list)
    for r in seen:
        cosines[r["lang"], r["size"]].append(r["cosine"])
        cosines[None, r["size"]].append(r["cosine"])
    lowest = np.zeros((len(languages), SIZES))
    for i, lang in enumerate(languages):
        for size in range(SIZES):
            own = np.array(max(cosines[lang, size], cosines[None, size], key=lambda c: len(c) >= MIN_SEEN))
            if len(own) >= MIN_SEEN:
                lowest[i, size] = min(np.quantile(own, known_rejected), own.mean() - 3 * own.std())
            elif size:
                lowest[i, size] = lowest[i, size - 1]
    return lowest


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
                       max_examples: int = 3000, centroids_per_language: int = 4,
                       known_rejected: float = 0.001) -> LanguageModel:
    """Learn centroids from at most about ``max_examples`` labelled texts.

    How far a text may lie from its language is learned too: each half of the examples, and their
    beginnings of all lengths, are held against centroids of the other half. About the share
    ``known_rejected`` of them lies further away. Rows with a null key, text or language, and
    texts without a letter, teach nothing.
    """
    usable = labelled.where(F.col(key).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    examples = sample_rows(usable, key, max_examples).select(
        F.col(lang_col).alias("lang"), F.pmod(F.xxhash64(F.col(key), F.lit(11)), F.lit(2)).alias("half"),
        F.col(text_col).alias("text"))

    def make():
        def apply(batch: pa.RecordBatch):
            texts = batch.column(2).to_pylist()
            for a, b in slices(texts):
                counts = np.minimum(gram_counts(texts[a:b]), 65535).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b], pa.array([c.tobytes() for c in counts], pa.binary())],
                    ["lang", "half", "counts"])
        return apply

    rows = map_texts(examples, [F.col("lang"), F.col("half"), F.col("text")],
                     "lang string, half bigint, counts binary", make).collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))  # the fit must not depend on partitions
    if not rows:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.ones(BUCKETS), np.zeros((0, SIZES)))
    counts = np.stack([np.frombuffer(r["counts"], "<u2") for r in rows]).astype(np.float32)
    langs, half = np.array([r["lang"] for r in rows]), np.array([r["half"] for r in rows])
    others = [_learn(counts[half != h], langs[half != h], centroids_per_language) for h in (0, 1)]
    model = _learn(counts, langs, centroids_per_language)
    return replace(model, lowest=_lowest(_own_cosines(examples, others).collect(), model.languages, known_rejected))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text", *,
                       min_cosine: float = 0.02) -> DataFrame:
    """The columns to keep, ``lang_pred``, ``score`` (cosine) and ``rejected`` for every row.

    A text is rejected when it is null, has no letter, or lies further from every
    centroid than known texts of its length do, as one in an unknown language
    does; ``min_cosine`` is the least for texts too short to tell.
    Rejected texts with letters still carry their nearest language. Every input
    row gives one row; whole texts are read. Without any learned language all
    texts are rejected.
    """
    names = list(keep)
    read = names if text_col in names else [*names, text_col]

    def make():
        def apply(batch: pa.RecordBatch):
            texts = batch.column(read.index(text_col)).to_pylist()
            for a, b in slices(texts, SLICE_CHARS // 2):
                langs, score, lowest = model.nearest(texts[a:b])
                far = score < np.maximum(lowest, min_cosine)
                rejected = [x == UNKNOWN or f for x, f in zip(langs, far.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(c[a:b] for c in batch.columns[:len(names)]), pa.array(langs, pa.string()),
                     pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                    [*names, "lang_pred", "score", "rejected"])
        return apply

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return map_texts(docs, [F.col(f"`{n}`") for n in read],
                     f"{fields}, lang_pred string, score double, rejected boolean", make)
