"""Toxicity scores from the nearest labelled examples, found in a block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import SLICE_CHARS, map_texts, slices
from postlens.llm.language import _GAPPED, sample_rows
from postlens.session import materialize

#: Lengths in bytes of the word beginnings that are terms; shorter words are terms as a whole.
PREFIXES = range(4, 9)
#: Examples in a block of the index, and neighbours that vote.
BLOCK, NEIGHBOURS = 256, 16
#: Terms in more than this share of the examples have whole rows instead of lists.
FREQUENT = 1 / 16
#: Texts whose neighbours are sought together.
TEXTS_AT_ONCE = 64
#: Cosines are compared in steps of about 1e-12; with an example's number they fit 64 bits.
COSINE_STEPS, MOST_EXAMPLES = 1 << 40, 1 << 20

#: What examples without any term weigh against the neighbours; one at a right angle weighs about 1.
FAR_VOTES = 3.0


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes of the texts, with gaps for all but letters, and each text's offset."""
    gap = b" " * PREFIXES[-1]
    parts = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    return (_GAPPED[np.frombuffer(b" " + gap.join([*parts, b""]), np.uint8)],
            np.cumsum([1, *(len(p) + len(gap) for p in parts)]))


def _terms(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and values (the bytes as one number) of short words, and of longer ones' beginnings by length."""
    for start in range(1, len(data), 4 * SLICE_CHARS):
        end = min(len(data), start + 4 * SLICE_CHARS)
        at = np.flatnonzero((data[start:end] != 32) & (data[start - 1:end - 1] == 32)) + start
        value = np.zeros(len(at), np.uint64)
        for i in range(PREFIXES[-1]):
            letter = data[at + i]
            inside = letter != 32
            if 0 < i < PREFIXES[0]:
                yield at[~inside], value[~inside]
            at, value = at[inside], value[inside] | letter[inside].astype(np.uint64) << np.uint64(8 * i)
            if i + 1 in PREFIXES:
                yield at, value


def _mark(terms: np.ndarray) -> np.ndarray:
    return (terms * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


class Postings:
    """The lists of all terms, and frequent terms as whole rows in blocks with their maxima."""

    def __init__(self, starts: np.ndarray, examples: np.ndarray, weights: np.ndarray, n_examples: int) -> None:
        self.width = -(-n_examples // BLOCK) * BLOCK
        self.examples, self.weights = examples, weights
        self._starts, self._sizes = starts[:-1].astype(np.int64), np.diff(starts)
        frequent = np.flatnonzero(self._sizes > FREQUENT * n_examples)
        self.row = np.full(len(self._sizes), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.whole = np.zeros((len(frequent), self.width))
        at = self._at(frequent)
        self.whole[np.repeat(np.arange(len(frequent)), self._sizes[frequent]), examples[at]] = weights[at]
        self.tops = self.whole.reshape(len(frequent), self.width // BLOCK, BLOCK).max(axis=2)

    def _at(self, terms: np.ndarray) -> np.ndarray:
        """Where the lists of the terms stand, one after the other."""
        sizes = self._sizes[terms]
        return np.repeat(self._starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def summed(self, text: np.ndarray, terms: np.ndarray, query: np.ndarray, n_texts: int) -> np.ndarray:
        """Products of ``n_texts`` queries with all examples, over the lists of the terms given."""
        at = self._at(terms)
        cell = np.repeat(text * self.width, self._sizes[terms]) + self.examples[at]
        products = np.repeat(query, self._sizes[terms]) * self.weights[at]
        return np.bincount(cell, products, n_texts * self.width).reshape(n_texts, self.width)


@dataclass
class ToxicityIndex:
    """TF-IDF vectors of labelled examples by term; terms that tell the labels apart weigh more."""

    terms: np.ndarray  # sorted
    idf: np.ndarray  # times the weight for telling the labels apart
    keys: list  # of the examples
    toxic: np.ndarray
    starts: np.ndarray  # of each term's list in the next two
    examples: np.ndarray
    often: np.ndarray  # how often the example has the term
    empty_rate: float = 0.0  # of toxic examples among those without any term
    calibration: tuple[float, float] = (1.0, 0.0)  # from vote shares to chances

    def __getstate__(self) -> dict:
        """Only the lists travel; each worker lays out the rest, which is far larger."""
        return {name: value for name, value in vars(self).items() if name not in ("postings", "seen")}

    @cached_property
    def seen(self) -> np.ndarray:
        seen = np.zeros(1 << 20, bool)
        seen[_mark(self.terms)] = True
        return seen

    @cached_property
    def postings(self) -> Postings:
        weight = (1 + np.log(self.often, dtype=float)) * np.repeat(self.idf, np.diff(self.starts))
        length = np.sqrt(np.bincount(self.examples, weight ** 2, len(self.keys)))
        return Postings(self.starts, self.examples, weight / length[self.examples], len(self.keys))

    def counts(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(terms, how often) of each text, for terms of the index."""
        data, offsets = _letters(texts)
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for at, value in _terms(data) if len(self.terms) else ():
            maybe = np.flatnonzero(self.seen[_mark(value)])
            at, value = at[maybe], value[maybe]
            term = np.minimum(np.searchsorted(self.terms, value), len(self.terms) - 1)
            known = self.terms[term] == value
            hits.append((np.searchsorted(offsets, at[known], "right") - 1, term[known]))
        text, term = map(np.concatenate, zip(*hits, strict=True))
        pairs, often = np.unique(text * len(self.terms) + term, return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(self.terms))
        return [(pairs[a:b] - i * len(self.terms), often[a:b]) for i, (a, b) in
                enumerate(zip(cuts[:-1], cuts[1:], strict=True))]

    def nearest(self, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of texts given as (terms, how often), nearest first, and their cosines.

        Blocks are read from the most to the least promising, each only for the texts whose
        neighbours it could still improve by its maxima. Cosines are exact to 12 digits, like
        ones go to the first example, and 0 stands for no neighbour.
        """
        n = len(found)
        text = np.repeat(np.arange(n), [len(terms) for terms, _ in found])
        terms, often = (np.concatenate(x) for x in zip(*found, strict=True))
        query = (1 + np.log(often)) * self.idf[terms]
        query /= np.sqrt(np.bincount(text, query ** 2, n))[text]
        lists, row = self.postings, self.postings.row[terms]
        rare = lists.summed(text[row < 0], terms[row < 0], query[row < 0], n)
        frequent = np.zeros((n, len(lists.whole)))
        frequent[text[row >= 0], row[row >= 0]] = query[row >= 0]
        allowed = rare.reshape(n, -1, BLOCK).max(axis=2) + frequent @ lists.tops + 1 / COSINE_STEPS
        best = np.zeros((n, NEIGHBOURS), np.int64)  # cosines in steps, then the example counted from the last
        for block in np.argsort(-allowed.max(axis=0), kind="stable"):
            able = np.flatnonzero(allowed[:, block] * COSINE_STEPS >= best.min(axis=1) // MOST_EXAMPLES)
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            cosine = rare[able, part] + frequent[able] @ lists.whole[:, part]
            ranked = (np.rint(cosine * COSINE_STEPS).astype(np.int64) * MOST_EXAMPLES
                      + np.arange(MOST_EXAMPLES - 1 - part.start, MOST_EXAMPLES - 1 - part.stop, -1))
            best[able] = np.partition(np.hstack([best[able], ranked]), -NEIGHBOURS, axis=1)[:, -NEIGHBOURS:]
        steps, example = np.divmod(np.sort(best, axis=1)[:, ::-1], MOST_EXAMPLES)
        return np.where(steps > 0, MOST_EXAMPLES - 1 - example, 0), steps / COSINE_STEPS

    def votes(self, found: list[tuple[np.ndarray, np.ndarray]], without: np.ndarray | None = None
              ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Share of toxic votes for each text, weighted by closeness, and the examples that voted.

        Texts without any term of the index get the rate of such examples; it
        also weighs in when all neighbours are far. ``without``: an example to leave out for each text.
        """
        shares, voters = np.full(len(found), self.empty_rate), [np.empty(0, np.int64)] * len(found)
        worded = np.array([i for i, (terms, _) in enumerate(found) if len(terms)], np.int64)
        for at in range(0, len(worded), TEXTS_AT_ONCE):
            some = worded[at:at + TEXTS_AT_ONCE]
            best, cosine = self.nearest([found[i] for i in some])
            votes = cosine > 0 if without is None else (cosine > 0) & (best != without[some, None])
            weight = votes / (1.05 - np.minimum(cosine, 1))
            shares[some] = (((weight * self.toxic[best]).sum(axis=1) + FAR_VOTES * self.empty_rate)
                            / (weight.sum(axis=1) + FAR_VOTES))
            for i, row, voted in zip(some, best, votes, strict=True):
                voters[i] = row[voted]
        return shares, voters

    def scores(self, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The chance that each text is toxic, and its nearest examples as evidence."""
        shares, voters = self.votes(found)
        return _chance(_log_odds(shares), *self.calibration), voters


def _log_odds(share: np.ndarray | float) -> np.ndarray | float:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _chance(odds: np.ndarray | float, slope: float, shift: float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(slope * odds + shift, -30, 30)))


def _calibrate(shares: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve from vote shares to chances (Newton's method, slope near 1 unless shown)."""
    x = np.c_[_log_odds(shares), np.ones(len(shares))]
    prior, beta = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(rounds):
        chance = _chance(x @ beta, 1.0, 0.0)
        slope = x.T @ (toxic - chance) - 0.1 * (beta - prior)
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        beta = beta + np.clip(step, -1, 1)
    return (float(beta[0]), float(beta[1])) if beta[0] > 0 else (1.0, 0.0)


def _term_counts(examples: DataFrame) -> DataFrame:
    """(term, toxic, clean): in how many examples of either label a term occurs."""

    def apply(batch: pa.RecordBatch):
        texts, toxic = batch.column(2).to_pylist(), batch.column(1).to_numpy() > 0
        for a, b in slices(texts):
            found = [np.unique(np.concatenate([np.empty(0, np.uint64), *(v for _, v in _terms(_letters([t])[0]))]))
                     for t in texts[a:b]]
            terms, at = np.unique(np.concatenate(found), return_inverse=True)
            hits = np.bincount(at, np.repeat(toxic[a:b], [len(f) for f in found]), len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(hits),
                                              pa.array(np.bincount(at, minlength=len(terms)) - hits)],
                                             ["term", "toxic", "clean"])

    counted = map_texts(examples, [F.col("key"), F.col("toxic"), F.col("text")],
                        "term bigint, toxic bigint, clean bigint", lambda: apply)
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxicity_index(labelled: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "toxic", *,
                       max_examples: int = 6000) -> ToxicityIndex:
    """Index at most about ``max_examples`` labelled texts by all their terms.

    Terms are the first four to eight bytes of lower-cased words, so inflected words share them,
    and shorter words. Each weighs more the more clearly the label depends on it (the logarithm of
    its chi-square), so topics don't outweigh insults. Rows with a null key or label teach
    nothing; null texts count as empty.
    """
    if max_examples > MOST_EXAMPLES // 2:
        raise ValueError(f"an index holds at most {MOST_EXAMPLES // 2} examples")
    rows = labelled.where(F.col(key).isNotNull() & F.col(label_col).isNotNull())
    examples = materialize(sample_rows(rows, key, max_examples).select(
        F.col(key).alias("key"), (F.col(label_col) > 0).cast("int").alias("toxic"), F.col(text_col).alias("text")))
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    counted = _term_counts(examples).toArrow()
    terms = counted["term"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, t, c = terms[order], *(counted[x].to_numpy()[order].astype(float) for x in ("toxic", "clean"))
    chi = (bad + good) * (t * good - c * bad) ** 2 / ((t + c) * (bad + good - t - c + 0.5) * max(1.0, bad * good))
    idf = (np.log((1 + bad + good) / (1 + t + c)) + 1) * (0.01 + np.log1p(chi))
    nothing = np.empty(0, np.int64)
    index = ToxicityIndex(terms, idf, [], np.empty(0), np.zeros(len(terms) + 1, np.int64), nothing, nothing)
    key_type = labelled.schema[key].dataType.simpleString()

    def vectors(batch: pa.RecordBatch):
        texts = batch.column(2).to_pylist()
        for a, b in slices(texts):
            found = index.counts(texts[a:b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], batch.column(1)[a:b],
                 pa.array([f[0].astype(np.int32).tobytes() for f in found], pa.binary()),
                 pa.array([f[1].astype(np.int32).tobytes() for f in found], pa.binary())], ["key", "toxic", "terms", "often"])

    rows = map_texts(examples, [F.col("key"), F.col("toxic"), F.col("text")],
                     f"key {key_type}, toxic int, terms binary, often binary", lambda: vectors).collect()
    empty = [r["toxic"] for r in rows if not r["terms"]]

    def place(row) -> tuple:  # like examples stand together, so that block maxima are tight
        held, often = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["often"], np.int32)
        return row["toxic"], int(held[((1 + np.log(often)) * idf[held]).argmax()]), str(row["key"]), row["terms"], row["often"]

    rows = sorted((r for r in rows if r["terms"]), key=place)
    found = [(np.frombuffer(r["terms"], np.int32), np.frombuffer(r["often"], np.int32)) for r in rows]
    held, often = (np.concatenate([np.empty(0, np.int32), *x]) for x in (zip(*found, strict=True) if found else ([], [])))
    order = np.argsort(held, kind="stable")
    example = np.repeat(np.arange(len(found), dtype=np.min_scalar_type(len(found))), [len(f[0]) for f in found])
    index = ToxicityIndex(terms, idf, [r["key"] for r in rows], np.array([r["toxic"] for r in rows], float),
                          np.r_[0, np.cumsum(np.bincount(held, minlength=len(terms)))].astype(np.int32), example[order],
                          often[order].astype(np.min_scalar_type(often.max(initial=0))),
                          (sum(empty) + bad / max(1.0, bad + good)) / (len(empty) + 1))
    # how each example is voted on by the others
    shares, _ = index.votes(found, np.arange(len(found)))
    index.calibration = _calibrate(np.r_[shares, np.full(len(empty), index.empty_rate)], np.r_[index.toxic, empty])
    return index


def score_toxicity(docs: DataFrame, index: ToxicityIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, evidence) for every row: the score from 0 to 1 and the nearest examples' keys.

    Whole texts are read. Null and empty texts, and texts without any term of
    the index, get the rate of toxic examples like them. Repeated rows and null
    ids keep their rows; other columns are not read.
    """

    def apply(batch: pa.RecordBatch):
        texts = batch.column(1).to_pylist()
        for a, b in slices(texts):
            scores, voters = index.scores(index.counts(texts[a:b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], pa.array(scores, pa.float64()),
                 pa.array([[str(index.keys[i]) for i in best[:3]] for best in voters], pa.list_(pa.string()))],
                ["id", "score", "evidence"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [F.col(id_col).alias("id"), F.col(text_col).alias("text")],
                     f"id {id_type}, score double, evidence array<string>", lambda: apply)
