"""Packing of tokenised documents into sequences by a configuration linear program."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.batches import map_texts, slices
from postlens.llm.bpe import plain_words
from postlens.session import materialize

END_OF_TEXT = 0
#: Words whose ids a Python worker remembers before it starts anew (about 200 bytes each).
KNOWN_WORDS = 600_000


class _Codes(dict):
    """Numbers words from 0 as they are first asked for; ``new`` gathers them."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code


class WordTokenizer:
    """Ids of whole texts, from ids remembered by word.

    The vocabulary ignores case and white space and never joins what white space
    parts, so a text's ids are those of its words in a row. Words are parted from
    the signs beside them first, which leaves far fewer different ones.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self._known = _Codes()
        self._ids, self._used = np.empty(1 << 20, np.uint32), 0
        self._first, self._length = np.empty(1 << 18, np.int64), np.empty(1 << 18, np.int64)

    def _learn(self) -> None:
        words, self._known.new = self._known.new, []
        found = [e.ids for e in self._tokenizer.encode_batch_fast(
            [w.decode("utf-8", "surrogatepass") for w in words], add_special_tokens=False)]
        lengths, at = np.fromiter(map(len, found), np.int64, len(found)), len(self._known) - len(words)
        total = int(lengths.sum())
        while len(self._ids) < self._used + total:
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while len(self._first) < at + len(words):
            self._first = np.concatenate([self._first, np.empty_like(self._first)])
            self._length = np.concatenate([self._length, np.empty_like(self._length)])
        self._ids[self._used:self._used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        self._length[at:at + len(words)] = lengths
        self._first[at:at + len(words)] = self._used + np.cumsum(lengths) - lengths
        self._used += total

    def _words(self, text: bytes) -> list[bytes]:
        if any(token in text for token in self._special):
            return text.split()
        return plain_words(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > KNOWN_WORDS:
            self._clear()
        words, ends = [], []
        for text in texts:
            words += self._words((text or "").encode("utf-8", "surrogatepass"))
            ends.append(len(words))
        codes = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        if self._known.new:
            self._learn()
        lengths = self._length[codes]
        after = np.cumsum(lengths)
        ids = self._ids[np.repeat(self._first[codes] - after + lengths, lengths) + np.arange(int(lengths.sum()))]
        cuts = np.r_[0, after][ends]
        return np.split(ids, cuts[:-1]) if texts else []


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", *,
                 max_tokens: int = 2048) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every row's pieces; each text ends with one id 0."""

    def make():
        tokenizer = _tokenizer(definition)

        def apply(batch: pa.RecordBatch):
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                rows, pieces, starts, lengths, sums = [], [], [], [], []
                for i, ids in enumerate(tokenizer.encode(texts[a:b]), a):
                    ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), max_tokens)):
                        part = ids[start:start + max_tokens]
                        rows.append(i)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(len(part))
                        sums.append(zlib.crc32(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["id", "piece", "start", "length", "ids_crc32"])
        return apply

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [F.col(id_col).alias("id"), F.col(text_col).alias("text")],
                     f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint", make)


#: A way to fill sequences: how many of them, and the lengths in each, longest first.
Configuration = tuple[int, dict[int, int]]


def _best_pattern(price: np.ndarray, most: np.ndarray, capacity: int) -> dict[int, int]:
    """Knapsack by dynamic programming: the lengths of the highest total price that fit.

    ``price`` and ``most`` (items left) are indexed by length.
    """
    lengths = np.flatnonzero(most)[::-1]
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    worth = price[lengths]
    for room in range(1, capacity + 1):
        fits = np.searchsorted(-lengths, -room)
        if fits < len(lengths):
            sums = worth[fits:] + value[room - lengths[fits:]]
            best = int(sums.argmax())
            if sums[best] > value[room - 1]:
                value[room], last[room] = sums[best], lengths[fits + best]
                continue
        value[room] = value[room - 1]
    pattern, room = {}, capacity
    while room > 0:
        length = int(last[room])
        if length == 0:
            room -= 1
            continue
        if pattern.get(length, 0) < most[length]:
            pattern[length] = pattern.get(length, 0) + 1
        room -= length
    return pattern


def _fill(left: np.ndarray, capacity: int) -> dict[int, int]:
    """A sequence of the longest item left and those that fill the rest of it best, long ones first."""
    lengths = np.flatnonzero(left)[::-1].tolist()
    first, room = lengths[0], capacity - lengths[0]
    sums, steps = 1, []  # bit n: items of length n in all fit together
    within = (1 << room + 1) - 1
    for length in lengths:
        for _ in range(min(int(left[length]) - (length == first), room // length)):
            if sums >> room & 1 or (more := (sums | sums << length) & within) == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room & 1:
            break
    pattern, filled = {first: 1}, sums.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> filled & 1:
            pattern[length] = pattern.get(length, 0) + 1
            filled -= length
    return pattern


def configurations(histogram: dict[int, int], capacity: int = 2048, rounds: int = 250) -> list[Configuration]:
    """Sequences to build for a histogram of lengths, as few as the program finds.

    The configuration linear program asks for the fewest patterns that cover all
    items. Multiplicative weights solve it: each round prices the lengths, a
    knapsack finds the pattern of the highest price, and covered lengths get
    cheaper. Shares are rounded down to whole sequences; of the items left over, the
    longest is put with those that fill its sequence best, until none is left. Where
    lengths are few or large, rounding can cost more than it brings, so filling alone is
    tried too.
    """
    return min((_configure(histogram, capacity, n) for n in (rounds, 0)), key=lambda found: sum(t for t, _ in found))


def _configure(histogram: dict[int, int], capacity: int, rounds: int) -> list[Configuration]:
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    out: list[Configuration] = []

    def use(pattern: dict[int, int], times: int) -> None:
        times = min(times, *(int(left[n]) // k for n, k in pattern.items()))
        if times > 0:
            out.append((times, dict(sorted(pattern.items(), reverse=True))))
            for n, k in pattern.items():
                left[n] -= times * k

    if left[capacity]:  # full on their own
        use({capacity: 1}, int(left[capacity]))
    tokens = int((left * np.arange(capacity + 1)).sum())
    if rounds and tokens:
        demand = np.maximum(left, 1).astype(float)
        weight = np.where(left > 0, np.arange(capacity + 1) / capacity, 0.0)  # a length's price starts as its size
        share = tokens / capacity / rounds  # sequences that a round's pattern stands for
        chosen: dict[tuple, float] = {}
        for _ in range(rounds):
            pattern = _best_pattern(weight, left, capacity)
            chosen[tuple(pattern.items())] = chosen.get(tuple(pattern.items()), 0) + share
            for n, k in pattern.items():
                weight[n] *= np.exp(-0.5 * min(1.0, share * k / demand[n]))
        for pattern, times in sorted(chosen.items(), key=lambda x: -x[1]):
            use(dict(pattern), int(times))
    while left.any():
        pattern = _fill(left, capacity)
        use(pattern, int(left.sum()))
    return out


def _slots(found: list[Configuration]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, rank after the last, first sequence, items a sequence, offset in it)."""
    rows, ranks, sequence = [], {}, 0
    for times, pattern in found:
        offset = 0
        for length, k in pattern.items():
            rank = ranks.get(length, 0)
            rows.append((length, rank, rank + times * k, sequence, k, offset))
            ranks[length] = rank + times * k
            offset += k * length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, *, max_tokens: int = 2048) -> DataFrame:
    """Give every piece (a row with ``length`` from 1 to ``max_tokens``) a ``sequence_id`` and ``offset``.

    Only the histogram of lengths, at most ``max_tokens`` numbers, reaches the
    driver. Pieces of a length are alike: each gets a rank among them, from its
    rank in its own partition and the partitions before, and the ranks are dealt
    to the places that the configurations hold. No rows give no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.withColumn("part", F.spark_partition_id())
                         .withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part", "length").orderBy("row")
    ranked = (pieces.withColumn("within", F.row_number().over(within) - 1).join(before, ["length", "part"])
              .withColumn("rank", F.col("within") + F.col("before")))
    table = pa.table({n: pa.array(c, pa.int64()) for n, c in zip(
        ("slot_length", "low", "high", "first_sequence", "each", "at"),
        zip(*_slots(configurations(histogram, max_tokens)), strict=True) if histogram else [[]] * 6, strict=True)})
    slots = spark.createDataFrame(table.to_pandas(), "slot_length bigint, low bigint, high bigint, "
                                  "first_sequence bigint, each bigint, at bigint")
    place = F.col("rank") - F.col("low")
    # one row for each length in a configuration: bounded by the sequence length, not by the data
    return (ranked.join(F.broadcast(slots), (ranked.length == slots.slot_length) & (ranked["rank"] >= slots.low)
                        & (ranked["rank"] < slots.high))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(place / F.col("each")).cast("bigint"))
            .withColumn("offset", F.col("at") + place % F.col("each") * F.col("length"))
            .drop("part", "row", "within", "before", "rank", *slots.columns))


def pack_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", *,
                   max_tokens: int = 2048) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) of every row's pieces.

    ``definition`` is the JSON of a word-level tokenizer. Null and empty texts
    are one end-of-text id. Only texts longer than a sequence are cut. Repeated
    rows are packed as often as they occur. Other columns are not read.
    """
    return pack_pieces(token_pieces(docs, definition, id_col, text_col, max_tokens=max_tokens), max_tokens=max_tokens)
