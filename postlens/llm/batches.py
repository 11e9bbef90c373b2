"""Arrow batches of texts inside tasks, and vectorised hashes of their words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Characters of text that a task turns into arrays at a time; one longer text is taken alone.
SLICE_CHARS = 1 << 20
#: Bytes that separate words: space, tab, line breaks.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_BASE, _STEP_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def map_texts(df: DataFrame, columns: list[Column], schema: str | StructType,
              make: Callable[[], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]]) -> DataFrame:
    """Apply a function to Arrow batches of the selected columns; ``make`` runs once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            if batch.num_rows:
                yield from apply(batch)

    return df.select(*columns).mapInArrow(run, schema)


def slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that together hold about ``limit`` characters."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > first and size + n > limit:
            yield first, i
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, len(texts)


def fold(key: str) -> Column:
    """crc32 of the key as text, modulo 3; fold 1 is held out from all fits."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums of them behave like hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """64-bit hashes of the words in UTF-8 bytes, computed on whole arrays.

    A word's hash is a polynomial of its bytes modulo 2**64, read off a running
    sum, then scrambled. It depends on the word alone, so it is the same in
    every task.
    """

    def __init__(self) -> None:
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            inverse = np.uint64(pow(int(_WORD_BASE), -1, 1 << 64))
            self._powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _WORD_BASE)])
            self._inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse)])

    def _piece(self, data: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, ...]:
        edge = np.flatnonzero(np.diff(np.r_[True, space, True].view(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        self._grow(len(data))
        total = np.r_[np.uint64(0), np.cumsum(_BYTE_CODES[data] * self._powers[:len(data)])]
        return starts, ends, mix((total[ends] - total[starts]) * self._inverse[starts])

    def __call__(self, data: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, ...]:
        """Starts, ends and hashes of the words in ``data`` (bytes)."""
        found, at, step = [], 0, 4 * SLICE_CHARS
        while at < len(data):
            end = min(len(data), at + step)
            space = spaces[data[at:end]]
            if end < len(data) and not space[-1]:  # don't cut a word
                cut = np.flatnonzero(space)
                if len(cut) == 0:
                    step *= 2
                    continue
                end = at + int(cut[-1]) + 1
                space = space[:end - at]
            starts, ends, hashes = self._piece(data[at:end], space)
            found.append((starts + at, ends + at, hashes))
            at, step = end, 4 * SLICE_CHARS
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive values (empty when there are fewer)."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    done, length = None, 0
    part, size = hashes, 1
    while True:  # sums over 1, 2, 4 ... values, joined as the bits of n say
        if n & size:
            if done is None:
                done, length = part, size
            else:
                shift = np.uint64(pow(int(_STEP_BASE), size, 1 << 64))
                k = len(hashes) - length - size + 1
                done, length = done[:k] * shift + part[length:length + k], length + size
        if length == n:
            return mix(done[:len(hashes) - n + 1])
        shift = np.uint64(pow(int(_STEP_BASE), size, 1 << 64))
        part = part[:-size] * shift + part[size:]
        size *= 2


def document_words(texts: list[str | None], hasher: WordHasher) -> tuple[np.ndarray, ...]:
    """Word starts, ends and hashes of several texts as one array, and each text's first word.

    The last array has one entry more than there are texts. Starts and ends are
    byte offsets into the texts joined by one line break each.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts), np.uint8)
    offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
    starts, ends, hashes = hasher(data)
    return starts, ends, hashes, np.searchsorted(starts, offsets)
