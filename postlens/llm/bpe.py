"""BPE token ids of whole texts, encoded in fragments between certain cuts, and the texts of ids."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import map_texts, slices

#: Bytes of words and ids that a Python worker remembers before it starts anew.
REMEMBERED_BYTES = 100 << 20
#: What one remembered word costs beside its letters and ids (keys, objects, array entries).
WORD_BYTES = 150

_ASCII = np.arange(256)
_UPPER = (_ASCII >= 65) & (_ASCII <= 90)
_WORDLY = _UPPER | (_ASCII >= 97) & (_ASCII <= 122) | (_ASCII >= 48) & (_ASCII <= 57)
# 1: ASCII letters and digits; 2: ASCII signs but for the apostrophe, which may belong to a following letter
_KIND = np.where(_WORDLY, 1, np.where((_ASCII > 32) & (_ASCII < 127) & (_ASCII != 39), 2, 0)).astype(np.uint8)


def plain_words(data: bytes) -> list[bytes]:
    """Lower-case words without the signs beside them, of which far fewer are different.

    A letter before a non-ASCII character keeps its case, since an accent may join it.
    """
    raw = np.frombuffer(data, np.uint8)
    upper = _UPPER[raw]
    upper[:-1] &= raw[1:] < 128
    kind = _KIND[raw]
    return np.insert(raw + (upper.view(np.uint8) << 5), np.flatnonzero(kind[:-1] + kind[1:] == 3) + 1,
                     32).tobytes().split()


class _Encoded(dict):
    """The ids of words, each encoded when it is first asked for."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = self._encode(word)
        return ids


class FragmentTokenizer:
    """Encodes with a byte-level BPE vocabulary of the ``tokenizers`` library.

    Merges only ever build tokens of the vocabulary. Where two neighbouring bytes stand
    side by side in no token, no merge can reach across, so a word is cut there and the
    fragments are encoded on their own. Vocabularies that ignore case and white space and
    never join letters with signs are taken; their texts are cut into words first, and
    each different word is encoded once.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only BPE vocabularies that apply all merges, without subword prefixes, can be cut")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._tokenizer.normalizer is None or self._parts("Ab  1(\nc") != ["ab", "1", "(", "c"]:
            raise ValueError("the tokenizer must ignore case and white space and part letters from signs")
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self._inside = BPE(model["vocab"], merges)
        self._at_end = BPE(model["vocab"], merges, end_of_word_suffix=suffix) if suffix else self._inside
        bodies = (t[:-len(suffix)] if suffix and t != suffix and t.endswith(suffix) else t for t in model["vocab"])
        self._joined = {pair for t in bodies for pair in zip(t, t[1:])}
        self._special = {t.content.encode(): i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._any_special = re.compile(b"(" + b"|".join(map(re.escape, self._special)) + b")")
        self._clear()

    def _clear(self) -> None:
        self._words = _Encoded(self._word_ids)
        self._fragments: dict[tuple[str, bool], list[int]] = {}
        self._size = 0

    def _parts(self, text: str) -> list[str]:
        normal = self._tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def fragments(self, part: str) -> list[str]:
        """A pre-tokenized part, cut wherever no token of the vocabulary reaches across."""
        pairs = list(zip(part, part[1:]))
        if self._joined.issuperset(pairs):
            return [part]
        cuts = [0, *(i for i, pair in enumerate(pairs, 1) if pair not in self._joined), len(part)]
        return [part[a:b] for a, b in zip(cuts, cuts[1:])]

    def _fragment_ids(self, fragment: str, last: bool) -> list[int]:
        ids = self._fragments.get((fragment, last))
        if ids is None:
            ids = [t.id for t in (self._at_end if last else self._inside).tokenize(fragment)]
            self._fragments[fragment, last] = ids
            self._size += WORD_BYTES + len(fragment) + 36 * len(ids)
        return ids

    def _word_ids(self, word: bytes) -> bytes:
        ids: list[int] = []
        if word in self._special:
            ids.append(self._special[word])
        else:
            text = word.decode("utf-8")
            for part in [text] if word.isalpha() else self._parts(text):  # lower-case ASCII letters are one part
                *inner, last = self.fragments(part)
                for fragment in inner:
                    ids += self._fragment_ids(fragment, False)
                ids += self._fragment_ids(last, True)
        self._size += WORD_BYTES + len(word) + 4 * len(ids)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if self._size > REMEMBERED_BYTES:
            self._clear()
        data = (text or "").encode("utf-8", "replace")
        if any(token in data for token in self._special):
            words = [w for i, piece in enumerate(self._any_special.split(data))
                     for w in ([piece] if i % 2 else plain_words(piece))]
        else:
            words = plain_words(data)
        return b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> FragmentTokenizer:
    return FragmentTokenizer(definition)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids) for every row: ``ids`` are little-endian unsigned 32-bit integers.

    ``definition`` is the JSON of a tokenizer. Rows are independent of each other, so
    nothing is shuffled; ids may be null or repeated, and an empty table gives an empty
    one. Null and empty texts get no tokens. Other columns are not read.
    """

    def make():
        tokenizer = _tokenizer(definition)

        def apply(batch: pa.RecordBatch):
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                ids = [tokenizer.encode(t) for t in texts[a:b]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["id", "n_tokens", "ids"])
        return apply

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [F.col(id_col).alias("id"), F.col(text_col).alias("text")],
                     f"id {id_type}, n_tokens bigint, ids binary", make)


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the text that the library makes of all ids, special ones included."""

    def make():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)

        def apply(batch: pa.RecordBatch):
            ids = batch.column(2)
            for at in range(0, batch.num_rows, 64):
                texts = [tokenizer.decode(np.frombuffer(i.as_py(), "<u4").tolist(), skip_special_tokens=False)
                         for i in ids.slice(at, 64)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, 64).columns, pa.array(texts, pa.string())], ["id", "n_tokens", "ids", "decoded"])
        return apply

    id_type = encoded.schema["id"].dataType.simpleString()
    return map_texts(encoded, [F.col("id"), F.col("n_tokens"), F.col("ids")],
                     f"id {id_type}, n_tokens bigint, ids binary, decoded string", make)
