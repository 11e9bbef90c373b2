"""Token ids and decoded texts against the tokenizer library itself."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlens.llm import jobs
from postlens.llm.bpe import FragmentTokenizer, decode_ids, encode_texts
from tests.llm.rows import ODD_TEXTS, documents, invented

SIGNS = "abcXYZ'’sstdmrelv09½²ⅧÅY̊é́日本 \t\n \u0085\x1c!?.,<|>ΣΑΣ‍👍🏽İß"
MARKS = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "it's", "W̊", "=≠"]


def library_ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_librarys_on_random_strings():
    definition, rng = jobs.read_tokenizer(), random.Random(7)
    own, library = FragmentTokenizer(definition), Tokenizer.from_str(definition)
    for _ in range(5000):
        text = "".join(rng.choice(SIGNS) if rng.random() < 0.95 else rng.choice(MARKS) for _ in range(rng.randrange(30)))
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(library, text), repr(text)


def test_words_are_cut_only_where_no_token_reaches_across():
    own = FragmentTokenizer(jobs.read_tokenizer())
    parts = own.fragments("strengthqzxjqth")
    assert "".join(parts) == "strengthqzxjqth" and len(parts) > 1
    assert all(own.fragments(part) == [part] for part in parts)


def test_a_vocabulary_with_case_or_spaces_is_refused():
    with pytest.raises(ValueError, match="ignore case"):
        FragmentTokenizer(jobs.read_tokenizer(name="byte_bpe_50k.json"))


def test_odd_rows_repeated_ids_and_other_columns(spark):
    definition = jobs.read_tokenizer()
    library = Tokenizer.from_str(definition)
    texts = [*ODD_TEXTS, invented(random.Random(3), 30000), "x" * 200000]
    docs = documents(spark, texts, extra=[(None, "no id"), (1, "id again")])
    rows = decode_ids(encode_texts(docs, definition), definition).collect()
    expected = sorted((str(i), library_ids(library, t)) for i, t in [*enumerate(texts), (None, "no id"), (1, "id again")])
    assert sorted((str(r.id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected
    assert all(r.n_tokens * 4 == len(r.ids) for r in rows)
    assert decode_ids(encode_texts(docs.limit(0), definition), definition).count() == 0


def test_document_digests(spark, tmp_path):
    texts = ["Hello, world", None, "Ünï çödé"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_str(jobs.read_tokenizer())
    expected = []
    for i, text in enumerate(texts):
        ids = library_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, jobs.encoded_documents(spark, str(tmp_path)).collect())) == expected
