"""Secrets in texts: sure patterns, and weak ones that complementary parts nearby confirm."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import map_texts
from postlens.llm.spans import Span, scan_texts

SURE_KINDS = ("assign", "access", "hex")
KINDS = (*SURE_KINDS, "linked_user", "linked_secret", "linked_endpoint")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# parts of a credential that say little alone
_USER = re.compile(r"(?<![A-Za-z0-9_])(?:user(?:name)?|login|account(?:_id)?|client_id)[\"']?\x20?[:=]\x20?[\"']?"
                   r"([A-Za-z0-9_.@-]{3,})", re.IGNORECASE | re.ASCII)
_KEY_LIKE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])")
_ENDPOINT = re.compile(r"(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|s3|amqp)://[^\s\"'<>]{3,}")


def _random_looking(word: str) -> bool:
    """Digits and letters mixed, and at least 3.5 bits a character."""
    if not (re.search(r"[0-9]", word) and re.search(r"[A-Za-z]", word)):
        return False
    counts, n = Counter(word).values(), len(word)
    return -sum(c / n * math.log2(c / n) for c in counts) >= 3.5


def _reach(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts in order, and the furthest end up to each."""
    found = sorted(s[1:3] for s in spans)
    return [a for a, _ in found], list(accumulate((b for _, b in found), max))


def _linked(text: str, sure: list[Span], scope: int) -> list[Span]:
    """Weak parts that lie within ``scope`` code points of an identifier and a secret.

    An interval join inside the text: identifiers, secrets and endpoints are
    spans on one line, and a weak part counts when both an identifier and a
    secret other than itself lie in its scope, however long they are.
    """
    users = [("linked_user", m.start(1), m.end(1), 0.6) for m in _USER.finditer(text)] if "=" in text or ":" in text else []
    names = _reach([s for s in sure if s[0] == "access"] + users)
    if not names[0]:
        return []
    taken = sorted((s[1], s[2]) for s in sure + users)
    starts = [t[0] for t in taken]

    def free(a: int, b: int) -> bool:
        i = bisect_left(starts, b)
        return i == 0 or max(t[1] for t in taken[max(0, i - 3):i]) <= a

    def near(spans: tuple[list[int], list[int]], a: int, b: int) -> bool:
        i = bisect_right(spans[0], b + scope)
        return i > 0 and spans[1][i - 1] >= a - scope

    keys = [("linked_secret", m.start(), m.end(), 0.7) for m in _KEY_LIKE.finditer(text)
            if near(names, *m.span()) and free(*m.span()) and _random_looking(m[0])]
    secrets = _reach([s for s in sure if s[0] != "access"] + keys)
    ends = [("linked_endpoint", m.start(), m.end(), 0.6) for m in _ENDPOINT.finditer(text)
            if near(names, *m.span()) and near(secrets, *m.span())] if "://" in text else []
    return keys + [s for s in users if near(secrets, s[1], s[2])] + ends


def find_secrets(text: str, scope: int = 300) -> list[Span]:
    """All spans of one text: sure ones, and weak parts whose counterparts lie within ``scope``."""
    sure: list[Span] = []
    if ":" in text or "=" in text:
        sure += [("assign", *m.span(), 0.9) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        sure += [("access", *m.span(), 0.95) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    sure += [("hex", *m.span(), 0.8) for m in _HEX.finditer(text)]
    return sure + _linked(text, sure, scope)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, scope: int = 300) -> DataFrame:
    """(id, found) for every row, over its whole text.

    Assignments, access identifiers and long hexadecimal strings are always
    reported. User names, random-looking strings and endpoints are reported
    (``linked_*``) only where an identifier and a secret lie within ``scope``
    code points. Null and empty texts have no spans; repeated rows and null ids
    keep their rows; other columns are not read.
    """
    return scan_texts(docs, id_col, text_col, KINDS, lambda text: find_secrets(text, scope))


def redact(text: str | None, mark: str = "[SECRET]", scope: int = 300) -> str | None:
    """The text with every span found replaced by a mark; spans that overlap get one."""
    kept, done = [], 0
    for _, a, b, _ in sorted(find_secrets(text, scope), key=lambda s: s[1:3]) if text else []:
        if a >= done:
            kept += [text[done:a], mark]
        done = max(done, b)
    return "".join([*kept, text[done:]]) if kept else text


def redact_secrets(docs: DataFrame, text_col: str = "text", *, scope: int = 300) -> DataFrame:
    """All rows and columns, with the spans that ``scan_secrets`` reports replaced in the texts."""
    at = docs.columns.index(text_col)

    def make():
        def apply(batch: pa.RecordBatch):
            clean = pa.array([redact(t.as_py(), scope=scope) for t in batch.column(at)], pa.string())
            yield batch.set_column(at, batch.schema.field(at).name, clean)
        return apply

    return map_texts(docs, [F.col(f"`{c}`") for c in docs.columns], docs.schema, make)
