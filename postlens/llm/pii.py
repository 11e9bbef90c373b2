"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from postlens.llm.spans import Span, scan_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
#: Words that make a finding of a kind likelier when they stand near it.
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "payment", "pay"), "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer", "konto"),
    "national_id": ("ssn", "social", "security", "identity", "tax"),
}
_NEAR = {k: re.compile(rf"(?<![^\W\d_])(?:{'|'.join(words)})", re.IGNORECASE) for k, words in CONTEXT.items()}
#: Score of a kind without context; kinds beyond the base ones are reported from ``MIN_SCORE`` on.
PRIOR = {"email": 0.8, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.4}
MIN_SCORE = 0.6


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the two check digits of an account number hold."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    """Leftmost addresses that don't overlap, in time linear in the text, whatever it holds."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def _ibans(text: str):
    """Account numbers whose check digits hold, without words that follow them and look like more groups."""
    found = _IBAN.search(text)
    while found:
        start, end = found.span()
        while end - start >= 15 and not mod97(text[start:end].replace(" ", "")):
            end = text.rfind(" ", start, end)
        if end - start >= 15:
            yield start, end
        found = _IBAN.search(text, max(end, start + 4))


def _digits(s: str) -> str:
    return re.sub(r"[^0-9]", "", s)


def find_personal_data(text: str, window: int = 60) -> list[Span]:
    """All spans of one text; ``window`` is how many code points either side count as context."""
    found = [("email", *span) for span in _emails(text)]
    if re.search(r"[0-9]", text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text)
                  if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
        found += [("iban", *span) for span in _ibans(text)]
        found += [("national_id", *m.span()) for m in _NATIONAL.finditer(text)]
    scored = []
    for kind, a, b in found:
        around = f"{text[max(0, a - window):a]} {text[b:b + window]}"
        score = min(1.0, PRIOR[kind] + 0.2 * bool(_NEAR[kind].search(around)))
        if kind in BASE_KINDS or score >= MIN_SCORE:
            scored.append((kind, a, b, score))
    return scored


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, found) for every row, over its whole text.

    Card numbers must pass Luhn, account numbers mod-97, addresses their ranges.
    Context words near a span raise its score; national ids need them to be
    reported at all. Null and empty texts have no spans; repeated rows and null
    ids keep their rows; other columns are not read.
    """
    return scan_texts(docs, id_col, text_col, KINDS, find_personal_data)
