"""Text expressions: missing-value tokens and category standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV export uses for a missing value; a field equal to one of these,
# as a whole and case-sensitively, is read as NULL.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Cased letters: lower, upper and title case in Unicode.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# A run of cased letters, or a run of anything else.
_PIECES = f"[{_CASED}]+|[^{_CASED}]+"
# White space as stripped from both ends: Unicode White_Space and the separators 0x1C-0x1F.
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$"


def null_if_missing(col: Column | str) -> Column:
    """NULL where the text is a missing-value token, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(MISSING_TOKENS), c)


def title_case(col: Column | str) -> Column:
    """Title case: a cased letter after a non-cased character (or at the start) is
    upper case, a cased letter after a cased letter lower case.

    Spark's ``initcap`` only starts words after spaces, which turns ``3d art`` into
    ``3d Art``; here every run of cased letters is capitalised on its own.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.regexp_extract_all(c, F.lit(_PIECES), 0)

    def capitalise(piece: Column) -> Column:
        first, rest = F.upper(F.substring(piece, 1, 1)), F.substring(piece, 2, 1 << 30)
        # the upper case of one letter may be two, of which only the first stays so
        head = F.regexp_extract(first, f"^[^{_CASED}]*[{_CASED}]?", 0)
        tail = F.substr(first, F.length(head) + 1)
        return F.when(F.length(first) == 1, F.concat(first, F.lower(rest))).otherwise(
            F.concat(head, F.lower(tail), F.lower(rest)))

    capitalised = F.transform(pieces, capitalise)
    return F.when(c.isNotNull(), F.array_join(capitalised, ""))


def strip_space(col: Column | str) -> Column:
    """Remove white space (tab, newline and no-break space included) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def standardize_text(col: Column | str) -> Column:
    """Title-case, then strip; inner spacing is kept and NULL stays NULL."""
    return strip_space(title_case(col))
