"""Numeric expressions: parsing numeric text, guarded division, engagement totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer, decimal or exponent notation, nothing else (no hex, no type suffix, no words).
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(col: Column | str) -> Column:
    """Numeric text to double; any text that is not a plain number gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def guarded_divide(num: Column, den: Column) -> Column:
    """``num / den`` with floating-point rules for a zero divisor.

    x / 0 is +Infinity or -Infinity by the sign of x, 0 / 0 is NULL, and NULL in
    either operand gives NULL. ANSI mode would raise on ``/``; this never does.
    """
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0,
              F.when(num > 0, F.lit(float("inf")))
              .when(num < 0, F.lit(float("-inf"))))
        .otherwise(F.try_divide(num.cast("double"), den.cast("double")))
    )


def total_engagement(cols: Sequence[str] = ("likes", "comments", "shares", "saves")) -> Column:
    """Sum of the interaction counts; NULL when any of them is NULL."""
    expr = F.col(cols[0]).cast("double")
    for c in cols[1:]:
        expr = expr + F.col(c).cast("double")
    return expr
