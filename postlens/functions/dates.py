"""Date and time expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally a space or T and HH:mm:ss, optionally a dot and 1-6 fraction digits.
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def parse_timestamp(col: Column | str, fmt: str | None = None) -> Column:
    """Text to ``timestamp_ntz``; NULL when the text is not a real calendar time.

    Without ``fmt`` the accepted form is ISO-like (see ``_ISO_TIME``); date-only text
    means midnight and microseconds are kept. Impossible dates such as 2025-02-30
    give NULL. With ``fmt``, the text must match that Spark datetime pattern.
    """
    c = F.col(col) if isinstance(col, str) else col
    if fmt is not None:
        return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(c.rlike(_ISO_TIME), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def year_month(col: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def date_parts(col: Column | str) -> dict[str, Column]:
    """Year, month and day of month of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}
