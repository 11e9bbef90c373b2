"""Column expressions used across the jobs; each returns a ``pyspark.sql.Column``."""

from postlens.functions.dates import date_parts, parse_timestamp, year_month
from postlens.functions.numbers import guarded_divide, parse_number, total_engagement
from postlens.functions.text import MISSING_TOKENS, null_if_missing, standardize_text

__all__ = [
    "MISSING_TOKENS", "date_parts", "guarded_divide", "null_if_missing", "parse_number",
    "parse_timestamp", "standardize_text", "total_engagement", "year_month",
]
