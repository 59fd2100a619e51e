"""Lenient conversions of text fields to typed columns.

The service writes ids as quoted digits and leaves them empty when a visitor is
not logged in.  With ANSI casts an empty string raises, so empty text becomes
null first and anything unparsable becomes null rather than failing a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null; other values pass through."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def text_to(c: Column | str, dtype: str) -> Column:
    """Text to ``dtype``: empty or unparsable text gives null."""
    return blank_to_null(c).try_cast(dtype)


def text_to_int(c: Column | str) -> Column:
    return text_to(c, "int")


def text_to_double(c: Column | str) -> Column:
    return text_to(c, "double")


def scientific_to_long(c: Column | str) -> Column:
    """Numbers printed like ``1.79697E+12`` to a whole number (through double)."""
    return text_to(c, "double").cast("long")
