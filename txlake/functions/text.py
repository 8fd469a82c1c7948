"""Byte-to-text decoding, and one spelling for currencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode binary as UTF-8; invalid byte sequences become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def without_outer_space(text: Column | str) -> Column:
    """Text without white space at its ends, Unicode's kinds included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def currency_code(currency: Column | str) -> Column:
    """A currency as one spelling: upper case, no white space at its ends. Empty text stays a currency of its own."""
    return F.upper(without_outer_space(currency))
