"""Text helpers: white-space stripping, strict integers and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_int(c: Column | str) -> Column:
    """Text to int: surrounding white space ignored, optional sign, decimal
    digits only; null for anything else or outside the 32-bit range."""
    s = strip_ws(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def concat_label(*parts: Column | str, sep: str = " - ") -> Column:
    """Join parts with ``sep``, rendering a null part as empty text, so a
    missing municipality still yields ``"SP - "``."""
    return F.concat_ws(sep, *[F.coalesce(_col(p), F.lit("")) for p in parts])
