"""Money text to exact decimals.

Two notations occur: Brazilian (``1.234,56``: dots group thousands, the comma
marks decimals) and plain (``1234.56``). Both are validated by pattern before
the cast, so exponents, currency symbols or stray separators give null instead
of a wrong number, and the cast itself rounds half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col, strip_ws

PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_plain_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text (optional sign, ``.`` as decimal mark) to
    ``decimal(precision, scale)``, rounded half up; null when the text is not
    such a number or the rounded value does not fit."""
    s = strip_ws(c)
    # A wide decimal keeps every integer digit so the range check below is exact.
    wide = s.try_cast(f"decimal(38,{scale})")
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal(38,{scale})")
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN) & (F.abs(wide) < limit),
                  wide.cast(f"decimal({precision},{scale})"))


def parse_locale_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Brazilian money text to decimal: every ``.`` is deleted and every ``,``
    becomes the decimal mark, so ``1.234,56`` is 1234.56 and ``12.5`` is 125."""
    return parse_plain_money(F.translate(_col(c), ",.", "."), precision, scale)
