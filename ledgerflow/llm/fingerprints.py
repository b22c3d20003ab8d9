"""Document fingerprints by winnowing, with column functions only.

Every run of ``width`` words is a gram with a hash. Of each window of ``window``
following grams the one with the smallest hash is chosen, the rightmost among
equals, and the chosen grams, each once and with its position, are the fingerprint.
Two texts that share a run of ``width + window - 1`` words share a whole window and
so at least one chosen gram; what is shorter than ``width`` words never matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Character ranges of scripts written without blanks; each such character is a word.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{A4CF}\x{20000}-\x{3FFFF}"
_BLANKS = r"[\x20\x09-\x0D]+"
_LAST = (1 << 31) - 1


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    unspaced = F.split(text, f"{_BLANKS}|(?<=[{UNSPACED}])|(?=[{UNSPACED}])")
    return F.array_remove(F.when(text.rlike(f"[{UNSPACED}]"), unspaced).otherwise(F.split(text, _BLANKS)), "")


def _least_of(values: Column, n: int, apart: int) -> Column:
    """The smallest of each value and the ``n - 1`` next ones that far apart."""
    return _bound(values, lambda values: F.transform(
        values, lambda value, at: F.least(value, *(F.get(values, at + k * apart) for k in range(1, n)))))


def _least(values: Column, window: int) -> Column:
    """The smallest of each ``window`` following values, the last windows cut short."""
    while window > 1:
        step = next((n for n in (4, 3, 2) if window % n == 0), window)
        window //= step
        values = _least_of(values, step, window)
    return values


def winnow(text: Column | str, width: int = 5, window: int = 8) -> Column:
    """The chosen grams in text order, each as one number: its hash, then its position
    counted down, so that the smallest number is the smallest hash and the rightmost
    of equals. See :func:`hashes` and :func:`positions`.

    A text of fewer than ``width`` words is one gram, and one with fewer grams than
    ``window`` one window; a null text or one without words has no grams."""
    text = F.col(text) if isinstance(text, str) else text

    def chosen(words: Column) -> Column:
        grams = F.transform(words, lambda word, at: F.shiftleft(
            F.hash(word, *(F.get(words, at + k) for k in range(1, width))).cast("long"), 32) + (_LAST - at))
        n_grams = F.greatest(F.size(words) - (width - 1), F.lit(1))
        full = F.slice(grams, F.lit(1), n_grams)
        return F.slice(_least(full, window), F.lit(1), F.greatest(n_grams - (window - 1), F.lit(1)))

    return F.array_distinct(_bound(_words(F.coalesce(text, F.lit(""))), chosen))


def hashes(chosen: Column | str) -> Column:
    return F.transform(chosen, lambda x: F.shiftright(x, 32).cast("int"))


def positions(chosen: Column | str) -> Column:
    """Where each gram starts, in words from 0."""
    return F.transform(chosen, lambda x: (_LAST - x.bitwiseAND(_LAST)).cast("int"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the different ``hashes`` of two fingerprints that both have: 1 for
    equal texts, also for two without words; 0 if only one has none."""
    both, any_of = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(any_of == 0, 1.0).otherwise(both / F.greatest(any_of, F.lit(1)))


def as_text(hashes: Column | str) -> Column:
    """The hashes as eight hexadecimal digits each, separated by blanks."""
    low = (1 << 32) - 1
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(low)), 8, "0")), " ")


def fingerprint_documents(docs: DataFrame, width: int = 5, window: int = 8, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``hashes`` and ``positions`` of the chosen grams (see
    :func:`winnow`), which replace existing columns of these names. All rows stay."""
    found = docs.withColumn("hashes", winnow(F.col(f"`{text}`"), width, window))
    return found.withColumns({"hashes": hashes("hashes"), "positions": positions("hashes")})
