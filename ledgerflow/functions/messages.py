"""Message payloads: bytes to text, JSON to fixed-schema structs, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import _col

# Parse options: bare NaN/Infinity tokens are not JSON, so they do not parse.
JSON_READ_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def decode_payload(c: Column | str) -> Column:
    """Message bytes to UTF-8 text; null bytes stay null."""
    return _col(c).cast("string")


def parse_json(text: Column | str, schema: T.StructType) -> Column:
    """JSON text to a struct of ``schema``: names match case-sensitively, a
    missing or mistyped field is null in that field only and extra fields are
    ignored. Null if the text is not exactly one JSON object (junk, empty,
    truncated, an array, ``null``, or anything behind the object). Read string
    fields with :func:`json_string`."""
    return only_object(json_elements(text, schema))


def json_elements(text: Column | str, schema: T.StructType) -> Column:
    """The text's JSON objects, as an array, with an empty one behind them."""
    return F.from_json(F.concat(F.lit("["), _col(text), F.lit(",{}]")), T.ArrayType(schema), JSON_READ_OPTIONS)


def only_object(elements: Column | str) -> Column:
    """The object of :func:`json_elements` if the text holds that one alone, else null."""
    return F.get(elements, F.when(F.size(elements) == 2, F.lit(0)))


def json_string(text: Column | str, parsed: Column, name: str) -> Column:
    """String field ``name`` of :func:`parse_json`'s result for ``text``: a string
    or the text of a number; true, false, arrays and objects are null."""
    value = parsed.getField(name)
    # Parsing writes those as text. Only values that look like them are read again, with their types.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_col(text)), f"$.{name}", "variant"))
    doubtful = value.isin("true", "false") | value.startswith("[") | value.startswith("{")
    return F.when(doubtful, F.when(kind == "STRING", value)).otherwise(value)


def truncate_decimals(c: Column | str, places: int = 5) -> Column:
    """Cut a double toward zero at ``places`` decimals in binary arithmetic,
    as the producer does, so 0.29 becomes 0.28999. Values too large to have
    decimals stay as they are; NaN and infinities are null."""
    value, scale = _col(c), float(10 ** places)
    scaled = value * scale
    return (F.when(F.abs(scaled) < 2.0 ** 62, scaled.try_cast("long") / scale)
            .when(F.abs(value) < float("inf"), value))


def encode_json(*cols: Column | str) -> Column:
    """Encode columns as one JSON object in the given order, nulls written as
    JSON null."""
    return F.to_json(F.struct(*[_col(c) if not isinstance(c, str) else F.col(c) for c in cols]),
                     {"ignoreNullFields": "false"})
