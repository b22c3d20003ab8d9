"""Column expressions. Every function returns a native Spark ``Column`` so it
stays inside whole-stage code generation; none evaluates Python per row."""

from ledgerflow.functions.dates import (format_event_time, parse_day_first_date,
                                        parse_event_time, utc_day, utc_hour)
from ledgerflow.functions.messages import (decode_payload, encode_json, json_elements,
                                           json_string, only_object, parse_json,
                                           truncate_decimals)
from ledgerflow.functions.money import parse_locale_money, parse_plain_money
from ledgerflow.functions.text import concat_label, parse_int, strip_ws

__all__ = [
    "concat_label", "decode_payload", "encode_json",
    "format_event_time", "json_elements", "json_string", "only_object", "parse_day_first_date",
    "parse_event_time", "parse_int", "parse_json", "parse_locale_money", "parse_plain_money",
    "strip_ws", "truncate_decimals", "utc_day", "utc_hour",
]
