"""Column expressions: JSON paths, casts, clocks and surrogate keys."""

from tickstar.functions.casts import (default_zero, is_numeric_text, nan_to_null, strict_integer,
                                      try_double, try_integer)
from tickstar.functions.json import (append_json_key, is_json_object, json_decode, json_encode,
                                     json_field, json_nested_field, json_string, leaf_text,
                                     nested_object_keys, object_keys, strip_line)
from tickstar.functions.keys import bar_key, company_key, surrogate_key
from tickstar.functions.time import (exchange_clock_text, exchange_date, iso_utc_text,
                                     key_timestamp_text, parse_event_time, read_time, wall_clock)

__all__ = [
    "append_json_key", "bar_key", "company_key", "default_zero", "exchange_clock_text",
    "exchange_date", "is_json_object", "is_numeric_text", "iso_utc_text", "json_decode",
    "json_encode", "json_field", "json_nested_field", "json_string", "key_timestamp_text",
    "leaf_text", "nan_to_null", "nested_object_keys", "object_keys", "parse_event_time",
    "read_time", "strict_integer", "strip_line", "surrogate_key", "try_double", "try_integer",
    "wall_clock",
]
