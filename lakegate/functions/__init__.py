"""Column-expression helpers shared by the operators. All run inside the JVM (no Python UDFs)."""

from lakegate.functions.json import (
    bind,
    json_kind,
    json_number,
    json_string,
    json_variant,
    parse_json_object,
)
from lakegate.functions.text import (
    decode_object_key,
    parse_decimal_text,
    parse_integer_text,
    text_length,
)
from lakegate.functions.time import age_days, utc_instant, whole_seconds_between
