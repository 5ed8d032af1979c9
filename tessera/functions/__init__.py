"""Column helpers built from Spark built-ins (they stay in generated code)."""

from tessera.functions.numeric import (
    percent, round_ratio, rounded_mean, round_half_up)
from tessera.functions.text import (
    email_domain, format_line, int_array, array_mean, split_field, json_field, decode_json,
    encode_json)
from tessera.functions.dates import (
    month_of, weekday0, yyyymm, delay_seconds, delay_minutes, parse_ts, format_ts)
from tessera.functions.binning import band, cut
