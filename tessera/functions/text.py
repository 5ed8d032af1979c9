"""String, array and JSON Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(col) -> Column:
    """Second ``@``-separated piece, case kept; NULL without ``@``."""
    return F.get(F.split(_col(col), "@"), 1)


def split_field(col, sep: str, index: int) -> Column:
    """Field ``index`` (0-based) of ``col`` split on the literal ``sep``;
    NULL when the line has fewer fields."""
    import re
    return F.get(F.split(_col(col), re.escape(sep)), index)


def format_line(template: str, *cols) -> Column:
    """printf-style report line (``format_string``)."""
    return F.format_string(template, *[_col(c) for c in cols])


def int_array(col, sep: str = " ") -> Column:
    """Separated integers -> ``array<int>``; blank pieces are skipped."""
    import re
    pieces = F.split(F.trim(_col(col)), re.escape(sep) + "+")
    return F.transform(F.filter(pieces, lambda x: x != ""), lambda x: x.cast("int"))


def array_mean(col) -> Column:
    """Mean of a numeric array as a double; 0 for an empty array."""
    arr = _col(col)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(arr) > 0, total / F.size(arr)).otherwise(F.lit(0.0))


def json_field(col, field: str) -> Column:
    """Top-level string field of JSON text; NULL when absent or unparsable."""
    return F.get_json_object(_col(col), f"$.{field}")


def is_json(col) -> Column:
    """Whether the whole text is one JSON value. Parsers ignore what follows a
    value; but inside an array and inside an object, it breaks one of the two."""
    c = _col(col)
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()


def decode_json(col, schema) -> Column:
    """UTF-8 JSON text or bytes -> record typed by ``schema``; malformed
    input gives NULL fields (see the sensor decoder for exact checks)."""
    c = _col(col)
    return F.from_json(c.cast("string"), schema)


def encode_json(*cols) -> Column:
    """Columns -> one JSON object text."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))
