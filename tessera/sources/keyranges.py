"""Ranges over text keys that hold about the same number of rows, so that a
table with such a key can be read in parallel parts.

Borders are quantiles of a random sample of the keys. The parts they cut are
counted exactly where the counts are wanted. Every key lies in exactly one
range, also keys beyond the smallest and largest of the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_RANGE = 1000  # keeps the error of a range's share at about 3 percent


def range_borders(df: DataFrame, key: str, parts: int) -> list[str]:
    """The first key of each range but the lowest, ascending.

    There are at most ``parts`` ranges: one if there are fewer than 4 rows for
    each, and fewer if one key holds more rows than a range should. The driver
    receives about 1000 keys a range.
    """
    keys = df.where(F.col(key).isNotNull()).select(key)
    rows = keys.count()
    if rows < 4 * parts:
        return []
    wanted = SAMPLE_PER_RANGE * parts
    some = keys if rows <= wanted else keys.sample(wanted / rows, seed=1)
    found = sorted(r[0] for r in some.collect())
    cuts = {found[i * len(found) // parts] for i in range(1, parts)} if found else set()
    return sorted(cuts - set(found[:1]))


def key_ranges(df: DataFrame, key: str, parts: int = 16) -> DataFrame:
    """``range_no`` from 1, ``lower_key`` and ``upper_key`` (the smallest and
    largest key in the range), ``row_count`` and ``row_share``. Rows without a
    key lie in no range; keys compare by code point."""
    borders = F.array(*map(F.lit, range_borders(df, key, parts))).cast("array<string>")
    keys = df.where(F.col(key).isNotNull()).select(key)
    counted = keys.groupBy((F.size(F.filter(borders, lambda b: b <= F.col(key))) + 1).alias("range_no")).agg(
        F.min(key).alias("lower_key"), F.max(key).alias("upper_key"), F.count("*").alias("row_count"))
    total = keys.agg(F.count("*")).scalar()
    return counted.select("range_no", "lower_key", "upper_key", "row_count", (F.col("row_count") / total).alias("row_share"))


def range_predicates(borders: list[str], column: str, collation: str | None = None) -> list[str]:
    """One SQL condition for each range between ``borders``. Together they
    select every row once; rows without a key go with the first.

    A database that doesn't compare text by code point needs the name of a
    ``collation`` that does, such as ``"C"`` for PostgreSQL.
    """
    name = f'{column} COLLATE "{collation}"' if collation else column
    quoted = ["'" + b.replace("'", "''") + "'" for b in borders]
    if not quoted:
        return ["1 = 1"]
    between = [f"{name} >= {a} AND {name} < {b}" for a, b in zip(quoted, quoted[1:])]
    return [f"{name} < {quoted[0]} OR {column} IS NULL", *between, f"{name} >= {quoted[-1]}"]
