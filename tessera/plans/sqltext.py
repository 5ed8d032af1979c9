"""Building blocks for the expected-result SQL (DuckDB dialect) kept beside each
query: exact half-away-from-zero rounding written with integer arithmetic,
matching ``tessera.functions.numeric``."""


def ratio(num: str, den: str, scale: int, out: str, num_scale: int = 0) -> str:
    """``num / den`` rounded to ``scale`` places half away from zero, cast to
    ``out``; ``num`` and ``den`` may carry up to ``num_scale`` decimals."""
    f = 10 ** num_scale
    n = f"(({num}) * {f})::HUGEINT"
    d = f"(({den}) * {f})::HUGEINT"
    k = f"(sign({n}) * ((abs({n}) * {2 * 10 ** scale} + {d}) // (2 * {d})))"
    return f"CAST(CASE WHEN ({den}) <> 0 THEN {k}::DOUBLE / {10 ** scale} END AS {out})"


def mean(col: str, scale: int, out: str, num_scale: int = 2) -> str:
    """Rounded mean of an exact column, NULLs skipped."""
    return ratio(f"sum({col})", f"count({col})", scale, out, num_scale)


def delay_us(actual: str = "actual_departure", planned: str = "scheduled_departure") -> str:
    return f"(epoch_us({actual}) - epoch_us({planned}))"


def us_to_seconds(us: str) -> str:
    return f"CAST(CAST({us} AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6))"
