"""Column expressions for parsing and rounding numbers.

Every helper returns a ``Column`` built from native Spark functions, so the
work stays inside whole-stage code generation. ANSI mode is assumed to be on:
casts and divisions use their ``try_`` forms so dirty input becomes null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Letters of numbers that Spark's cast takes but that aren't decimal: type suffixes as in 12d, and hexadecimal ones.
OTHER_FORMS = "dDfFxXpP"


def parse_decimal(c: str | Column) -> Column:
    """Text to double; blank, unparseable, NaN and infinite values become null."""
    v = F.translate(_col(c), OTHER_FORMS, "_" * len(OTHER_FORMS)).try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_decimal_sql(name: str, is_text: bool = True) -> str:
    """SQL text of ``parse_decimal`` over column ``name`` (one expression object per column); numbers aren't parsed again."""
    v = (f"try_cast(translate(`{name}`, '{OTHER_FORMS}', '{'_' * len(OTHER_FORMS)}') AS DOUBLE)" if is_text
         else f"CAST(`{name}` AS DOUBLE)")
    return f"CASE WHEN abs({v}) < CAST('Infinity' AS DOUBLE) THEN {v} END"


def parse_count_sql(name: str, is_text: bool = True) -> str:
    """SQL text of the integer part of ``parse_decimal`` (the cast truncates toward zero)."""
    return f"try_cast({parse_decimal_sql(name, is_text)} AS BIGINT)"


def round_half_up(v: Column, digits: int) -> Column:
    """Round half away from zero for non-negative values: floor(x * 10^d + 0.5) / 10^d.

    Spark's ``round`` on doubles and DuckDB's disagree on values such as 1.005;
    writing the operation out keeps both sides bit-identical.
    """
    scale = float(10 ** digits)
    return F.floor(v * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, digits: int | None = 2) -> Column:
    """100 * num / den for whole numbers, rounded half up, null on a zero denominator."""
    if digits is None:
        return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))
    # Half a unit is added before dividing, so an exact half never falls short of the next unit.
    scale = 10 ** digits
    return F.floor(F.try_divide(F.lit(200 * scale) * num + den, F.lit(2) * den)) / F.lit(float(scale))
