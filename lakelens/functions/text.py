"""Text forms of values and exact percentages.

Every job that reports a value as text (frequent values, bounded value
lists, samples, pattern scans) goes through :func:`value_text`, so one
definition holds everywhere:

* strings as stored, integers in decimal, booleans ``true``/``false``;
* doubles as the shortest round-trip decimal with at least one fractional
  digit and never in exponent form (``61800.0``, ``10000000.0``), ``-0.0``
  written ``0.0``;
* timestamps as UTC wall-clock ``yyyy-MM-dd HH:mm:ss`` plus a fraction
  without trailing zeros when not whole seconds, whatever the session time
  zone is.

Percentages are rounded half up with integer arithmetic, so they do not
depend on floating-point ties.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    """Numeric for statistics: integers, decimals, floats and booleans (as 0/1)."""
    return isinstance(dtype, (T.NumericType, T.BooleanType))


def non_nan(col: Column, dtype: T.DataType) -> Column:
    """The column with NaN turned into null for floating types; others unchanged."""
    if is_floating(dtype):
        return F.when(~F.isnan(col), col)
    return col


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """True where the value is null, or NaN in a floating column."""
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def double_text(col: Column) -> Column:
    """Shortest round-trip decimal text of a double, ``-0.0`` as ``0.0``; NaN stays ``NaN``."""
    s = (col.cast("double") + F.lit(0.0)).cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    digits = F.concat(
        F.regexp_extract(s, pattern, 2),
        F.when(F.regexp_extract(s, pattern, 3) == "0", F.lit("")).otherwise(
            F.regexp_extract(s, pattern, 3)
        ),
    )
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    n_digits = F.length(digits)
    int_len = exp + 1
    pos_int = F.when(n_digits <= int_len, F.rpad(digits, int_len, "0")).otherwise(
        F.substring(digits, F.lit(1), int_len)
    )
    pos_frac = F.when(n_digits <= int_len, F.lit("0")).otherwise(
        F.substring(digits, int_len + 1, n_digits)
    )
    neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    body = F.when(exp >= 0, F.concat(pos_int, F.lit("."), pos_frac)).otherwise(neg)
    return F.when(s.rlike(pattern), F.concat(F.regexp_extract(s, pattern, 1), body)).otherwise(s)


def utc_wall_clock(col: Column) -> Column:
    """A timestamp as a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))


def timestamp_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus a fraction without trailing zeros."""
    return utc_wall_clock(col).cast("string")


def value_text(col: Column, dtype: T.DataType) -> Column:
    """The text form of a value of the given type (see module docstring)."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, FLOATING_TYPES):
        return double_text(col)
    if isinstance(dtype, T.TimestampType):
        return timestamp_text(col)
    if isinstance(dtype, T.MapType):
        return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(col))))
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(col)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    return col.cast("string")


def comparable(col: Column, dtype: T.DataType) -> Column:
    """A form of the value that groups and sorts like the value itself.

    NaN becomes null, ``-0.0`` becomes ``0.0`` and a map becomes its entries
    sorted by key (maps cannot be grouped in Spark; the sorted entries are
    equal exactly when the maps are).
    """
    if is_floating(dtype):
        return F.when(~F.isnan(col), col + F.lit(0.0))
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(col))
    return col


def idiv(a: Column, b: Column) -> Column:
    """Integer division rounding toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pct_half_up(n: Column | str, total: Column | str) -> Column:
    """``100 * n / total`` rounded half up to 2 decimals, exactly; 0.0 when total is 0.

    Given column names, the expression is built as one SQL expression.
    """
    if isinstance(n, str) and isinstance(total, str):
        a, t = _sql_name(n), _sql_name(total)
        return F.expr(
            f"CASE WHEN CAST({t} AS BIGINT) = 0 THEN 0.0D "
            f"ELSE (CAST({a} AS BIGINT) * 20000 + CAST({t} AS BIGINT)) div (CAST({t} AS BIGINT) * 2) / 100.0D END"
        )
    n = n.cast("long")
    total = total.cast("long")
    hundredths = idiv(n * F.lit(20000) + total, total * F.lit(2))
    return F.when(total == 0, F.lit(0.0)).otherwise(hundredths / F.lit(100.0))


def ratio_half_up(num: Column, den: Column, scale: int = 100) -> Column:
    """``num / den`` rounded half up to ``1/scale``, for non-negative integers; 0.0 when den is 0."""
    num = num.cast("long")
    den = den.cast("long")
    units = idiv(num * F.lit(2 * scale) + den, den * F.lit(2))
    return F.when(den == 0, F.lit(0.0)).otherwise(units / F.lit(float(scale)))


def ascii_lower(col: Column) -> Column:
    """The text with A-Z in lower case and every other character as it stands."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC (``'2026-01-01'`` or ``'2026-01-01 12:00:00'``)."""
    stamp = text if " " in text or "T" in text else text + " 00:00:00"
    return F.lit(stamp.replace(" ", "T") + "Z").cast("timestamp")
