"""Personal-data detection as column expressions: name fragments and value patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions.patterns import (
    PATTERN_PREFILTER,
    PATTERN_REQUIRES,
    SENSITIVE_NAME_FRAGMENTS,
    SENSITIVE_VALUE_PATTERNS,
    java_ascii,
)
from lakelens.functions.text import FLOATING_TYPES, INTEGRAL_TYPES

JAVA_PATTERNS = {name: java_ascii(p) for name, p in SENSITIVE_VALUE_PATTERNS.items()}


def name_fragments(column_name: str) -> list[str]:
    """Fragments of the fixed list found in the column name (lower-cased, '_' and '-' removed), sorted."""
    norm = column_name.lower().replace("_", "").replace("-", "")
    return sorted(f for f in SENSITIVE_NAME_FRAGMENTS if f.replace("_", "") in norm)


def value_tested(dtype: T.DataType) -> bool:
    """Columns whose values are scanned: strings, numbers, dates and timestamps."""
    return isinstance(dtype, (T.StringType, T.TimestampType, T.DateType, T.DecimalType) + INTEGRAL_TYPES + FLOATING_TYPES)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _raw(text: str) -> str:
    if "'" in text:
        raise ValueError("patterns must not contain a single quote")
    return f"r'{text}'"


def pattern_hit_sql(column: str, name: str) -> str:
    """SQL condition: column ``column`` holds a match of pattern ``name``.

    Cheap necessary conditions (a literal the match must contain, or a simple
    regular expression it must match) come first, so most values skip the
    full pattern. One SQL expression per test keeps plans small to build.
    """
    c = _quote(column)
    parts = []
    needs = PATTERN_REQUIRES.get(name)
    if needs:
        parts.append("(" + " OR ".join(f"contains({c}, {_raw(x)})" for x in needs) + ")")
    if name in PATTERN_PREFILTER:
        parts.append(f"({c} RLIKE {_raw(PATTERN_PREFILTER[name])})")
    parts.append(f"({c} RLIKE {_raw(JAVA_PATTERNS[name])})")
    return "(" + " AND ".join(parts) + ")"


def pattern_hit(column: str, name: str) -> Column:
    """Boolean column: column ``column`` holds a match of pattern ``name``."""
    return F.expr(pattern_hit_sql(column, name))


def pattern_hits(column: str) -> dict[str, Column]:
    """For each pattern name, a boolean column: column ``column`` holds a match."""
    return {name: pattern_hit(column, name) for name in JAVA_PATTERNS}


def any_pattern(column: str) -> Column:
    """Boolean column: column ``column`` holds a match of any pattern."""
    return F.expr("(" + " OR ".join(pattern_hit_sql(column, n) for n in JAVA_PATTERNS) + ")")
