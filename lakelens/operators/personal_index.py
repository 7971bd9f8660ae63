"""An index from each piece of personal data to the records that hold it.

It answers a request to disclose or erase what is known about a person: one
look-up by phone number, email address or member number names every table,
column and record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions.detect import JAVA_PATTERNS, pattern_hit
from lakelens.functions.text import ascii_lower
from lakelens.operators.profile import col

#: Kinds of data written with or without separators: only their digits count.
DIGITS_ONLY = ("ssn", "phone", "mrn")


def same_form(pattern: str, value: Column) -> Column:
    """One spelling for values that mean the same: digits of numbers, emails in lower case, others as they stand."""
    if pattern in DIGITS_ONLY:
        return F.regexp_replace(value, "[^0-9]", "")
    return ascii_lower(value) if pattern == "email" else value


def personal_values(df: DataFrame, table_name: str, record_key: Column) -> DataFrame:
    """One row per pattern, value, column and record of a table, however often the value occurs there.

    All string columns are searched whole, each pattern on the unchanged value.
    Nulls hold nothing. Rows with the same ``record_key`` are one record.
    """
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns])
    none = F.array().cast("array<struct<pattern:string,personal_value:string>>")

    def found(name: str) -> Column:
        matches = F.regexp_extract_all("value", F.lit(JAVA_PATTERNS[name]), F.lit(0))
        rows = F.transform(matches, lambda m: F.struct(F.lit(name).alias("pattern"), same_form(name, m).alias("personal_value")))
        return F.when(pattern_hit("value", name), rows).otherwise(none)

    if not columns:
        cells = F.array().cast("array<struct<column_name:string,value:string>>")
    return (
        df.select(record_key.cast("string").alias("record_key"), F.inline(cells))
        .select("record_key", "column_name", F.inline(F.concat(*[found(name) for name in JAVA_PATTERNS])))
        .select("pattern", "personal_value", F.lit(table_name).alias("table_name"), "column_name", "record_key")
        .distinct()
    )


def write_index(values: DataFrame, path: str) -> DataFrame:
    """Write the index in the order of its values, so that a look-up reads few files, and return it."""
    ordered = values.repartitionByRange("pattern", "personal_value", "record_key").sortWithinPartitions("pattern", "personal_value")
    ordered.write.parquet(path)
    return values.sparkSession.read.parquet(path)


def records_with(index: DataFrame, pattern: str, value: str) -> DataFrame:
    """(table_name, column_name, record_key) of all records that hold ``value``, in whatever spelling."""
    if pattern not in JAVA_PATTERNS:
        raise ValueError(f"unknown pattern {pattern!r}; known are {', '.join(JAVA_PATTERNS)}")
    return index.where((F.col("pattern") == pattern) & (F.col("personal_value") == same_form(pattern, F.lit(value)))).select(
        "table_name", "column_name", "record_key"
    )
