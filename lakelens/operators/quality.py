"""Declared data-quality checks: row counts, nulls, keys, references, allowed values.

Every check reduces to an aggregate whose output is bounded by its
violations, and every check keeps its own shuffle small: key checks
aggregate partially before the shuffle, reference checks de-duplicate the
referencing values before the anti join (a hot value is one row after the
map-side aggregate), allowed-value checks filter before grouping.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.text import value_text
from lakelens.operators.profile import col


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def text_of(df: DataFrame, name: str) -> Column:
    return value_text(col(name), _dtype(df, name))


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name and row_count (exact repeats counted)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table_name).alias("table_name"), "row_count")


def null_count(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: rows of the table and rows where the column is null (NaN and blanks are not null)."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(col(column).isNull()).alias("null_count")
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "row_count", "null_count")


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows; rows with a null key part are not checked."""
    not_null = reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys])
    grouped = (
        df.where(not_null)
        .groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    return grouped.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.concat_ws("|", *[text_of(df, k) for k in keys]).alias("key_value"),
        "row_count",
    )


def not_null_violations(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column rule: rows where it is null, and whether the rule holds."""
    wide = df.agg(*[F.count_if(col(c).isNull()).alias(f"v{i}") for i, c in enumerate(columns)])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("violations")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*cells))).select(
        F.lit(table_name).alias("table_name"), "column_name", "violations", (F.col("violations") == 0).alias("passed")
    )


def orphan_values(
    child: DataFrame, child_table: str, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Referencing values with no matching referenced row, with the rows holding them."""
    values = (
        child.where(col(child_column).isNotNull())
        .groupBy(col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    orphans = values.join(keys, "value", "left_anti")
    return orphans.select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        value_text(F.col("value"), _dtype(child, child_column)).alias("value"),
        "rows",
    )


def rejected_values(df: DataFrame, table_name: str, column: str, allowed: list[str]) -> DataFrame:
    """Values outside the allowed set (exact comparison; nulls pass), with their row counts."""
    return (
        df.where(col(column).isNotNull() & ~col(column).isin(allowed))
        .groupBy(text_of(df, column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
    )


@dataclass
class Rules:
    """Declared rules over named tables."""

    unique: list[tuple[str, list[str]]] = field(default_factory=list)
    not_null: list[tuple[str, list[str]]] = field(default_factory=list)
    foreign_keys: list[tuple[str, str, str, str]] = field(default_factory=list)
    accepted: list[tuple[str, str, list[str]]] = field(default_factory=list)


def run_checks(tables: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """One row per check: check_type, table_name, columns, violations, passed."""
    parts: list[DataFrame] = []
    for table, keys in rules.unique:
        dup = duplicate_keys(tables[table], table, keys)
        parts.append(
            dup.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit("unique").alias("check_type"), F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("columns"), "violations",
            )
        )
    for table, columns in rules.not_null:
        parts.append(
            not_null_violations(tables[table], table, columns).select(
                F.lit("not_null").alias("check_type"), "table_name", F.col("column_name").alias("columns"), "violations"
            )
        )
    for child, child_col, parent, parent_col in rules.foreign_keys:
        orphans = orphan_values(tables[child], child, child_col, tables[parent], parent_col)
        parts.append(
            orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit("foreign_key").alias("check_type"), F.lit(child).alias("table_name"),
                F.lit(child_col).alias("columns"), "violations",
            )
        )
    for table, column, allowed in rules.accepted:
        rejected = rejected_values(tables[table], table, column, allowed)
        parts.append(
            rejected.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit("accepted_values").alias("check_type"), F.lit(table).alias("table_name"),
                F.lit(column).alias("columns"), "violations",
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("violations") == 0)
