"""Keyed table writes as pure functions ``(current, batch) -> next``.

Parquet has no in-place update, so each write computes the next version of
the table and :func:`lakelens.workspace.write_version` stores it. The
functions here only build DataFrames:

* :func:`insert_violations` / strict insert: refuse the batch if a key is
  null, repeated in the batch or already present;
* :func:`upsert`: the last batch row per key replaces the whole row;
* :func:`insert_ignore`: add only keys not present yet, once each;
* :func:`apply_defaults`: add declared defaults for columns the batch lacks;
* :func:`latest_per_key`: one current row per key from repeated loads.

"Last per key" uses ``max_by`` in a grouped aggregate, which combines
partially on the map side, so a key repeated millions of times never lands
in one task as a list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.rows import dense_sequence, distinct_rows
from lakelens.operators.profile import col


def _all_not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys])


class InsertConflict(Exception):
    """A strict insert found keys that are null, repeated or already present."""

    def __init__(self, count: int, examples: list[tuple]):
        super().__init__(f"{count} key violation(s), for example: {examples}")
        self.count = count
        self.examples = examples


def insert_violations(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Why a strict insert of ``batch`` must be refused: one row per violation (key, reason)."""
    null_keys = batch.where(col(key).isNull()).select(col(key).alias(key), F.lit("null_key").alias("reason"))
    repeated = (
        batch.where(col(key).isNotNull())
        .groupBy(col(key).alias(key))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(key, F.lit("repeated_in_batch").alias("reason"))
    )
    existing = current.select(col(key).alias(key)).where(F.col(key).isNotNull()).distinct()
    exists = (
        batch.select(col(key).alias(key))
        .where(F.col(key).isNotNull())
        .distinct()
        .join(existing, key, "left_semi")
        .select(key, F.lit("exists").alias("reason"))
    )
    return null_keys.unionByName(repeated).unionByName(exists)


def refuse_violations(violations: DataFrame) -> None:
    """Raise :class:`InsertConflict` with the number of violations and a few examples, if there are any."""
    count = violations.count()
    if count:
        raise InsertConflict(count, [tuple(v) for v in violations.limit(5).collect()])


def insert_strict(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The next table (current plus batch); raises :class:`InsertConflict` on any violation."""
    refuse_violations(insert_violations(current, batch, key))
    return current.unionByName(batch.select(*current.columns))


def latest_in_batch(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The batch row with the greatest ``order`` per key (null keys dropped)."""
    values = [c for c in batch.columns]
    ranked = (
        batch.where(_all_not_null(keys))
        .groupBy(*[col(k) for k in keys])
        .agg(F.max_by(F.struct(*[col(c) for c in values]), F.struct(*[col(c) for c in order])).alias("_row"))
    )
    return ranked.select("_row.*")


def upsert(current: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Current rows whose key is not in the batch, plus the last batch row per key (whole row)."""
    latest = latest_in_batch(batch, keys, order).select(*current.columns)
    kept = current.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest)


def insert_ignore(
    current: DataFrame,
    batch: DataFrame,
    keys: list[str],
    id_column: str | None = None,
) -> DataFrame:
    """Batch key tuples that are non-null and not in ``current``, once each.

    With ``id_column``, new rows are numbered after the largest current id in
    ascending key order.
    """
    new = (
        batch.where(_all_not_null(keys))
        .select(*[col(k) for k in keys])
        .distinct()
        .join(current.select(*[col(k) for k in keys]).where(_all_not_null(keys)).distinct(), keys, "left_anti")
    )
    if id_column is None:
        return new
    start = current.agg(F.coalesce(F.max(col(id_column)), F.lit(0)).alias("_start"))
    start_value = start.first()["_start"]
    numbered = dense_sequence(new, [col(k).asc() for k in keys], int(start_value), name=id_column)
    return numbered.select(id_column, *keys)


def apply_defaults(batch: DataFrame, columns: list[tuple[str, str]], defaults: dict[str, Column]) -> DataFrame:
    """Batch rows in the full column order; columns the batch lacks get their default (or null).

    Nulls in supplied columns stay null: a default only fills a missing column.
    """
    present = set(batch.columns)
    out = []
    for name, dtype in columns:
        if name in present:
            out.append(col(name).cast(dtype).alias(name))
        else:
            out.append(defaults.get(name, F.lit(None)).cast(dtype).alias(name))
    return batch.select(*out)


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared left to right, null lowest)."""
    return latest_in_batch(df, [key], order).select(*df.columns)


WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def clean_table(df: DataFrame) -> DataFrame:
    """Trim string columns (space, tab, CR, LF), blanks to null, drop all-null and repeated rows."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    trimmed = df.select(
        *[
            F.nullif(F.regexp_replace(col(c), WHITESPACE, ""), F.lit("")).alias(c) if c in string_cols else col(c)
            for c in df.columns
        ]
    )
    any_value = reduce(lambda a, b: a | b, [col(c).isNotNull() for c in df.columns])
    return distinct_rows(trimmed.where(any_value))


def count_distinct_by(df: DataFrame, group: Column, value: str, group_name: str, count_name: str) -> DataFrame:
    """Distinct non-null ``value`` per group (null group kept)."""
    return df.groupBy(group.alias(group_name)).agg(F.count_distinct(col(value)).alias(count_name))
