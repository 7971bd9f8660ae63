"""Row-level helpers: exact distinct rows with map columns, consecutive numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.workspace import checkpointed


def _map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows, also when the table has map columns.

    Maps cannot be grouped in Spark, so each map is replaced by its entries
    sorted by key for the de-duplication and rebuilt afterwards. The shuffle
    is keyed by the whole row, so a hot session or key spreads evenly.
    """
    maps = _map_columns(df)
    if not maps:
        return df.dropDuplicates()
    keyed = df.select(
        *[F.array_sort(F.map_entries(_q(c))).alias(c) if c in maps else _q(c) for c in df.columns]
    ).dropDuplicates()
    return keyed.select(*[F.map_from_entries(_q(c)).alias(c) if c in maps else _q(c) for c in df.columns])


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of the whole row in a canonical JSON form (maps as entries sorted by key).

    Equal rows have equal digests; 32 bytes stand in for the row wherever
    only its identity is needed (exact-duplicate counting, stream state).
    Timestamps count to the microsecond.
    """
    parts = []
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        parts.append(c.alias(f.name))
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*parts), exact), 256)


def dense_sequence(df: DataFrame, order: list[Column], start: Column | int, name: str = "seq_no") -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in the given order, without a one-task window.

    The rows are range-partitioned and sorted by Spark, materialised once (so
    a retried task sees the same partitions), then each partition adds the
    row count of the partitions before it, taken from a table with one row
    per partition.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    sorted_df = checkpointed(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(name, start_col + F.col("_before") + within + F.lit(1))
        .drop("_part", "_mono", "_before")
    )
