"""Running counts and as-of lookups that stay parallel when one key is huge.

A window ``partitionBy(session).orderBy(seq)`` puts a whole session in one
task; with one session holding a tenth of a log that task dominates the job.
These helpers split each partition key into ranges of the order column
(``bucket = order div width``), do the window inside each range, and carry
the state of earlier ranges from a small per-range table — the classic
two-level prefix scan. Results equal the single window exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelens.functions.text import idiv

BUCKET_WIDTH = 1 << 16


def running_count(
    df: DataFrame, partition: list[str], order: str, name: str, width: int = BUCKET_WIDTH
) -> DataFrame:
    """Add ``name`` = number of rows of the same partition with ``order`` at most this row's.

    ``order`` must be an integral column, unique within a partition.
    """
    bucketed = df.withColumn("_bucket", idiv(F.col(order), F.lit(width)))
    keys = partition + ["_bucket"]
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        *keys,
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    return (
        bucketed.withColumn("_within", within)
        .join(before, keys)
        .withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_before")
    )


def asof_last(
    df: DataFrame, partition: list[str], order: str, value: str, name: str, width: int = BUCKET_WIDTH
) -> DataFrame:
    """Add ``name`` = the last non-null ``value`` among strictly earlier rows of the partition.

    ``order`` must be an integral column, unique within a partition.
    """
    bucketed = df.withColumn("_bucket", idiv(F.col(order), F.lit(width)))
    keys = partition + ["_bucket"]
    within = F.last(F.col(value), ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    last_in_bucket = bucketed.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.max_by(F.col(value), F.col(order)).alias("_last")
    )
    # carry into a bucket: the last value of the closest earlier bucket holding one
    carry_in = (
        bucketed.select(*keys)
        .distinct()
        .join(last_in_bucket, keys, "left")
        .select(
            *keys,
            F.last("_last", ignorenulls=True)
            .over(Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry_in"),
        )
    )
    return (
        bucketed.withColumn("_within", within)
        .join(carry_in, keys, "left")
        .withColumn(name, F.coalesce(F.col("_within"), F.col("_carry_in")))
        .drop("_bucket", "_within", "_carry_in")
    )
