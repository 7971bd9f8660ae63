"""Shards of nearly equal size from a k-d tree over metadata.

The table is split at the weighted median of its widest metadata dimension,
then each part again, until every part is one shard. Medians come from two
histograms per level, which are summed before they are shuffled, so no step
sorts or gathers a part's rows. Rows stay where they are; only the small tables
of cuts go to all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.workspace import checkpointed

BINS = 1 << 16
#: Parts of a shard that are numbered independently.
RUNS = 1 << 12


def position(value: Column, kind: str) -> Column:
    """A metadata value as a number that keeps its order; text by its first bytes, null lowest."""
    if kind == "string":
        head = F.rpad(F.hex(F.encode(F.substring(value, 1, 6), "UTF-8")), 12, "0")
        value = F.conv(head, 16, 10)
    return F.coalesce(value.cast("double"), F.lit(0.0))


def _cuts(sums: DataFrame, bin_col: str) -> DataFrame:
    """For each node the bin of ``sums(node, bin, goal, before, weight)`` in which the sum from the left reaches ``goal``.

    ``before`` is the weight left of all bins; it becomes the weight left of the chosen bin.
    """
    upto = Window.partitionBy("node").orderBy(bin_col)
    summed = sums.withColumn("upto", F.col("before") + F.sum("weight").over(upto))
    reached = summed.where(F.col("upto") >= F.col("goal"))
    return reached.groupBy("node").agg(
        F.min(F.struct(bin_col, (F.col("upto") - F.col("weight")).alias("before"), "upto", "goal")).alias("cut")
    ).select("node", "cut.*")


def _split(rows: DataFrame, dimensions: int, width: list[float]) -> DataFrame:
    """Every node with more than one shard to hold is cut in two; ``rows(id, size, at, dice, node, shards)``."""
    spread = [(F.max(F.col("at")[i]) - F.min(F.col("at")[i])) / (width[i] or 1.0) for i in range(dimensions)]
    lows = F.array(*[F.min(F.col("at")[i]) for i in range(dimensions)])
    highs = F.array(*[F.max(F.col("at")[i]) for i in range(dimensions)])
    nodes = rows.where("shards > 1").groupBy("node", "shards").agg(
        F.array(*spread).alias("spread"), lows.alias("low"), highs.alias("high"), F.sum("size").alias("total")
    )
    widest = F.array_position("spread", F.array_max("spread")).cast("int")
    axes = checkpointed(nodes.select(
        "node", widest.alias("axis"), F.element_at("low", widest).alias("low"), F.element_at("high", widest).alias("high"),
        (F.col("total") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("goal"),
    ))
    # every table of cuts has a row for each node: at most the number of shards
    span = F.col("high") - F.col("low")
    place = F.when(span > 0, F.floor((F.element_at("at", F.col("axis")) - F.col("low")) / span * (BINS - 1))).otherwise(0)
    placed = rows.join(F.broadcast(axes), "node", "left").withColumn("place", place.cast("int"))
    coarse = placed.where("shards > 1").groupBy("node", "place").agg(F.first("goal").alias("goal"), F.sum("size").alias("weight"))
    first = checkpointed(_cuts(coarse.withColumn("before", F.lit(0.0)), "place"))
    inside = placed.select("node", "place", "size", "dice").join(F.broadcast(first.drop("upto")), ["node", "place"])
    fine = inside.groupBy("node", "dice").agg(F.first("goal").alias("goal"), F.first("before").alias("before"), F.sum("size").alias("weight"))
    nearer = F.when(F.col("upto") - F.col("goal") <= F.col("goal") - F.col("before"), F.col("dice")).otherwise(F.col("dice") - 1)
    second = checkpointed(_cuts(fine, "dice").select("node", nearer.alias("last")))
    cuts = first.select("node", F.col("place").alias("cut")).join(second, "node")
    right = (F.col("place") > F.col("cut")) | ((F.col("place") == F.col("cut")) & (F.col("dice") > F.col("last")))
    left_shards = F.floor(F.col("shards") / 2)
    split = F.col("shards") > 1
    return placed.join(F.broadcast(cuts), "node", "left").select(
        *[c for c in rows.columns if c not in ("node", "shards")],
        F.when(split & F.coalesce(right, F.lit(False)), F.col("node") + left_shards).otherwise(F.col("node")).cast("int").alias("node"),
        F.when(~split, F.lit(1)).when(F.coalesce(right, F.lit(False)), F.col("shards") - left_shards).otherwise(left_shards)
        .cast("int").alias("shards"),
    )


def assign_shards(
    table: DataFrame,
    size: Column,
    dimensions: list[str],
    id_col: str = "doc_id",
    shards: int | None = None,
    target_bytes: int | None = None,
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """(id, size, shard, slot) and the columns of ``keep`` for every row of ``table``.

    Give the number of ``shards``, or the ``target_bytes`` that a shard should
    reach. Sums of ``size`` differ between shards by little more than the
    largest row; rows that are equal in a dimension are told apart by a hash of
    their id. ``slot`` numbers each shard's rows from 0 without gaps. Shards
    may stay empty if there are fewer rows than shards. Null metadata sorts
    first, repeated rows are placed one by one, and an empty table gives an
    empty result.
    """
    kinds = dict(table.dtypes)
    rows = checkpointed(table.select(
        F.col(id_col).alias("id"), size.cast("long").alias("size"),
        F.array(*[position(F.col(d), kinds[d]) for d in dimensions]).alias("at"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), BINS).cast("int").alias("dice"),
        F.lit(0).alias("node"), *[c.alias(f"_{name}") for name, c in (keep or {}).items()],
    ))
    ends = [f(F.col("at")[i]) for i in range(len(dimensions)) for f in (F.min, F.max)]
    total, *ends = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), *ends).first()
    width = [(b or 0.0) - (a or 0.0) for a, b in zip(ends[::2], ends[1::2], strict=True)]
    shards = shards or max(1, math.ceil(total / target_bytes))
    rows = rows.withColumn("shards", F.lit(shards))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        rows = checkpointed(_split(rows, len(dimensions), width))

    # slots: numbered within short runs, after the rows of the runs before
    runs = rows.withColumn("run", F.pmod(F.xxhash64("id", F.lit(2)), RUNS).cast("int"))
    counts = runs.groupBy("node", "run").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("node").orderBy("run")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("node", "run").orderBy("id"))
    return (
        runs.withColumn("within", within)
        .join(counts.select("node", "run", before.alias("before")), ["node", "run"])
        .select(F.col("id").alias(id_col), "size", F.col("node").alias("shard"),
                (F.col("before") + F.col("within") - 1).alias("slot"), *[F.col(f"_{name}").alias(name) for name in keep or {}])
    )
