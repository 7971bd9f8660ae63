"""Discovery of the columns that identify a table's rows.

Two rows that agree in some columns prove that no part of these is a key. From
such proofs follow the smallest sets of columns that could still be keys. All of
these are tried on the whole table at once; each that fails yields a pair of
rows, and so a new proof. Few rounds are needed, where a search through all
combinations of columns would need a count for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.functions.text import comparable, is_floating, is_missing, value_text
from lakelens.operators.profile import col
from lakelens.workspace import checkpointed

#: Proofs that are taken from one failed set in a round.
PROOFS = 500


def smallest_sets(differing: set[frozenset[int]]) -> list[frozenset[int]]:
    """All smallest sets that share a member with each of the given ones; one at a time is added to the answer."""
    found = {frozenset()}
    for group in sorted(differing, key=lambda g: (len(g), sorted(g))):
        met = {s for s in found if s & group}
        grown = {s | {x} for s in found - met for x in group}
        found = met | {s for s in grown if not any(m <= s for m in met)}
    return sorted((s for s in found if not any(o < s for o in found)), key=lambda s: (len(s), sorted(s)))


def unique_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Every minimal key of a table: table_name, key_columns (joined by commas, in the table's order), has_nulls.

    Rows equal in all columns count once. Null equals null, NaN counts as null,
    -0.0 equals 0.0, maps compare by content. A table with fewer than two
    different rows has every single column as a key. Columns are shuffled as
    digests. The number of minimal keys, and with it the cost, can grow
    exponentially with the number of columns: tables of up to some 30 columns
    are what this is made for.
    """
    spark, fields = df.sparkSession, df.schema.fields
    text = lambda f: value_text(comparable(col(f.name), f.dataType) if is_floating(f.dataType) else col(f.name), f.dataType)
    code = lambda f: F.coalesce(F.unhex(F.md5(text(f))), F.lit(b""))
    rows = checkpointed(df.select(F.array(*[code(f) for f in fields]).alias("row")).distinct())
    nulls = df.agg(*[F.coalesce(F.bool_or(is_missing(col(f.name), f.dataType)), F.lit(False)).alias(f"n{i}") for i, f in enumerate(fields)]).first()

    every, differing, proven = frozenset(range(len(fields))), set(), set()
    if rows.limit(2).count() == 2:
        differing.add(every)
    while open_ := [s for s in smallest_sets(differing) or [] if s and s not in proven]:
        tried = F.array(*[
            F.struct(F.lit(i).alias("tried"), F.md5(F.concat(*[F.concat(F.hex(F.col("row")[c]), F.lit(",")) for c in sorted(s)])).alias("value"))
            for i, s in enumerate(open_)
        ])
        groups = rows.select("row", F.inline(tried)).groupBy("tried", "value").agg(F.min("row").alias("a"), F.max("row").alias("b"))
        unlike = reduce(lambda x, y: x + y, [F.when(F.col("a")[c] != F.col("b")[c], F.lit(1 << c)).otherwise(F.lit(0)).cast("long") for c in every])
        by_set = groups.where("a != b").groupBy("tried").agg(F.sort_array(F.collect_set(unlike)).alias("unlike"))
        # one row for each set that isn't a key; any of its proofs would do
        proofs = by_set.select("tried", F.slice("unlike", 1, PROOFS).alias("unlike")).collect()
        proven |= {s for i, s in enumerate(open_) if i not in {p["tried"] for p in proofs}}
        differing |= {frozenset(c for c in every if bits >> c & 1) for p in proofs for bits in p["unlike"]}
        differing = {d for d in differing if not any(o < d for o in differing)}
    keys = smallest_sets(differing) if differing else [frozenset([c]) for c in every]
    out = [(table_name, ",".join(fields[c].name for c in sorted(key)), any(nulls[c] for c in key)) for key in keys]
    return spark.createDataFrame(out, "table_name string, key_columns string, has_nulls boolean")
