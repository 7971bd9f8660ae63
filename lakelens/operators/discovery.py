"""What tables and documents say about themselves: columns that can be joined, keys of documents, shifts between loads.

Each job turns its input into (column, value) rows and counts these, so its
cost doesn't grow with pairs of columns, with keys or with loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions.text import comparable, is_floating, pct_half_up, value_text
from lakelens.operators.profile import MAX_DISTINCT, TOP_K, col
from lakelens.workspace import checkpointed


def join_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Ordered pairs of string or bigint columns of different tables that share a value.

    Returns child_table, child_column, parent_table, parent_column, the child's
    distinct values, how many of them the parent holds, that share in percent,
    and whether no value stands in two rows of the parent. Values compare
    exactly; nulls match nothing.

    An inverted index leads from each value to all columns that hold it. Texts
    stand in it as digests, and what it says is counted by set of columns, of
    which there are few, before pairs are made.
    """
    spark = next(iter(tables.values())).sparkSession
    names, parts = [], []
    for table, df in tables.items():
        cells = []
        for field in df.schema.fields:
            if isinstance(field.dataType, (T.StringType, T.LongType)):
                text = isinstance(field.dataType, T.StringType)
                # 16 bytes for a text, 8 for a number: the two never meet
                value = F.unhex(F.md5(col(field.name)) if text else F.lpad(F.hex(col(field.name)), 16, "0"))
                cells.append(F.struct(F.lit(len(names)).alias("column"), value.alias("value")))
                names.append((len(names), table, field.name))
        if cells:
            parts.append(df.select(F.inline(F.array(*cells))).where("value IS NOT NULL"))
    schema = "child_table string, child_column string, parent_table string, parent_column string, child_values long, shared_values long, coverage double, parent_unique boolean"
    if not parts:
        return spark.createDataFrame([], schema)
    held = reduce(DataFrame.unionByName, parts)
    rows = held.groupBy("column").agg(F.count(F.lit(1)).alias("rows"))
    index = held.groupBy("value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
    sets = index.groupBy("columns").agg(F.count(F.lit(1)).alias("values"))
    pairs = checkpointed(
        sets.select("columns", "values", F.explode("columns").alias("child"))
        .select("child", "values", F.explode("columns").alias("parent"))
        .groupBy("child", "parent").agg(F.sum("values").alias("shared"))
    )
    # a column paired with itself shares all its values
    own = pairs.where("child = parent").join(rows, F.col("child") == F.col("column")).select(
        "column", F.col("shared").alias("values"), (F.col("rows") == F.col("shared")).alias("unique")
    ).join(spark.createDataFrame(names, "column int, table_name string, column_name string"), "column")
    side = lambda name: own.select(F.struct("*").alias(f"_{name}"), F.col("column").alias(name))
    return pairs.join(F.broadcast(side("child")), "child").join(F.broadcast(side("parent")), "parent").where(
        "_child.table_name != _parent.table_name"
    ).select(
        F.col("_child.table_name").alias("child_table"), F.col("_child.column_name").alias("child_column"),
        F.col("_parent.table_name").alias("parent_table"), F.col("_parent.column_name").alias("parent_column"),
        F.col("_child.values").alias("child_values"), F.col("shared").alias("shared_values"),
        pct_half_up(F.col("shared"), F.col("_child.values")).alias("coverage"), F.col("_parent.unique").alias("parent_unique"),
    )


# ---------------------------------------------------------------------------
# Documents


def document_keys(documents: DataFrame, column: str = "value") -> DataFrame:
    """One row per top-level key found in any document: how many lack it, their share, and its distinct values.

    ``column`` holds documents as JSON texts; those that aren't a JSON object are
    left out. Keys are data here, not a schema: they compare exactly, and one
    that a single document holds counts like any other. A JSON null is no value;
    values of different JSON types differ.
    """
    parsed = documents.select(F.try_parse_json(col(column)).alias("v")).where(F.schema_of_variant("v").startswith("OBJECT"))
    total = parsed.agg(F.count(F.lit(1)).alias("documents"))
    fields = F.variant_get("v", "$", "map<string,variant>")
    values = parsed.select(F.explode(fields).alias("column_name", "v")).select(
        "column_name", F.when(~F.is_variant_null("v"), F.unhex(F.sha2(F.to_json("v"), 256))).alias("value")
    )
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    keys = counted.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("present"), F.count("value").alias("unique_count")
    )
    missing = F.col("documents") - F.col("present")
    return keys.join(F.broadcast(total)).select(
        "column_name", missing.alias("null_count"), pct_half_up(missing, F.col("documents")).alias("null_percentage"), "unique_count"
    )


def column_names(keys: list[str]) -> dict[str, str]:
    """A column for each key; keys that differ only in case get a number, since tables don't tell them apart."""
    taken, out = set(), {}
    for key in sorted(keys):
        name, n = key or "_", 1
        while name.lower() in taken:
            n += 1
            name = f"{key}_{n}"
        taken.add(name.lower())
        out[key] = name
    return out


def documents_as_table(documents: DataFrame, keys: list[str], column: str = "value") -> DataFrame:
    """The documents with one nullable text column for each of ``keys``; values that aren't texts as JSON."""
    names = column_names(keys)
    fields = F.from_json(col(column), "map<string,string>")
    return documents.select(fields.alias("_f")).where("_f IS NOT NULL").select(
        *[F.try_element_at("_f", F.lit(k)).alias(n) for k, n in names.items()]
    )


# ---------------------------------------------------------------------------
# Loads


def load_drift(df: DataFrame, load: str, max_distinct: int = MAX_DISTINCT, k: int = TOP_K) -> DataFrame:
    """Each load of a table against the load before it: null, distinct and top-value shifts of every other column.

    A load is all rows with the same value of ``load``. All loads are profiled
    together: values are counted by load and column, with map-side combining.
    Value lists are made only where a load holds at most ``max_distinct``.
    """
    fields = [f for f in df.schema.fields if f.name != load]

    def text(field: T.StructField) -> Column:
        value = comparable(col(field.name), field.dataType) if is_floating(field.dataType) else col(field.name)
        return value_text(value, field.dataType)

    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in fields])
    counts = checkpointed(
        df.select(col(load).alias("load"), F.inline(cells)).groupBy("load", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    stats = counts.groupBy("load", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
    )
    few = counts.where("value IS NOT NULL").join(stats.where(F.col("distinct") <= max_distinct).select("load", "column_name"), ["load", "column_name"])
    order = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("least"), "value")))
    lists = few.groupBy("load", "column_name").agg(order.alias("values"))
    shares = F.transform("values", lambda v: F.struct(v["value"].alias("value"), pct_half_up(-v["least"], F.col("rows")).alias("share")))
    none = F.array().cast("array<struct<value:string,share:double>>")
    profile = stats.join(lists, ["load", "column_name"], "left").select(
        "load", "column_name",
        pct_half_up(F.col("nulls"), F.col("rows")).alias("null_percentage"),
        pct_half_up(F.col("distinct"), F.col("rows")).alias("unique_percentage"),
        F.when(F.col("distinct") <= max_distinct, F.coalesce(shares, none)).alias("values"),
    )
    # one small row for each load and column
    now = F.struct("null_percentage", "unique_percentage", "values")
    before = Window.partitionBy("column_name").orderBy("load")
    paired = profile.withColumns({"_at": F.lag("load").over(before), "_was": F.lag(now).over(before)}).where("_at IS NOT NULL")
    top = lambda values: F.transform(F.slice(values, 1, k), lambda v: v["value"])
    share = lambda values, value: F.coalesce(F.get(F.filter(values, lambda v: v["value"] == value), F.lit(0))["share"], F.lit(0.0))
    shifts = F.transform(
        F.array_sort(F.array_union(top(F.col("values")), top(F.col("_was.values")))),
        lambda v: F.struct(v.alias("value"), F.round(share(F.col("values"), v) - share(F.col("_was.values"), v), 2).alias("shift")),
    )
    return paired.select(
        F.col("load").alias(load), "column_name", F.col("_at").alias(f"previous_{load}"),
        "null_percentage", F.round(F.col("null_percentage") - F.col("_was.null_percentage"), 2).alias("null_shift"),
        "unique_percentage", F.round(F.col("unique_percentage") - F.col("_was.unique_percentage"), 2).alias("unique_shift"),
        shifts.alias("top_value_shifts"),
    )
