"""Column and table profiling.

A profile is computed in at most two passes over the table, whatever its
width:

1. one aggregate holding, for every column, null count, numeric statistics,
   special-character count, date-format fits, personal-data matches and
   byte size, plus one aggregate of exact distinct counts (Spark expands
   rows per column before a partial aggregate, so the shuffle carries
   distinct values per partition, not rows);
2. a value-count pass over only the columns with at most ``max_distinct``
   distinct values (the gate), melted into ``(column, value)`` pairs and
   partially aggregated on the map side, so each task ships at most
   ``max_distinct`` rows per column.

Everything is built from Spark SQL functions; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions.detect import any_pattern, name_fragments, value_tested
from lakelens.functions.patterns import DATE_FORMATS, SPECIAL_CHAR_CLASS
from lakelens.functions.text import (
    comparable,
    is_floating,
    is_missing,
    is_numeric,
    non_nan,
    pct_half_up,
    ratio_half_up,
    value_text,
)
from lakelens.workspace import checkpointed

MAX_DISTINCT = 20
TOP_K = 10
SAMPLE_SIZE = 100


def col(name: str) -> Column:
    """A column by exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def _fields(df: DataFrame) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in df.schema.fields]


def _long_form(wide: DataFrame, rows: list[Column], empty_schema: str = "column_name string") -> DataFrame:
    """Turn a one-row aggregate into one row per column (``inline`` of structs)."""
    if not rows:
        return wide.sparkSession.createDataFrame([], empty_schema)
    return wide.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# Types


def logical_types(df: DataFrame) -> DataFrame:
    """One row per top-level column: name and declared type in lower-case SQL form."""
    spark = df.sparkSession
    return spark.createDataFrame(
        [(name, dtype.simpleString()) for name, dtype in _fields(df)],
        "column_name string, data_type string",
    )


# ---------------------------------------------------------------------------
# Nulls, distinct values, numeric statistics


def null_stats(df: DataFrame) -> DataFrame:
    """Null count (null, or NaN in floats), its percentage of all rows, and a nullable flag."""
    fields = _fields(df)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(is_missing(col(n), t)).alias(f"n{i}") for i, (n, t) in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"n{i}").alias("null_count"),
            F.col("rows").alias("rows"),
        )
        for i, (n, _) in enumerate(fields)
    ]
    long = _long_form(wide, rows, "column_name string, null_count bigint, rows bigint")
    return long.select(
        "column_name",
        "null_count",
        pct_half_up(F.col("null_count"), F.col("rows")).alias("null_percentage"),
        (F.col("null_count") > 0).alias("nullable"),
    )


def _identity(name: str, dtype: T.DataType) -> Column:
    """Stands for a value when distinct ones are counted: texts and maps by a 32-byte digest, so they aren't shuffled."""
    value = comparable(col(name), dtype)
    if isinstance(dtype, T.StringType):
        return F.unhex(F.sha2(value, 256))
    if isinstance(dtype, T.MapType):
        return F.when(col(name).isNotNull(), F.unhex(F.sha2(F.to_json(value, {"ignoreNullFields": "false"}), 256)))
    return value


def distinct_stats(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column and their percentage of all rows.

    NaN is left out, ``-0.0`` equals ``0.0``, maps compare by whole value.
    """
    fields = _fields(df)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_distinct(_identity(n, t)).alias(f"d{i}") for i, (n, t) in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"d{i}").alias("unique_count"), F.col("rows"))
        for i, (n, _) in enumerate(fields)
    ]
    return _long_form(wide, rows, "column_name string, unique_count bigint, rows bigint").select(
        "column_name",
        "unique_count",
        pct_half_up(F.col("unique_count"), F.col("rows")).alias("unique_percentage"),
    )


def distinct_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null values per column (HyperLogLog++).

    ``rsd`` is the relative standard deviation; 0.02 keeps the error under 5%
    with about 98% confidence.
    """
    fields = _fields(df)
    aggs = [
        F.approx_count_distinct(comparable(col(n), t), rsd).alias(f"d{i}")
        for i, (n, t) in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"d{i}").alias("approx_unique_count"))
        for i, (n, _) in enumerate(fields)
    ]
    return _long_form(wide, rows, "column_name string, approx_unique_count bigint")


def _numeric_value(name: str, dtype: T.DataType) -> Column:
    c = col(name)
    if isinstance(dtype, T.BooleanType):
        c = c.cast("int")
    return non_nan(c.cast("double"), T.DoubleType())


def numeric_stats(df: DataFrame) -> DataFrame:
    """Min, max, mean and sample standard deviation of each numeric column, NaN left out."""
    fields = [(n, t) for n, t in _fields(df) if is_numeric(t)]
    schema = "column_name string, min_value double, max_value double, mean_value double, std_dev double"
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, (n, t) in enumerate(fields):
        v = _numeric_value(n, t)
        aggs += [
            F.min(v).alias(f"mn{i}"),
            F.max(v).alias(f"mx{i}"),
            F.avg(v).alias(f"av{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"mn{i}").alias("min_value"),
            F.col(f"mx{i}").alias("max_value"),
            F.col(f"av{i}").alias("mean_value"),
            F.col(f"sd{i}").alias("std_dev"),
        )
        for i, (n, _) in enumerate(fields)
    ]
    return _long_form(wide, rows)


# ---------------------------------------------------------------------------
# Frequent values and bounded value lists


def gated_columns(df: DataFrame, max_distinct: int = MAX_DISTINCT, distinct: DataFrame | None = None) -> list[str]:
    """Columns with at most ``max_distinct`` distinct non-null values.

    Collects one small row per column (the distinct counts), never data.
    """
    distinct = distinct if distinct is not None else distinct_stats(df)
    keep = {
        r["column_name"]
        for r in distinct.where(F.col("unique_count") <= max_distinct).select("column_name").collect()
    }
    return [n for n, _ in _fields(df) if n in keep]


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, count)`` for the given columns; value is text, null included.

    The melt runs inside each task and the count is partially aggregated
    before the shuffle.
    """
    types = dict(_fields(df))
    schema = "column_name string, value string, count bigint"
    if not columns:
        return df.sparkSession.createDataFrame([], schema)
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                value_text(comparable(col(n), types[n]) if is_floating(types[n]) else col(n), types[n]).alias(
                    "value"
                ),
            )
            for n in columns
        ]
    )
    melted = df.select(F.inline(cells))
    return melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(
    df: DataFrame,
    max_distinct: int = MAX_DISTINCT,
    k: int = TOP_K,
    columns: list[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` most frequent non-null values of each gated column.

    Ranked by count descending, ties by the value's text ascending.
    """
    columns = gated_columns(df, max_distinct) if columns is None else columns
    counts = value_counts(df, columns) if counts is None else counts
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        counts.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", "rank", "value", "count")
    )


def bounded_values(
    df: DataFrame,
    max_distinct: int = MAX_DISTINCT,
    columns: list[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """All distinct values of each gated column, sorted, then one null if the column has any."""
    columns = gated_columns(df, max_distinct) if columns is None else columns
    counts = value_counts(df, columns) if counts is None else counts
    agg = counts.groupBy("column_name").agg(
        F.array_sort(F.collect_list("value")).alias("values"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )
    return agg.select(
        "column_name",
        F.when(F.col("has_null"), F.concat(F.col("values"), F.array(F.lit(None).cast("string"))))
        .otherwise(F.col("values"))
        .alias("bounded_values"),
    )


# ---------------------------------------------------------------------------
# Special characters


def _special(name: str) -> Column:
    return col(name).rlike(SPECIAL_CHAR_CLASS)


def special_chars(df: DataFrame) -> DataFrame:
    """Rows of each string column holding a character that is not a letter, digit, '_' or space."""
    fields = [(n, t) for n, t in _fields(df) if isinstance(t, T.StringType)]
    schema = "column_name string, special_rows bigint, has_special_chars boolean"
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    wide = df.agg(*[F.count_if(_special(n)).alias(f"s{i}") for i, (n, _) in enumerate(fields)])
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"s{i}").alias("special_rows"))
        for i, (n, _) in enumerate(fields)
    ]
    return _long_form(wide, rows).select("column_name", "special_rows", (F.col("special_rows") > 0).alias("has_special_chars"))


# ---------------------------------------------------------------------------
# Date formats

# For each format: the layout (whole value; year 4 digits, other parts 1-2)
# and the Spark pattern that checks the date and time exist.
_DATE_CHECKS = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d H:m:s"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$", "M/d/yyyy H:m:s"),
    (r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d'T'H:m:s"),
]


def fits_date_format(text: Column, index: int) -> Column:
    """True if the text fits the date format ``DATE_FORMATS[index]`` exactly."""
    layout, pattern = _DATE_CHECKS[index]
    return text.rlike(layout) & F.try_to_timestamp(text, F.lit(pattern)).isNotNull()


def _fits_sql(text: str, index: int) -> str:
    layout, pattern = _DATE_CHECKS[index]
    pattern = pattern.replace("'", "\\'")
    return f"({text} RLIKE r'{layout}' AND try_to_timestamp({text}, '{pattern}') IS NOT NULL)"


def is_date_like(name: str, dtype: T.DataType) -> bool:
    return "date" in name.lower() or isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def _date_aggs(i: int, name: str, dtype: T.DataType) -> list[Column]:
    """Aggregates giving values tested and, per format, the values that fit."""
    c = col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        # Rendered as yyyy-MM-dd when all values are midnight, else with the time;
        # a fraction of a second fits no format.
        wall = c if not isinstance(dtype, T.TimestampType) else F.convert_timezone(
            F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")
        )
        if isinstance(dtype, T.DateType):
            midnight = F.lit(True)
            whole = F.lit(True)
        else:
            midnight = F.date_trunc("day", wall) == wall
            whole = F.date_trunc("second", wall) == wall
        year_ok = F.year(wall).between(1000, 9999)
        tested = c.isNotNull()
        return [
            F.count_if(tested).alias(f"dt{i}"),
            F.bool_and(F.when(tested, midnight)).alias(f"dm{i}"),
            F.count_if(tested & whole & year_ok).alias(f"dw{i}"),
            F.count_if(tested & year_ok).alias(f"dy{i}"),
        ]
    base = "_dt" + str(i)
    text = f"`{base}`"
    tested = f"({text} IS NOT NULL AND {text} <> '')"
    aggs = [F.expr(f"count_if({tested})").alias(f"dt{i}")]
    aggs += [
        F.expr(f"count_if({tested} AND {_fits_sql(text, k)})").alias(f"df{i}_{k}") for k in range(len(DATE_FORMATS))
    ]
    return aggs


def _date_text(i: int, name: str, dtype: T.DataType) -> Column | None:
    """The text a non-timestamp date-like column is tested as (projected once as ``_dt<i>``)."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return None
    return value_text(non_nan(col(name), dtype), dtype).alias(f"_dt{i}")


def _date_result(i: int, dtype: T.DataType) -> Column:
    tested = F.col(f"dt{i}")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        fmt = (
            F.when(F.col(f"dm{i}") & (F.col(f"dy{i}") == tested), F.lit(DATE_FORMATS[0]))
            .when(~F.col(f"dm{i}") & (F.col(f"dw{i}") == tested), F.lit(DATE_FORMATS[3]))
        )
    else:
        cases = " ".join(
            f"WHEN df{i}_{k} = dt{i} THEN '{DATE_FORMATS[k]}'" for k in range(len(DATE_FORMATS))
        )
        fmt = F.expr(f"CASE {cases} END")
    return F.when(tested > 0, fmt)


def date_formats(df: DataFrame) -> DataFrame:
    """For date-like columns: values tested and the first of six formats every value fits."""
    fields = [(n, t) for n, t in _fields(df) if is_date_like(n, t)]
    schema = "column_name string, values_tested bigint, date_format string"
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    texts = [e for e in (_date_text(i, n, t) for i, (n, t) in enumerate(fields)) if e is not None]
    aggs = [a for i, (n, t) in enumerate(fields) for a in _date_aggs(i, n, t)]
    wide = df.select("*", *texts).agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"dt{i}").alias("values_tested"),
            _date_result(i, t).alias("date_format"),
        )
        for i, (n, t) in enumerate(fields)
    ]
    return _long_form(wide, rows)


# ---------------------------------------------------------------------------
# Ordered samples


def row_order(df: DataFrame) -> list[Column]:
    """All columns ascending, left to right, nulls first (NaN sorts after all numbers)."""
    return [col(n).asc_nulls_first() for n in df.columns]


def sample_rows(df: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` rows under the full-row order: one top-n per task, then a merge."""
    return df.orderBy(*row_order(df)).limit(n)


def sample_values(df: DataFrame, n: int = SAMPLE_SIZE, probe_factor: int = 10) -> DataFrame:
    """For each column, its first ``n`` non-null values (NaN as null) under the full-row order.

    One bounded top-``n * probe_factor`` pass takes a prefix of the global
    order (a heap per task, then a merge). A column with at least ``n``
    non-null values in that prefix has its first ``n`` there, because the
    non-null rows of the column keep their order inside the prefix; only
    sparser columns need a top-``n`` pass of their own. Rows equal in all
    columns are interchangeable, so a prefix cut between them is harmless.
    """
    order = row_order(df)
    fields = _fields(df)
    head = checkpointed(df.orderBy(*order).limit(n * probe_factor))
    present = head.agg(
        *[F.count_if(~is_missing(col(name), dtype)).alias(f"c{i}") for i, (name, dtype) in enumerate(fields)]
    ).first()
    parts = []
    for i, (name, dtype) in enumerate(fields):
        source = head if present[f"c{i}"] >= n else df
        top = source.where(~is_missing(col(name), dtype)).orderBy(*order).limit(n)
        parts.append(
            top.select(
                F.lit(name).alias("column_name"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                value_text(col(name), dtype).alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Size, quality score


def _value_bytes(c: Column, dtype: T.DataType) -> Column:
    """Bytes a non-null value costs; 0 for null."""
    if isinstance(dtype, T.StringType):
        size = F.octet_length(c)
    elif isinstance(dtype, T.BinaryType):
        size = F.length(c)
    elif isinstance(dtype, T.MapType):
        size = F.aggregate(
            F.map_entries(c),
            F.lit(0).cast("long"),
            lambda acc, e: acc
            + F.coalesce(_value_bytes(e["key"], dtype.keyType), F.lit(0))
            + F.coalesce(_value_bytes(e["value"], dtype.valueType), F.lit(0)),
        )
    elif isinstance(dtype, T.ArrayType):
        size = F.aggregate(
            c, F.lit(0).cast("long"), lambda acc, e: acc + F.coalesce(_value_bytes(e, dtype.elementType), F.lit(0))
        )
    elif isinstance(dtype, T.StructType):
        parts = [F.coalesce(_value_bytes(c[f.name], f.dataType), F.lit(0)) for f in dtype.fields]
        size = reduce(lambda a, b: a + b, parts, F.lit(0).cast("long"))
    else:
        width = {
            T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
            T.IntegerType: 4, T.FloatType: 4, T.DateType: 4, T.ShortType: 2,
            T.ByteType: 1, T.BooleanType: 1, T.DecimalType: 16,
        }.get(type(dtype), 8)
        size = F.lit(width)
    return F.when(c.isNotNull(), size.cast("long")).otherwise(F.lit(0).cast("long"))


def table_bytes(df: DataFrame) -> Column:
    """Aggregate expression: total bytes of all values of the table."""
    fields = _fields(df)
    if not fields:
        return F.lit(0).cast("long")
    per_row = reduce(lambda a, b: a + b, [_value_bytes(col(n), t) for n, t in fields])
    return F.coalesce(F.sum(per_row), F.lit(0)).cast("long")


def size_estimate(df: DataFrame) -> DataFrame:
    """One row: total_bytes and estimated_size_mb (MiB, half up to 2 decimals)."""
    return df.agg(table_bytes(df).alias("total_bytes")).select(
        "total_bytes", ratio_half_up(F.col("total_bytes"), F.lit(1048576)).alias("estimated_size_mb")
    )


def column_score(name: Column, null_pct: Column, unique_pct: Column) -> Column:
    """Quality score of one column: 100 minus the penalties of the ladder."""
    null_penalty = F.when(null_pct > 50, 30).when(null_pct > 20, 15).when(null_pct > 10, 5).otherwise(0)
    id_penalty = F.when(F.lower(name).contains("id") & (unique_pct < 90), 20).otherwise(0)
    rare_penalty = F.when(unique_pct < 1, 10).otherwise(0)
    return F.lit(100) - null_penalty - id_penalty - rare_penalty


def quality_score_from(columns: DataFrame) -> Column:
    """Aggregate over per-column rows (column_name, null_percentage, unique_percentage)."""
    return F.coalesce(
        ratio_half_up(
            F.sum(column_score(F.col("column_name"), F.col("null_percentage"), F.col("unique_percentage"))),
            F.count(F.lit(1)),
        ),
        F.lit(0.0),
    )


def quality_score(df: DataFrame) -> DataFrame:
    """One row: data_quality_score of the table (mean column score, half up to 2 decimals)."""
    spark = df.sparkSession
    if not df.columns:
        return spark.createDataFrame([(0.0,)], "data_quality_score double")
    cols = null_stats(df).join(distinct_stats(df), "column_name")
    return cols.agg(quality_score_from(cols).alias("data_quality_score"))


# ---------------------------------------------------------------------------
# Whole profiles

COLUMN_GROUP = 50


def column_statistics(df: DataFrame, approx_distinct: bool = False, group_size: int = COLUMN_GROUP) -> DataFrame:
    """Per-column statistics of ``df`` (see :func:`_group_statistics`), in groups of ``group_size`` columns.

    Each group is its own aggregate over only its columns, so generated code
    stays small on wide tables and a columnar scan still reads every column
    once in total.
    """
    names = df.columns
    if len(names) <= group_size:
        return _group_statistics(df, approx_distinct)
    parts = [
        _group_statistics(df.select(*[col(n) for n in names[start:start + group_size]]), approx_distinct, start)
        for start in range(0, len(names), group_size)
    ]
    return checkpointed(reduce(DataFrame.unionByName, parts))


def _group_statistics(df: DataFrame, approx_distinct: bool = False, ordinal_offset: int = 0) -> DataFrame:
    """One aggregate pass: every per-column statistic except frequent values.

    Returns one row per column with data_type, null, distinct, numeric,
    special-character, date-format, personal-data-value and byte-size
    fields (plus the table's row count), checkpointed so later passes read
    this small result instead of the table.
    """
    fields = _fields(df)
    # text forms are computed once per column and referenced by the aggregates below
    texts = {i: value_text(col(n), t) for i, (n, t) in enumerate(fields) if value_tested(t)}
    date_texts = [e for e in (_date_text(i, n, t) for i, (n, t) in enumerate(fields) if is_date_like(n, t)) if e is not None]
    base = df.select("*", *[e.alias(f"_t{i}") for i, e in texts.items()], *date_texts)
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    if approx_distinct:
        # HyperLogLog buffers are ordinary aggregates: the whole profile is one scan
        distinct: list[Column] = []
        aggs += [F.approx_count_distinct(comparable(col(n), t), 0.02).alias(f"d{i}") for i, (n, t) in enumerate(fields)]
    else:
        distinct = [F.count_distinct(_identity(n, t)).alias(f"d{i}") for i, (n, t) in enumerate(fields)]
    for i, (n, t) in enumerate(fields):
        aggs.append(F.count_if(is_missing(col(n), t)).alias(f"n{i}"))
        aggs.append(F.coalesce(F.sum(_value_bytes(col(n), t)), F.lit(0)).cast("long").alias(f"by{i}"))
        if is_numeric(t):
            v = _numeric_value(n, t)
            aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.avg(v).alias(f"av{i}"),
                     F.stddev_samp(v).alias(f"sd{i}")]
        if isinstance(t, T.StringType):
            aggs.append(F.count_if(_special(n)).alias(f"s{i}"))
        if is_date_like(n, t):
            aggs += _date_aggs(i, n, t)
        if i in texts:
            aggs.append(F.bool_or(F.coalesce(any_pattern(f"_t{i}"), F.lit(False))).alias(f"pv{i}"))
    # Exact distinct counts make Spark expand each row once per column; kept in their own
    # aggregate, the other statistics stay a plain partial/final aggregate in one codegen stage.
    wide = base.agg(*aggs).crossJoin(df.agg(*distinct)) if distinct else base.agg(*aggs)
    rows = []
    null_d = F.lit(None).cast("double")
    for i, (n, t) in enumerate(fields):
        numeric = is_numeric(t)
        rows.append(
            F.struct(
                F.lit(n).alias("column_name"),
                F.lit(t.simpleString()).alias("data_type"),
                (F.col(f"n{i}") > 0).alias("nullable"),
                F.col(f"n{i}").alias("null_count"),
                pct_half_up(f"n{i}", "rows").alias("null_percentage"),
                F.col(f"d{i}").alias("unique_count"),
                pct_half_up(f"d{i}", "rows").alias("unique_percentage"),
                (F.col(f"mn{i}") if numeric else null_d).alias("min_value"),
                (F.col(f"mx{i}") if numeric else null_d).alias("max_value"),
                (F.col(f"av{i}") if numeric else null_d).alias("mean_value"),
                (F.col(f"sd{i}") if numeric else null_d).alias("std_dev"),
                ((F.col(f"s{i}") > 0) if isinstance(t, T.StringType) else F.lit(None).cast("boolean")).alias(
                    "has_special_chars"
                ),
                (_date_result(i, t) if is_date_like(n, t) else F.lit(None).cast("string")).alias("date_format"),
                F.lit(bool(name_fragments(n))).alias("by_name"),
                (F.coalesce(F.col(f"pv{i}"), F.lit(False)) if value_tested(t) else F.lit(False)).alias("by_value"),
                F.col(f"by{i}").alias("bytes"),
                F.col("rows").alias("rows"),
                F.lit(i + ordinal_offset).alias("ordinal"),
            )
        )
    return checkpointed(wide.select(F.inline(F.array(*rows))))


COLUMN_FIELDS = [
    "column_name", "data_type", "nullable", "null_count", "null_percentage", "unique_count",
    "unique_percentage", "min_value", "max_value", "mean_value", "std_dev", "top_values", "bounded_values",
    "has_special_chars", "is_potential_phi", "date_format",
]


def profile(
    df: DataFrame, table_name: str, max_distinct: int = MAX_DISTINCT, approx_distinct: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Column profiles and the table profile of ``df``, from two passes over the table.

    With ``approx_distinct`` the distinct counts are HyperLogLog estimates
    (relative error about 2%) computed in the statistics pass itself, which
    then reads the table once; the gated value-count pass stays exact.

    Returns ``(columns, table)``: one row per column (``COLUMN_FIELDS``), and
    one row with table_name, row_count, column_count, data_quality_score,
    estimated_size_mb, total_bytes and the nested column profiles.
    """
    stats = column_statistics(df, approx_distinct)
    gated = [r["column_name"] for r in stats.where(F.col("unique_count") <= max_distinct).select("column_name").collect()]
    counts = value_counts(df, gated)
    top = (
        top_values(df, columns=gated, counts=counts)
        .groupBy("column_name")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "value", "count"))).alias("t"))
        .select(
            "column_name",
            F.transform("t", lambda x: F.struct(x["value"].alias("value"), x["count"].alias("count"))).alias(
                "top_values"
            ),
        )
    )
    bounded = bounded_values(df, columns=gated, counts=counts)
    gated_flag = F.col("unique_count") <= max_distinct
    columns = (
        stats.join(top, "column_name", "left")
        .join(bounded, "column_name", "left")
        .select(
            *COLUMN_FIELDS[:11],
            F.when(gated_flag, F.coalesce("top_values", F.array().cast("array<struct<value:string,count:bigint>>"))).alias(
                "top_values"
            ),
            F.when(gated_flag, F.col("bounded_values")).alias("bounded_values"),
            "has_special_chars",
            (F.col("by_name") | F.col("by_value")).alias("is_potential_phi"),
            "date_format",
            "ordinal",
        )
    )
    empty = df.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("row_count"), F.lit(0).cast("long").alias("total_bytes")
    )
    sizes = stats.agg(F.max("rows").alias("row_count"), F.sum("bytes").cast("long").alias("total_bytes"))
    sizes = sizes if df.columns else empty
    nested = columns.agg(
        quality_score_from(columns).alias("data_quality_score"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("ordinal", F.struct(*COLUMN_FIELDS).alias("c")))), lambda x: x["c"]
        ).alias("columns"),
    )
    table = sizes.crossJoin(nested).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        "data_quality_score",
        ratio_half_up(F.coalesce("total_bytes", F.lit(0)), F.lit(1048576)).alias("estimated_size_mb"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        "columns",
    )
    return columns.orderBy("ordinal").select(*COLUMN_FIELDS), table


def profile_columns(df: DataFrame, table_name: str = "", max_distinct: int = MAX_DISTINCT) -> DataFrame:
    """One profile row per column (``COLUMN_FIELDS``)."""
    return profile(df, table_name, max_distinct)[0]


def profile_table(df: DataFrame, table_name: str, max_distinct: int = MAX_DISTINCT) -> DataFrame:
    """One row per table: counts, quality score, size and nested column profiles."""
    return profile(df, table_name, max_distinct)[1]
