"""Detection of columns that may hold personal or health data.

Two signals: the column name (a fixed list of fragments, checked on the
schema only) and the values (six patterns, counted over every row in one
aggregate per table). The value scan is one ``count_if`` per column and
pattern inside a single partial/final aggregate, so the shuffle is one row
per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.functions.detect import JAVA_PATTERNS, any_pattern, name_fragments, pattern_hits, value_tested
from lakelens.functions.rows import row_digest
from lakelens.functions.text import pct_half_up, value_text
from lakelens.operators.profile import col


def sensitive_by_name(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the name fragments it matches and whether it matches any."""
    rows = [(table_name, c, name_fragments(c), bool(name_fragments(c))) for c in df.columns]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, matched_fragments array<string>, by_name boolean"
    )


def sensitive_matches(df: DataFrame, table_name: str) -> DataFrame:
    """One row per scanned column and pattern: rows matching and their percentage."""
    fields = [(f.name, f.dataType) for f in df.schema.fields if value_tested(f.dataType)]
    schema = (
        "table_name string, column_name string, pattern string, matched_rows bigint, matched_percentage double"
    )
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    names = list(JAVA_PATTERNS)
    # text forms once per column, referenced by every pattern
    base = df.select(*[value_text(col(n), t).alias(f"_t{i}") for i, (n, t) in enumerate(fields)])
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, _ in enumerate(fields):
        hits = pattern_hits(f"_t{i}")
        aggs += [F.count_if(hits[p]).alias(f"m{i}_{j}") for j, p in enumerate(names)]
    wide = base.agg(*aggs)
    cells = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(p).alias("pattern"),
            F.col(f"m{i}_{j}").alias("matched_rows"),
            F.col("rows").alias("rows"),
        )
        for i, (n, _) in enumerate(fields)
        for j, p in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*cells))).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "pattern",
        "matched_rows",
        pct_half_up(F.col("matched_rows"), F.col("rows")).alias("matched_percentage"),
    )


def sensitive_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: flagged by name, by any value, and either.

    One aggregate per table: a short-circuiting "any pattern" test per value,
    reduced with ``bool_or`` per column.
    """
    fields = [(f.name, f.dataType) for f in df.schema.fields]
    tested = [(i, n, t) for i, (n, t) in enumerate(fields) if value_tested(t)]
    if tested:
        base = df.select(*[value_text(col(n), t).alias(f"_t{i}") for i, n, t in tested])
        wide = base.agg(*[F.bool_or(F.coalesce(any_pattern(f"_t{i}"), F.lit(False))).alias(f"v{i}") for i, _, _ in tested])
        cells = [F.struct(F.lit(n).alias("column_name"), F.coalesce(F.col(f"v{i}"), F.lit(False)).alias("by_value"))
                 for i, n, _ in tested]
        values = wide.select(F.inline(F.array(*cells)))
    else:
        values = df.sparkSession.createDataFrame([], "column_name string, by_value boolean")
    by_name = sensitive_by_name(df, table_name)
    return by_name.join(values, "column_name", "left").select(
        "table_name",
        "column_name",
        "by_name",
        F.coalesce("by_value", F.lit(False)).alias("by_value"),
        (F.col("by_name") | F.coalesce("by_value", F.lit(False))).alias("is_potential_phi"),
    )


def message_sensitive_scan(messages: DataFrame) -> DataFrame:
    """Per session: messages scanned, messages with personal data, and the patterns found.

    Exact repeated rows are one message. Patterns are tested on every row
    where the data lies; then only (session, row digest, flags) is
    de-duplicated, so the shuffle never carries message texts.
    """
    hits = pattern_hits("content")
    flags = messages.select(
        "session_id",
        row_digest(messages).alias("_row"),
        F.col("content").isNotNull().alias("_scanned"),
        *[F.coalesce(h, F.lit(False)).alias(f"p_{name}") for name, h in hits.items()],
    ).dropDuplicates(["session_id", "_row"])
    flagged = reduce(lambda a, b: a | b, [F.col(f"p_{name}") for name in hits])
    agg = flags.groupBy("session_id").agg(
        F.count_if("_scanned").alias("messages_scanned"),
        F.count_if(flagged).alias("messages_flagged"),
        *[F.bool_or(f"p_{name}").alias(f"p_{name}") for name in hits],
    )
    found = F.filter(
        F.array(*[F.when(F.col(f"p_{name}"), F.lit(name)) for name in sorted(hits)]),
        lambda x: x.isNotNull(),
    )
    return agg.select("session_id", "messages_scanned", "messages_flagged", found.alias("patterns_found"))


def redact_content(messages: DataFrame) -> DataFrame:
    """The messages with personal data in ``content`` replaced, and ``redactions``, the number of replacements.

    The patterns are applied one after another, each to what the one before
    left; a match becomes the pattern's name in brackets, such as ``[email]``.
    Null content stays null and counts 0.
    """
    out = messages.withColumn("redactions", F.lit(0))
    for name, pattern in JAVA_PATTERNS.items():
        found = F.coalesce(F.regexp_count("content", F.lit(pattern)), F.lit(0))
        replaced = F.regexp_replace("content", pattern, f"[{name}]")
        out = out.withColumns({"redactions": F.col("redactions") + found, "content": replaced})
    return out
