"""Profiling, sensitive-data and size jobs over a folder of tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.functions.text import ratio_half_up
from lakelens.operators import discovery, document_schema, keys, loads, personal_index
from lakelens.operators import profile as P
from lakelens.operators import sensitive as S
from lakelens.plans import PROFILED_TABLES, REGISTRY_TABLES, SCANNED_TABLES, SESSION_TABLES
from lakelens.workspace import read_table, run_dir


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def profile_columns(spark: SparkSession, folder: str, table: str = "candidates") -> DataFrame:
    """One profile row per column of a table."""
    return P.profile_columns(read_table(spark, folder, table), table)


def column_logical_types(spark: SparkSession, folder: str, table: str = "messages") -> DataFrame:
    """The declared type of every column."""
    return P.logical_types(read_table(spark, folder, table))


def column_null_stats(spark: SparkSession, folder: str, table: str = "candidates") -> DataFrame:
    """Nulls (and NaN) per column, their share of rows and a nullable flag."""
    return P.null_stats(read_table(spark, folder, table))


def column_distinct_stats(spark: SparkSession, folder: str, table: str = "candidates") -> DataFrame:
    """Exact distinct non-null values per column and their share of all rows."""
    return P.distinct_stats(read_table(spark, folder, table))


def column_distinct_approx(spark: SparkSession, folder: str, table: str = "messages") -> DataFrame:
    """Approximate distinct non-null values per column (HyperLogLog)."""
    return P.distinct_approx(read_table(spark, folder, table))


def column_numeric_stats(spark: SparkSession, folder: str, table: str = "job_postings") -> DataFrame:
    """Minimum, maximum, mean and sample standard deviation of numeric columns."""
    return P.numeric_stats(read_table(spark, folder, table))


def column_top_values(spark: SparkSession, folder: str, table: str = "job_postings") -> DataFrame:
    """The ten most frequent values of columns with at most 20 distinct values."""
    return P.top_values(read_table(spark, folder, table))


def column_bounded_values(spark: SparkSession, folder: str, table: str = "job_postings") -> DataFrame:
    """For columns with at most 20 distinct values: all values sorted, null last."""
    return P.bounded_values(read_table(spark, folder, table))


def column_special_chars(spark: SparkSession, folder: str, table: str = "candidates") -> DataFrame:
    """Rows of each text column holding a character other than letters, digits, '_' or space."""
    return P.special_chars(read_table(spark, folder, table))


def column_date_format(spark: SparkSession, folder: str, table: str = "raw_employers") -> DataFrame:
    """For date-like columns: values tested and the first of six formats all values fit."""
    return P.date_formats(read_table(spark, folder, table))


def column_sample_values(spark: SparkSession, folder: str, table: str = "candidates", n: int = 100) -> DataFrame:
    """The first 100 non-null values of every column under the full-row order, as text."""
    return P.sample_values(read_table(spark, folder, table), n)


def capped_row_sample(spark: SparkSession, folder: str, table: str = "candidates", n: int = 10_000) -> DataFrame:
    """The first n rows (default 10 000) of a table under the full-row order."""
    return P.sample_rows(read_table(spark, folder, table), n)


def table_row_column_count(
    spark: SparkSession, folder: str, tables: list[str] = REGISTRY_TABLES + SESSION_TABLES
) -> DataFrame:
    """Rows (repeats counted) and top-level columns of each table."""
    parts = []
    for name in tables:
        df = read_table(spark, folder, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
        )
    return _union(parts)


def table_size_estimate(spark: SparkSession, folder: str, tables: list[str] = PROFILED_TABLES) -> DataFrame:
    """Bytes of all values and the size in MiB of each table."""
    parts = [
        P.size_estimate(read_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "*")
        for name in tables
    ]
    return _union(parts)


def table_quality_score(spark: SparkSession, folder: str, tables: list[str] = PROFILED_TABLES) -> DataFrame:
    """Quality score 0-100 of each table from null and distinct percentages."""
    parts = [
        P.quality_score(read_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "data_quality_score")
        for name in tables
    ]
    return _union(parts)


def profile_tables(
    spark: SparkSession, folder: str, tables: list[str], out_dir: str, parallel: int = 4
) -> DataFrame:
    """Profile each table, write table profiles with nested column profiles, return them.

    Each table's profile is an independent chain of small jobs, so up to
    ``parallel`` tables are profiled at once from a thread pool; Spark runs
    their jobs concurrently on the same executors.
    """

    def one(name: str) -> str:
        path = f"{out_dir}/table_profiles/table_name={name}"
        P.profile_table(read_table(spark, folder, name), name).drop("table_name").write.mode("errorifexists").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        list(pool.map(one, tables))
    profiles = spark.read.parquet(f"{out_dir}/table_profiles")
    return profiles.select("table_name", *[c for c in profiles.columns if c != "table_name"])


def profile_table_summary(
    spark: SparkSession, folder: str, tables: list[str] = PROFILED_TABLES, out_dir: str | None = None
) -> DataFrame:
    """One row per table: rows, columns, quality score, estimated size; profiles are written."""
    out_dir = out_dir or run_dir(spark, "profile_table_summary")
    profiles = profile_tables(spark, folder, tables, out_dir)
    return profiles.select("table_name", "row_count", "column_count", "data_quality_score", "estimated_size_mb")


def _scanned(spark: SparkSession, folder: str, tables: list[str]) -> list[tuple[str, DataFrame]]:
    return [(name, read_table(spark, folder, name)) for name in tables]


def sensitive_by_name(spark: SparkSession, folder: str, tables: list[str] = SCANNED_TABLES) -> DataFrame:
    """Columns whose names suggest personal or health data."""
    return _union([S.sensitive_by_name(df, name) for name, df in _scanned(spark, folder, tables)])


def sensitive_value_matches(spark: SparkSession, folder: str, tables: list[str] = SCANNED_TABLES) -> DataFrame:
    """Rows of every column matching each of six personal-data patterns."""
    return _union([S.sensitive_matches(df, name) for name, df in _scanned(spark, folder, tables)])


def sensitive_columns(spark: SparkSession, folder: str, tables: list[str] = SCANNED_TABLES) -> DataFrame:
    """Columns that may hold personal or health data, by name or by any value."""
    return _union([S.sensitive_columns(df, name) for name, df in _scanned(spark, folder, tables)])


def message_log_sensitive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: messages scanned, messages with personal data, patterns found."""
    return S.message_sensitive_scan(read_table(spark, folder, "messages"))


RECOMMENDATIONS = [
    ("null", "Columns with many nulls: add not-null rules at the source or fill defaults"),
    ("id", "Key-like columns with repeated values: check for duplicate loads and enforce uniqueness"),
    ("rare", "Columns with almost no distinct values: check whether they carry information"),
    ("phi", "Columns with personal or health data: mask or restrict access before sharing"),
]


def discover_source_report(
    spark: SparkSession,
    folder: str,
    source_name: str = "recruiting",
    tables: list[str] = ["candidates", "job_postings", "raw_employers"],
    out_dir: str | None = None,
) -> DataFrame:
    """Profile every table of a source and write column profiles, table profiles and the report row."""
    out_dir = out_dir or run_dir(spark, "discover_source_report")
    profiles = profile_tables(spark, folder, tables, out_dir)
    columns = profiles.select("table_name", F.explode("columns").alias("c")).select("table_name", "c.*")
    columns.write.mode("errorifexists").parquet(f"{out_dir}/column_profiles")
    columns = spark.read.parquet(f"{out_dir}/column_profiles")
    flags = columns.agg(
        F.array_sort(
            F.collect_list(F.when(F.col("is_potential_phi"), F.concat_ws(".", "table_name", "column_name")))
        ).alias("phi_columns"),
        F.bool_or(F.col("null_percentage") > 20).alias("null"),
        F.bool_or(F.lower("column_name").contains("id") & (F.col("unique_percentage") < 90)).alias("id"),
        F.bool_or(F.col("unique_percentage") < 1).alias("rare"),
        F.bool_or(F.col("is_potential_phi")).alias("phi"),
    )
    totals = profiles.agg(
        F.count(F.lit(1)).alias("total_tables"),
        F.sum("row_count").alias("total_rows"),
        ratio_half_up(F.sum(F.round(F.col("estimated_size_mb") * 100).cast("long")), F.lit(100)).alias("total_size_mb"),
        ratio_half_up(F.sum(F.round(F.col("data_quality_score") * 100).cast("long")), F.count(F.lit(1)) * 100).alias(
            "mean_quality_score"
        ),
    )
    recs = F.filter(F.array(*[F.when(F.col(k), F.lit(text)) for k, text in RECOMMENDATIONS]), lambda x: x.isNotNull())
    report = totals.crossJoin(flags).select(
        F.lit(source_name).alias("source_name"),
        F.col("total_tables").cast("long").alias("total_tables"),
        F.col("total_rows").cast("long").alias("total_rows"),
        "total_size_mb",
        "phi_columns",
        "mean_quality_score",
        recs.alias("recommendations"),
    )
    report.write.mode("errorifexists").parquet(f"{out_dir}/source_report")
    return spark.read.parquet(f"{out_dir}/source_report")


def redact_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the message log without personal data in its texts, and return it."""
    out = run_dir(spark, "redacted-messages")
    S.redact_content(read_table(spark, folder, "messages")).write.parquet(out)
    return spark.read.parquet(out)


#: Columns that name a record of each table searched for personal data.
RECORD_KEYS = {
    "candidates": ["candidate_id"], "job_postings": ["job_id"], "raw_employers": ["employer_id"],
    "registry_users": ["user_id"], "messages": ["message_id"], "upload_lines": ["file_name", "line_no"],
}


def personal_data_index(
    spark: SparkSession, folder: str, record_keys: dict[str, list[str]] = RECORD_KEYS, out_dir: str | None = None
) -> DataFrame:
    """Write an index from every piece of personal data to the records that hold it, and return it."""
    parts = [
        personal_index.personal_values(read_table(spark, folder, table), table, F.concat_ws(":", *[F.col(k).cast("string") for k in keys]))
        for table, keys in record_keys.items()
    ]
    return personal_index.write_index(_union(parts), out_dir or run_dir(spark, "personal_data_index"))


def discover_document_schema(spark: SparkSession, folder: str, table: str = "source_documents") -> DataFrame:
    """Every path in the documents of each collection, with its types, how common they are and where they conflict."""
    return document_schema.document_schema(read_table(spark, folder, table))


JOINED_TABLES = [
    "agents", "api_clients", "registry_users", "entitlements", "sessions", "messages", "captures", "candidates", "job_postings", "raw_employers",
]


def discover_join_columns(spark: SparkSession, folder: str, tables: list[str] = JOINED_TABLES) -> DataFrame:
    """Pairs of columns of different tables that share values, with how much of one the other covers."""
    return discovery.join_columns({t: read_table(spark, folder, t) for t in tables})


def profile_drift(spark: SparkSession, folder: str, table: str = "raw_employers", load: str = "loaded_at") -> DataFrame:
    """Each load of a table against the load before it, column by column."""
    return discovery.load_drift(read_table(spark, folder, table), load)


def profile_documents(documents: DataFrame, out_dir: str) -> DataFrame:
    """Profile a document collection by its keys and write it as a table with one column per key."""
    keys = discovery.document_keys(documents)
    keys.write.parquet(f"{out_dir}/keys")
    keys = documents.sparkSession.read.parquet(f"{out_dir}/keys")
    names = [r["column_name"] for r in keys.select("column_name").collect()]
    discovery.documents_as_table(documents, names).write.parquet(f"{out_dir}/documents")
    return keys


def discover_unique_keys(spark: SparkSession, folder: str, tables: list[str] = [*JOINED_TABLES, "upload_lines"]) -> DataFrame:
    """All minimal sets of columns that identify the rows of each table."""
    with ThreadPoolExecutor(4) as pool:  # each table takes several short jobs in a row
        return _union(list(pool.map(lambda t: keys.unique_keys(read_table(spark, folder, t), t), tables)))


def distinct_counts_by_day(
    spark: SparkSession, folder: str, table: str = "messages", time: str = "sent_at", out_dir: str | None = None
) -> DataFrame:
    """Summarise a log by day and estimate each column's distinct values, of every day and up to it."""
    out = out_dir or run_dir(spark, "distinct_counts_by_day")
    loads.summarise_days(read_table(spark, folder, table), time, out)
    return loads.distinct_by_day(spark, out)
