"""Data-quality jobs over the registry, session and recruiting tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.functions.patterns import CAPTURE_SECTIONS, MESSAGE_TYPES, USER_ROLES
from lakelens.operators import profile as P
from lakelens.operators import quality as Q
from lakelens.plans import REGISTRY_TABLES, SCHEMAS, SESSION_TABLES, RECRUITING_TABLES
from lakelens.workspace import read_table, run_dir

UNIQUE_KEYS = [
    ("agents", ["id"]),
    ("api_clients", ["client_id"]),
    ("registry_users", ["user_id"]),
    ("registry_users", ["username"]),
    ("entitlements", ["id"]),
    ("entitlements", ["client_id", "agent_id"]),
    ("candidates", ["candidate_id"]),
    ("job_postings", ["job_id"]),
    ("messages", ["message_id"]),
    ("captures", ["seq"]),
]
NOT_NULL = [
    ("agents", ["id", "name", "agent_card_url"]),
    ("api_clients", ["client_id", "name"]),
    ("registry_users", ["user_id", "username"]),
    ("entitlements", ["client_id", "agent_id"]),
]
FOREIGN_KEYS = [
    ("entitlements", "client_id", "api_clients", "client_id"),
    ("entitlements", "agent_id", "agents", "id"),
    ("sessions", "user_id", "registry_users", "user_id"),
    ("messages", "session_id", "sessions", "session_id"),
    ("captures", "session_id", "sessions", "session_id"),
    ("job_postings", "employer_id", "raw_employers", "employer_id"),
]
ACCEPTED = [
    ("registry_users", "role", USER_ROLES),
    ("messages", "message_type", MESSAGE_TYPES),
    ("captures", "section", CAPTURE_SECTIONS),
]
RULES = Q.Rules(unique=UNIQUE_KEYS, not_null=NOT_NULL, foreign_keys=FOREIGN_KEYS, accepted=ACCEPTED)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _load(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def dq_rowcount(spark: SparkSession, folder: str, tables: list[str] = REGISTRY_TABLES + SESSION_TABLES + RECRUITING_TABLES) -> DataFrame:
    """Row count of each table."""
    return _union([Q.row_count(read_table(spark, folder, n), n) for n in tables])


def dq_nulls(spark: SparkSession, folder: str, table: str = "candidates", column: str = "email") -> DataFrame:
    """Rows and null rows of one column."""
    return Q.null_count(read_table(spark, folder, table), table, column)


def check_unique_keys(spark: SparkSession, folder: str, keys=UNIQUE_KEYS) -> DataFrame:
    """Key values held by two or more rows, for every declared unique key."""
    tables = _load(spark, folder, {t for t, _ in keys})
    return _union([Q.duplicate_keys(tables[t], t, k) for t, k in keys])


def check_not_null(spark: SparkSession, folder: str, rules=NOT_NULL) -> DataFrame:
    """Rows breaking each declared not-null rule."""
    tables = _load(spark, folder, {t for t, _ in rules})
    return _union([Q.not_null_violations(tables[t], t, cols) for t, cols in rules])


def check_foreign_keys(spark: SparkSession, folder: str, references=FOREIGN_KEYS) -> DataFrame:
    """Referencing values with no referenced row, with the rows holding them."""
    tables = _load(spark, folder, {t for r in references for t in (r[0], r[2])})
    return _union([Q.orphan_values(tables[c], c, cc, tables[p], pc) for c, cc, p, pc in references])


def check_accepted_values(spark: SparkSession, folder: str, rules=ACCEPTED) -> DataFrame:
    """Values outside the allowed sets of enumerated columns."""
    tables = _load(spark, folder, {t for t, _, _ in rules})
    return _union([Q.rejected_values(tables[t], t, c, allowed) for t, c, allowed in rules])


def run_quality_checks(spark: SparkSession, folder: str, rules: Q.Rules = RULES, out_dir: str | None = None) -> DataFrame:
    """Run every declared check, write the results table and return it."""
    names = (
        {t for t, _ in rules.unique} | {t for t, _ in rules.not_null}
        | {t for r in rules.foreign_keys for t in (r[0], r[2])} | {t for t, _, _ in rules.accepted}
    )
    result = Q.run_checks(_load(spark, folder, names), rules)
    out = f"{out_dir or run_dir(spark, 'run_quality_checks')}/check_results"
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def catalog_table_summary(spark: SparkSession, folder: str, schemas: dict[str, list[str]] = SCHEMAS) -> DataFrame:
    """Per schema: number of tables, their rows and estimated bytes."""
    parts = []
    for schema_name, tables in schemas.items():
        for name in tables:
            df = read_table(spark, folder, name)
            parts.append(
                df.agg(F.count(F.lit(1)).alias("rows"), P.table_bytes(df).alias("bytes")).select(
                    F.lit(schema_name).alias("schema_name"), "rows", "bytes"
                )
            )
    return _union(parts).groupBy("schema_name").agg(
        F.count(F.lit(1)).cast("int").alias("table_count"),
        F.sum("rows").cast("long").alias("total_rows"),
        F.sum("bytes").cast("long").alias("total_bytes"),
    )
