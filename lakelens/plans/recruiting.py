"""Recruiting-source jobs: employer merge, cleaned candidates, jobs per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators import loads as L
from lakelens.operators import writes as W
from lakelens.operators.sql import publish_view
from lakelens.workspace import read_table, read_version, run_dir, write_version

EMPLOYER_ORDER = ["loaded_at", "name", "city", "industry", "website", "phone", "employee_count"]


def merge_employer_loads(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """One current row per employer (latest load wins, in whatever order loads arrive), kept in the employers table."""
    raw = read_table(spark, folder, "raw_employers")
    root = table_root or f"{run_dir(spark, 'merge_employer_loads')}/employers"
    try:
        loads = read_version(spark, root).unionByName(raw)
    except FileNotFoundError:
        loads = raw
    version = write_version(W.latest_per_key(loads, "employer_id", EMPLOYER_ORDER), root)
    return read_version(spark, root, version)


def employer_version_history(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Every version of every employer with the time it was valid, from the loads applied to the keyed employers table."""
    raw = read_table(spark, folder, "raw_employers")
    root = table_root or f"{run_dir(spark, 'employer_version_history')}/employers"
    L.apply_loads(raw, root, "employer_id", "loaded_at", EMPLOYER_ORDER)
    return L.version_history(L.loaded_rows(spark, root, raw.schema), "employer_id", "loaded_at")


def materialize_cleaned_candidates(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write a cleaned copy of candidates under a new name and return it."""
    cleaned = W.clean_table(read_table(spark, folder, "candidates"))
    out = out_path or f"{run_dir(spark, 'materialize_cleaned_candidates')}/candidates_clean"
    cleaned.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def jobs_by_city(spark: SparkSession, folder: str, view_name: str = "jobs_by_city") -> DataFrame:
    """Distinct job postings per trimmed city (case kept, empty as null), published as a view."""
    jobs = read_table(spark, folder, "job_postings")
    city = F.nullif(F.regexp_replace(F.col("city"), r"^\s+|\s+$", ""), F.lit(""))
    counts = W.count_distinct_by(jobs, city, "job_id", "city", "job_count")
    return publish_view(counts, view_name)
