"""CSV upload jobs over the upload_lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelens.sources import uploads as U
from lakelens.workspace import read_table, run_dir


def ingest_csv_uploads(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse every uploaded file, load one typed table per header, quarantine bad lines.

    Returns the good lines as (file_name, line_no, column_name, value).
    """
    lines = read_table(spark, folder, "upload_lines").select("file_name", "line_no", "line")
    return U.ingest(lines, out_dir or run_dir(spark, "ingest_csv_uploads"))


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that cannot be parsed, with the reason."""
    lines = read_table(spark, folder, "upload_lines").select("file_name", "line_no", "line")
    return U.rejected_lines(U.parse_lines(lines))


def publish_uploaded_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all uploaded files, publish one cleaned table per header, and return what became of every line."""
    out = out_dir or run_dir(spark, "publish_uploaded_tables")
    U.ingest(read_table(spark, folder, "upload_lines").select("file_name", "line_no", "line"), out)
    return U.publish(spark, out)
