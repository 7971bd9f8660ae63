"""Streaming jobs over the session logs: read the log as a stream, keep tables live.

Each job runs until all files present at start are processed
(``availableNow``), then returns the table it keeps. Run with
``trigger="1 minute"`` (or any interval) to keep it running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelens.streaming import sessions as L
from lakelens.workspace import read_table, run_dir, table_files


def session_status_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Live session status from the message log; ``source`` is a folder of message files (default: the table)."""
    out = out_dir or run_dir(spark, "session_status_stream")
    query = L.status_stream(
        spark, source or table_files(folder, "messages"), read_table(spark, folder, "sessions"),
        f"{out}/session_status", f"{out}/_checkpoint", max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return L.read_state_table(spark, f"{out}/session_status")


def session_completion_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Live completion from the capture log; ``source`` is a folder of capture files (default: the table)."""
    out = out_dir or run_dir(spark, "session_completion_stream")
    query = L.completion_stream(
        spark, source or table_files(folder, "captures"), f"{out}/session_completion", f"{out}/_checkpoint",
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return L.read_state_table(spark, f"{out}/session_completion")


def message_log_append_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Distinct message history from the message log; ``source`` is a folder of message files (default: the table)."""
    out = out_dir or run_dir(spark, "message_log_append_stream")
    query = L.history_stream(
        spark, source or table_files(folder, "messages"), f"{out}/message_history", f"{out}/_checkpoint",
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return spark.read.schema(L.MESSAGE_SCHEMA).parquet(f"{out}/message_history")
