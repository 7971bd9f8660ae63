"""Session roll-up jobs over the capture and message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelens.operators import sessions as S
from lakelens.workspace import read_table, read_version, run_dir, write_version


def _captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


def session_latest_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: the latest capture of each single-valued section."""
    return S.latest_sections(_captures(spark, folder))


def session_section_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: the items of each list section in capture order, with names."""
    return S.section_lists(_captures(spark, folder))


def session_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of captures per session and section."""
    return S.running_totals(_captures(spark, folder))


def session_completion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: whether each required section was captured."""
    return S.completion_flags(_captures(spark, folder))


def session_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: completion percentage, completed and remaining sections."""
    return S.completion(_captures(spark, folder))


def session_context_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: project line, names and types per section, NFR coverage."""
    return S.context_summary(_captures(spark, folder))


def session_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: captures of each list section."""
    return S.item_counts(_captures(spark, folder))


def session_context_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation notes with the running number of notes of the session."""
    return S.context_notes(_captures(spark, folder))


def session_cross_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each cross-section validation judged on what its session held before it."""
    return S.cross_checks(_captures(spark, folder))


def session_message_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: the distinct messages in order."""
    return S.message_history(read_table(spark, folder, "messages"))


def session_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status, message count, last activity and completion of every session."""
    return S.session_status(
        read_table(spark, folder, "sessions"), read_table(spark, folder, "messages"), _captures(spark, folder)
    )


def session_export_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON object per session (metadata and state) and return the exported rows."""
    rows = S.session_export(
        read_table(spark, folder, "sessions"), read_table(spark, folder, "messages"), _captures(spark, folder)
    )
    out = f"{out_dir or run_dir(spark, 'session_export_json')}/sessions_json"
    rows.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    return spark.read.schema(rows.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)


def requirements_document(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build each session's requirements document, write one JSON document per session, return them.

    Documents are written as a new version of ``<out_dir>/documents``; the
    latest version is the current set, so a rerun into the same folder
    replaces every session's document without removing earlier files.
    """
    docs = S.requirements_document(_captures(spark, folder))
    root = f"{out_dir or run_dir(spark, 'requirements_document')}/documents"
    version = write_version(docs, root, fmt="json")
    return read_version(spark, root, version, fmt="json", schema=docs.schema)


def agent_response_latency(spark: SparkSession, folder: str, slow_seconds: float = S.SLOW_RESPONSE_SECONDS) -> DataFrame:
    """Per agent: responses, timed responses, mean and maximum processing seconds, responses slower than 5 s."""
    return S.response_latency(read_table(spark, folder, "messages"), slow_seconds)


def session_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose agent responses took longer than their recorded processing time, with the greatest overrun."""
    return S.late_responses(read_table(spark, folder, "messages"))


def session_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every session whole, as one JSON object, and return the sessions."""
    tables = [read_table(spark, folder, name) for name in ("sessions", "messages", "captures")]
    out = out_dir or run_dir(spark, "session_archive")
    S.session_archive(*tables).write.parquet(f"{out}/sessions")
    rows = spark.read.parquet(f"{out}/sessions")
    rows.write.option("ignoreNullFields", False).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{out}/sessions_json")
    return rows
