"""Session roll-ups kept live while the logs are read as streams.

All three jobs use Structured Streaming's own state and checkpoints:

* exact repeated rows — also across micro-batches and after a restart — are
  dropped by streaming ``dropDuplicates`` on a SHA-256 digest of the whole
  row (maps as sorted entries), so the state holds 32 bytes per distinct
  row instead of the row itself;
* the per-session aggregate (``groupBy(session_id)``) runs in update mode;
  each micro-batch appends its changed sessions, tagged with the batch id,
  to a change table (:func:`append_changes`) — cost proportional to the
  changes, nothing rewritten; :func:`read_state_table` returns the latest
  row per session, and a replayed batch only repeats identical rows;
* the message history sink is Spark's exactly-once parquet file sink.

Without a watermark the de-duplication state grows with the number of
distinct rows (exact whatever the delay of a copy); pass ``watermark`` to
bound it, and use the RocksDB state store provider at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakelens.functions.rows import row_digest
from lakelens.operators import sessions as S

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("agent_id", T.StringType()),
    ]
)
CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("section", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    ]
)


def read_log(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_stream(stream: DataFrame, time_column: str | None = None, watermark: str | None = None) -> DataFrame:
    """Exact copies dropped, also across micro-batches and restarts.

    Without ``watermark`` every distinct row's digest stays in the state for
    good (exact whatever the delay). With ``watermark`` (e.g. ``"7 days"`` on
    ``time_column``) the state keeps digests only that long: copies arriving
    later than that after the original are no longer recognised.
    """
    keyed = stream.withColumn("_row", row_digest(stream))
    if watermark:
        return keyed.withWatermark(time_column, watermark).dropDuplicatesWithinWatermark(["_row"]).drop("_row")
    return keyed.dropDuplicates(["_row"]).drop("_row")


BATCH_COLUMN = "_batch"


def append_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append a micro-batch's changed rows, tagged with the batch id, to the change table at ``root``.

    Nothing written before is replaced or removed. A replayed micro-batch
    appends the same rows with the same id again, which readers collapse.
    """
    batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(root)


def read_state_table(spark: SparkSession, root: str, keys: list[str] = ["session_id"]) -> DataFrame:
    """The current row per key of a change table kept by a live job: the one from the latest batch.

    A grouped ``max_by`` with map-side combining, so the read stays parallel
    however many batches have been appended.
    """
    changes = spark.read.parquet(root)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def _run(query_writer, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def status_stream(
    spark: SparkSession,
    source: str,
    sessions: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger: str = "availableNow",
    max_files_per_trigger: int | None = None,
    watermark: str | None = None,
) -> StreamingQuery:
    """Start the live session-status job; the status table is at ``table_root``.

    ``watermark`` bounds the de-duplication state (see :func:`distinct_stream`).
    """
    messages = distinct_stream(read_log(spark, source, MESSAGE_SCHEMA, max_files_per_trigger), "sent_at", watermark)
    state = S.message_state(messages, rows_are_distinct=True)
    starts = sessions.select("session_id", "created_at")

    def update(batch: DataFrame, batch_id: int) -> None:
        # only the sessions changed in this micro-batch are looked up and aggregated
        rows = (
            batch.join(starts, "session_id", "left")
            .groupBy("session_id", "status", "message_count", "last_input_at")
            .agg(F.max("created_at").alias("created_at"))
            .select("session_id", "status", "message_count", F.greatest("created_at", "last_input_at").alias("last_activity"))
        )
        append_changes(rows, batch_id, table_root)

    return _run(state.writeStream.outputMode("update").foreachBatch(update), checkpoint, trigger)


def completion_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    trigger: str = "availableNow",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the live completion job; the completion table is at ``table_root``."""
    captures = read_log(spark, source, CAPTURE_SCHEMA, max_files_per_trigger).dropDuplicates(["session_id", "seq"])
    flags = captures.groupBy("session_id").agg(*[F.bool_or(F.col("section") == s).alias(s) for s in S.REQUIRED_SECTIONS])

    def update(batch: DataFrame, batch_id: int) -> None:
        append_changes(S.completion_from_flags(batch), batch_id, table_root)

    return _run(flags.writeStream.outputMode("update").foreachBatch(update), checkpoint, trigger)


def history_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    trigger: str = "availableNow",
    max_files_per_trigger: int | None = None,
    watermark: str | None = None,
) -> StreamingQuery:
    """Start appending distinct messages to the history table at ``table_path`` (exactly once)."""
    messages = distinct_stream(read_log(spark, source, MESSAGE_SCHEMA, max_files_per_trigger), "sent_at", watermark)
    return _run(messages.writeStream.outputMode("append").format("parquet").option("path", table_path), checkpoint, trigger)




def compact_state_table(spark: SparkSession, root: str, new_root: str, keys: list[str] = ["session_id"]) -> int:
    """Write the current row per key of the change table at ``root`` as a new change table at ``new_root``.

    The compacted table holds one row per key, tagged with the latest batch id
    seen, so a live job can continue appending to it; ``root`` is left as it is.
    Returns the number of rows written.
    """
    last = spark.read.parquet(root).agg(F.max(BATCH_COLUMN)).first()[0]
    current = read_state_table(spark, root, keys).withColumn(BATCH_COLUMN, F.lit(last).cast("long"))
    current.write.mode("errorifexists").parquet(new_root)
    return spark.read.parquet(new_root).count()
