"""Streaming roll-ups end equal to the batch roll-ups, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from lakelens.operators import sessions as S
from lakelens.streaming import sessions as L
from lakelens.workspace import read_table
from tests.compare import assert_same_rows


def split_into_files(df, folder, parts=4):
    """Write the rows as ``parts`` files, each part also repeating rows of the previous one."""
    bucket = F.abs(F.xxhash64(*df.columns[:3])) % parts
    tagged = df.withColumn("_b", bucket)
    for i in range(parts):
        part = tagged.where(F.col("_b") == i)
        repeat = tagged.where(F.col("_b") == (i - 1) % parts).limit(5)
        part.unionByName(repeat).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def stage(src_root, dst, names):
    """Expose the given part folders' files in the stream source folder."""
    os.makedirs(dst, exist_ok=True)
    for n in names:
        for f in os.listdir(os.path.join(src_root, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src_root, n, f), os.path.join(dst, f"{n}-{f}"))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_status_stream_equals_batch(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    messages = read_table(spark, folder, "messages")
    sessions = read_table(spark, folder, "sessions")
    split_into_files(messages, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "source")
    stage(os.path.join(scratch, "parts"), src, ["part0", "part1"])
    table, cp = os.path.join(scratch, "status"), os.path.join(scratch, "cp")
    L.status_stream(spark, src, sessions, table, cp, max_files_per_trigger=1).awaitTermination()
    stage(os.path.join(scratch, "parts"), src, ["part2", "part3"])
    L.status_stream(spark, src, sessions, table, cp, max_files_per_trigger=1).awaitTermination()
    got = L.read_state_table(spark, table)
    expected = S.session_status(sessions, messages).join(messages.select("session_id").distinct(), "session_id")
    cols = ["session_id", "status", "message_count", "last_activity"]
    assert_same_rows(got.select(cols).collect(), expected.select(cols).collect(), cols)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_completion_stream_equals_batch(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    captures = read_table(spark, folder, "captures")
    split_into_files(captures, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "source")
    stage(os.path.join(scratch, "parts"), src, ["part0", "part1", "part2"])
    table, cp = os.path.join(scratch, "completion"), os.path.join(scratch, "cp")
    L.completion_stream(spark, src, table, cp, max_files_per_trigger=1).awaitTermination()
    stage(os.path.join(scratch, "parts"), src, ["part3"])
    L.completion_stream(spark, src, table, cp, max_files_per_trigger=1).awaitTermination()
    got = L.read_state_table(spark, table)
    expected = S.completion(captures)
    assert_same_rows(got.collect(), expected.select(*got.columns).collect(), got.columns)


def test_history_stream_keeps_each_distinct_row_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    messages = read_table(spark, folder, "messages")
    split_into_files(messages, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "source")
    stage(os.path.join(scratch, "parts"), src, ["part0", "part1"])
    table, cp = os.path.join(scratch, "history"), os.path.join(scratch, "cp")
    L.history_stream(spark, src, table, cp, max_files_per_trigger=1).awaitTermination()
    stage(os.path.join(scratch, "parts"), src, ["part2", "part3"])
    L.history_stream(spark, src, table, cp, max_files_per_trigger=1).awaitTermination()
    got = spark.read.schema(L.MESSAGE_SCHEMA).parquet(table)
    expected = S.distinct_messages(messages)
    assert_same_rows(got.collect(), expected.select(*got.columns).collect(), got.columns)


def test_compaction_keeps_the_current_rows(spark, scratch):
    root, new_root = os.path.join(scratch, "changes"), os.path.join(scratch, "compacted")
    for batch_id, rows in enumerate([[("s1", 1), ("s2", 1)], [("s1", 2)], [("s1", 2)]]):
        L.append_changes(spark.createDataFrame(rows, "session_id string, n long"), batch_id, root)
    assert L.compact_state_table(spark, root, new_root) == 2
    got = sorted(map(tuple, L.read_state_table(spark, new_root).collect()))
    assert got == sorted(map(tuple, L.read_state_table(spark, root).collect())) == [("s1", 2), ("s2", 1)]


def test_watermarked_dedup_with_a_long_delay_equals_exact(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    messages = read_table(spark, folder, "messages")
    sessions = read_table(spark, folder, "sessions")
    split_into_files(messages, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "source")
    stage(os.path.join(scratch, "parts"), src, ["part0", "part1", "part2", "part3"])
    table, cp = os.path.join(scratch, "status"), os.path.join(scratch, "cp")
    L.status_stream(spark, src, sessions, table, cp, max_files_per_trigger=1, watermark="3650 days").awaitTermination()
    got = L.read_state_table(spark, table)
    expected = S.session_status(sessions, messages).join(messages.select("session_id").distinct(), "session_id")
    cols = ["session_id", "status", "message_count", "last_activity"]
    assert_same_rows(got.select(cols).collect(), expected.select(cols).collect(), cols)
