"""Keyed writes and cleaning on small tables built for the test."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakelens.operators import writes as W
from lakelens.workspace import read_version, write_version


def test_strict_insert_violations(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v long")
    batch = spark.createDataFrame([("b", 3), ("c", 4), ("c", 5), (None, 6), ("d", 7)], "id string, v long")
    got = sorted((r["id"] or "", r["reason"]) for r in W.insert_violations(cur, batch, "id").collect())
    assert got == [("", "null_key"), ("b", "exists"), ("c", "repeated_in_batch")]
    with pytest.raises(W.InsertConflict):
        W.insert_strict(cur, batch, "id")
    ok = W.insert_strict(cur, batch.where("id = 'd'"), "id")
    assert sorted(r["id"] for r in ok.collect()) == ["a", "b", "d"]


def test_upsert_last_in_batch_wins_whole_row(spark):
    cur = spark.createDataFrame([("a", "x", 1), ("b", "y", 1)], "id string, note string, v long")
    batch = spark.createDataFrame([("b", None, 1), ("b", "new", 2), ("c", "z", 1), (None, "n", 3)], "id string, note string, o long")
    nxt = W.upsert(cur, batch.withColumnRenamed("o", "v"), ["id"], ["v"])
    assert sorted(tuple(r) for r in nxt.collect()) == [("a", "x", 1), ("b", "new", 2), ("c", "z", 1)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 5)), max_size=12))
def test_upsert_is_idempotent(spark, batch_rows):
    cur = spark.createDataFrame([("a", 0), ("e", 0)], "id string, v long")
    batch = spark.createDataFrame(batch_rows, "id string, v long")
    once = W.upsert(cur, batch, ["id"], ["v"])
    twice = W.upsert(once, batch, ["id"], ["v"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_insert_ignore_numbers_new_pairs_after_max(spark):
    cur = spark.createDataFrame([(5, "c1", "a1"), (9, "c2", "a1")], "id long, client_id string, agent_id string")
    batch = spark.createDataFrame([("c1", "a1"), ("c3", "a1"), ("c3", "a1"), ("c0", "a2"), (None, "a3")], "client_id string, agent_id string")
    added = sorted(tuple(r) for r in W.insert_ignore(cur, batch, ["client_id", "agent_id"], "id").collect())
    assert added == [(10, "c0", "a2"), (11, "c3", "a1")]


def test_defaults_fill_missing_columns_only(spark):
    batch = spark.createDataFrame([("a", None), ("a", None)], "id string, name string")
    out = W.apply_defaults(batch, [("id", "string"), ("name", "string"), ("flag", "boolean")], {"flag": F.lit(False)})
    assert [tuple(r) for r in out.collect()] == [("a", None, False), ("a", None, False)]


def test_latest_per_key_ties_by_text_null_lowest(spark):
    rows = [(1, None, 5), (1, "b", 5), (1, "a", 5), (2, "z", 1), (None, "q", 9)]
    df = spark.createDataFrame(rows, "k long, name string, t long")
    got = sorted(tuple(r) for r in W.latest_per_key(df, "k", ["t", "name"]).collect())
    assert got == [(1, "b", 5), (2, "z", 1)]


def test_clean_table(spark):
    rows = [(1, " a\t\r\n", float("nan")), (1, "a", float("nan")), (None, "  ", None), (2, "A b", 1.0), (2, "A b ", 1.0)]
    df = spark.createDataFrame(rows, "k long, s string, x double")
    got = sorted((r["k"], r["s"]) for r in W.clean_table(df).collect())
    assert got == [(1, "a"), (2, "A b")]


def test_versions_append_and_read_latest(spark, scratch):
    df = spark.createDataFrame([(1,)], "x long")
    assert write_version(df, scratch) == 0
    assert write_version(df.union(df), scratch) == 1
    assert read_version(spark, scratch).count() == 2
    assert read_version(spark, scratch, 0).count() == 1


def test_dense_sequence_is_consecutive_across_partitions(spark):
    from lakelens.functions.rows import dense_sequence

    df = spark.range(0, 2000, 1, 8).selectExpr("cast((id * 7919) % 2000 as string) as k")
    numbered = dense_sequence(df, [F.col("k").asc()], 100, name="n").collect()
    got = sorted((r["n"], r["k"]) for r in numbered)
    assert [n for n, _ in got] == list(range(101, 2101))
    assert [k for _, k in got] == sorted(k for _, k in got)
