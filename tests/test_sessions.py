"""Session roll-ups on small logs built for the test."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from lakelens.functions.scan import asof_last, running_count
from lakelens.operators import sessions as S

CAPTURES = "session_id string, seq long, captured_at timestamp, section string, fields map<string,string>"
MESSAGES = "message_id string, session_id string, sent_at timestamp, message_type string, content string, metadata map<string,string>, agent_id string"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def captures(spark):
    rows = [
        ("s1", 1, t(5), "business_opportunity", {"description": "x" * 150}),
        ("s1", 2, t(1), "data_sources", {"source_name": "src", "source_type": "db"}),
        ("s1", 2, t(1), "data_sources", {"source_name": "src", "source_type": "db"}),  # exact copy
        ("s1", 3, t(2), "cross_validations", {"validation_type": "volume_consistency"}),
        ("s1", 4, t(3), "data_targets", {"target_type": "lake"}),
        ("s1", 5, t(4), "cross_validations", {"validation_type": "volume_consistency"}),
        ("s1", 6, t(6), "nfrs", {"performance_requirements": ""}),
        ("s1", 7, t(7), "consumption_patterns", {"consumer_name": None}),
        ("s1", 8, t(8), "cross_validations", {"validation_type": "latency_alignment"}),
        ("s1", 9, t(9), "nfrs", {"performance_requirements": " "}),
        ("s1", 10, t(10), "cross_validations", {"validation_type": "latency_alignment"}),
        ("s1", 11, t(11), "business_opportunity", {}),
        ("s2", 20, t(0), "conversation_context", {"message": "hi"}),
        ("s2", 21, t(0), "conversation_context", {"context_type": "note"}),
    ]
    return spark.createDataFrame(rows, CAPTURES)


def test_cross_checks_are_judged_as_of_each_check(spark):
    got = {r["seq"]: (r["total_validations"], r["recommendation"]) for r in S.cross_checks(captures(spark)).collect()}
    assert got[3] == (1, None)
    assert got[5] == (2, S.VOLUME_ADVICE)
    assert got[8] == (3, None)  # latest earlier NFR text is empty
    assert got[10] == (4, S.LATENCY_ADVICE)  # a space counts as content


def test_copies_count_once_and_names(spark):
    counts = S.item_counts(captures(spark)).where("session_id = 's1'").first()
    assert (counts["data_sources"], counts["data_targets"], counts["consumption_patterns"]) == (1, 1, 1)
    lists = {r["section"]: r for r in S.section_lists(captures(spark)).collect()}
    assert lists["data_targets"]["names"] == ["Unnamed"] and lists["consumption_patterns"]["names"] == [None]


def test_summary_and_latest_sections(spark):
    row = S.context_summary(captures(spark)).where("session_id = 's1'").first()
    assert row["project_summary"] == "Project: N/A..."  # latest capture has no description
    assert row["has_performance"] is True and row["source_types"] == ["db"]
    s2 = S.context_summary(captures(spark)).where("session_id = 's2'").first()
    assert s2["project_summary"] is None and s2["has_performance"] is None
    latest = {r["section"]: r["seq"] for r in S.latest_sections(captures(spark)).where("session_id = 's1'").collect()}
    assert latest == {"business_opportunity": 11, "nfrs": 9}


def test_completion_and_notes(spark):
    row = S.completion(captures(spark)).where("session_id = 's1'").first()
    assert row["completed_sections"] == ["business_opportunity", "data_sources", "data_targets", "nfrs", "consumption_patterns"]
    assert row["completion_percentage"] == 5 * 100.0 / 7
    notes = sorted((r["seq"], r["message"], r["context_type"], r["total_notes"]) for r in S.context_notes(captures(spark)).collect())
    assert notes == [(20, "hi", None, 1), (21, None, "note", 2)]


def test_status_rules(spark):
    rows = [
        ("m1", "s1", t(1), "user_input", "a", {}, None),
        ("m2", "s1", t(2), "agent_response", "b", None, None),
        ("m3", "s1", t(3), "tool_execution", "c", {}, None),
        ("m1", "s2", t(1), "user_input", "a", {}, None),
        ("m2", "s2", t(5), "system_message", "oops", {"error_type": "x"}, None),
        ("m2", "s2", t(5), "system_message", "oops", {"error_type": "x"}, None),
        ("m1", "s3", t(9), "USER_INPUT", "a", {}, None),
        ("m1", "s4", t(2), "system_message", "note", {}, None),
    ]
    messages = spark.createDataFrame(rows, MESSAGES)
    sessions = spark.createDataFrame([("s1", t(0)), ("s5", t(7)), ("s4", t(4))], "session_id string, created_at timestamp")
    got = {r["session_id"]: (r["status"], r["message_count"], r["last_activity"]) for r in S.session_status(sessions, messages).collect()}
    assert got["s1"] == ("waiting_for_input", 3, t(1).replace(tzinfo=None))
    assert got["s2"] == ("error", 2, t(1).replace(tzinfo=None))
    assert got["s3"] == ("idle", 1, None)
    assert got["s4"] == ("processing", 1, t(4).replace(tzinfo=None))
    assert got["s5"] == ("idle", 0, t(7).replace(tzinfo=None))


def test_two_level_scans_equal_plain_windows(spark):
    from pyspark.sql import Window

    rows = [("k", i, (i * 7) % 11 if i % 3 == 0 else None) for i in range(200)] + [("j", i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    counted = running_count(df, ["k"], "o", "n", width=16)
    w = Window.partitionBy("k").orderBy("o")
    plain = df.withColumn("n", F.row_number().over(w).cast("long"))
    assert sorted(map(tuple, counted.select("k", "o", "n").collect())) == sorted(map(tuple, plain.select("k", "o", "n").collect()))
    asof = asof_last(df, ["k"], "o", "v", "p", width=16)
    plain = df.withColumn("p", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(map(tuple, asof.select("k", "o", "p").collect())) == sorted(map(tuple, plain.select("k", "o", "p").collect()))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_narrow_seq_ranges_give_the_same_results(spark, data_root, folder_name):
    import os

    from lakelens.workspace import read_table

    caps = read_table(spark, os.path.join(data_root, folder_name), "captures")
    for fn in (S.running_totals, S.context_notes, S.cross_checks):
        wide = sorted(map(tuple, fn(caps).collect()), key=repr)
        narrow = sorted(map(tuple, fn(caps, width=8).collect()), key=repr)
        assert wide == narrow, fn.__name__


def test_late_responses(spark):
    """Made-up messages: late, in time, answered before, without a readable time, and one delivered twice."""
    second = lambda s: T0 + dt.timedelta(seconds=s)
    took = lambda text: {"processing_time": text}
    log = [
        ("a", 0, "user_input", None), ("a", 5.5, "agent_response", took("4.25s")), ("a", 5.5, "agent_response", took("4.25s")),
        ("a", 9, "agent_response", took("1s")), ("a", 20, "system_message", {}), ("a", 21, "agent_response", took("2s")),
        ("b", 0, "user_input", None), ("b", 3, "agent_response", took("1")), ("c", 3, "agent_response", took("1s")),
        ("d", 0, "user_input", None), ("d", 1, "system_message", {"error_type": "x"}), ("d", 9, "agent_response", took("1s")),
    ]
    rows = spark.createDataFrame([("m", s, second(at), kind, "", meta, "g") for s, at, kind, meta in log], MESSAGES)
    for width in (1_000_000, 86_400_000_000):
        assert [tuple(r) for r in S.late_responses(rows, width).collect()] == [("a", 2, 1, 1.25)]
