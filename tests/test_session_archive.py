"""Whole sessions: hand-written logs, and agreement with the jobs that give their parts."""

import datetime as dt
import os

from lakelens.operators import sessions as S
from lakelens.plans import sessions as jobs

AT = [dt.datetime(2026, 1, 1, hour) for hour in range(6)]
MESSAGES = "message_id string, session_id string, sent_at timestamp, message_type string, content string, metadata map<string,string>, agent_id string"


def test_hand_written_logs(spark):
    sessions = spark.createDataFrame([("s1", "u", "a", AT[0]), ("s2", None, "a", AT[5])], "session_id string, user_id string, agent_id string, created_at timestamp")
    failed = {"error_type": "x", "b": None}
    messages = spark.createDataFrame([
        ("m2", "s1", AT[2], "system_message", "no", failed, "a"), ("m1", "s1", AT[1], "user_input", None, None, "a"),
        ("m1", "s1", AT[1], "user_input", None, None, "a"), ("m1", "s1", AT[1], "user_input", None, None, "b"), ("m3", "s1", AT[3], "TOOL", "", {}, "a"),
    ], MESSAGES)
    captures = spark.createDataFrame([
        ("s1", 4, AT[1], "nfrs", {"k": "new"}), ("s1", 2, AT[1], "nfrs", {"k": "old"}), ("s1", 9, AT[1], "data_sources", {"n": "b"}),
        ("s1", 3, AT[1], "data_sources", {"n": "a"}), ("s1", 3, AT[1], "data_sources", {"n": "a"}), ("s3", 5, AT[1], "conversation_context", {"m": None}),
    ], "session_id string, seq long, captured_at timestamp, section string, fields map<string,string>")
    rows = {r["session_id"]: r.asDict(recursive=True) for r in S.session_archive(sessions, messages, captures).collect()}
    one = rows["s1"]
    assert (one["user_id"], one["created_at"], one["status"], one["last_activity"]) == ("u", AT[0], "error", AT[1])
    assert round(one["completion_percentage"], 2) == 28.57
    assert [(m["sent_at"], m["content"], m["metadata"]) for m in one["message_history"]] == [
        (AT[1], None, None), (AT[1], None, None), (AT[2], "no", failed), (AT[3], "", {}),
    ]
    assert one["nfrs"] == {"k": "new"} and one["data_sources"] == [{"n": "a"}, {"n": "b"}] and one["business_opportunity"] is None
    assert (rows["s2"]["status"], rows["s2"]["last_activity"], rows["s2"]["message_history"], rows["s2"]["data_targets"]) == ("idle", AT[5], [], [])
    three = rows["s3"]
    assert (three["status"], three["last_activity"], three["completion_percentage"], three["user_id"]) == ("idle", None, 0.0, None)
    assert three["conversation_context"] == [{"m": None}] and three["cross_validations"] == []


def test_parts_of_the_archive(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    archive = jobs.session_archive(spark, folder, scratch)
    key = lambda df: {r["session_id"]: r.asDict(recursive=True) for r in df.collect()}
    rows, status, history, documents = map(
        key, (archive, jobs.session_status(spark, folder), jobs.session_message_history(spark, folder), jobs.requirements_document(spark, folder))
    )
    assert rows.keys() == status.keys() | documents.keys()
    for name, row in rows.items():
        for part in (status.get(name), documents.get(name)):
            assert all(row[c] == v for c, v in (part or {}).items() if c in row)
        assert row["message_history"] == (history[name]["history"] if name in history else [])
    assert spark.read.text(f"{scratch}/sessions_json").count() == len(rows)
