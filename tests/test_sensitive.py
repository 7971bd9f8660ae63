"""Personal-data detection and redaction against rows written by hand. All personal data is made up for the tests."""

import datetime as dt
from decimal import Decimal

from lakelens.operators import sensitive


def test_dates_and_decimals_are_tested_as_text(spark):
    rows = [(dt.date(1980, 2, 29), Decimal(5551234567)), (None, Decimal(551234567)), (dt.date(1999, 12, 31), None), (None, None)]
    found = sensitive.sensitive_matches(spark.createDataFrame(rows, "born date, contact_no decimal(10,0)"), "people").collect()
    hits = {(r["column_name"], r["pattern"]): (r["matched_rows"], r["matched_percentage"]) for r in found if r["matched_rows"]}
    assert len(found) == 12
    assert hits == {("born", "date_of_birth"): (2, 50.0), ("contact_no", "phone"): (1, 25.0), ("contact_no", "ssn"): (1, 25.0)}


def test_redaction_replaces_matches_only(spark):
    rows = [
        ("Call 555-123-4567 or 555.123.4568, ssn 123-45-6789.", "Call [phone] or [phone], ssn [ssn].", 3),
        ("mail é@x.org, a.b@x.org; MRN: 12 born 1/2/1980", "mail é@x.org, [email]; [mrn] born [date_of_birth]", 3),
        ("MEMBER ABC1234 on 2020-01-02", "[member_id] on [date_of_birth]", 2),
        ("nothing $1 here", "nothing $1 here", 0),
        ("", "", 0),
        (None, None, 0),
    ]
    frame = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(rows)], "id int, content string")
    once = sensitive.redact_content(frame)
    assert [(r["content"], r["redactions"]) for r in once.orderBy("id").collect()] == [tuple(r[1:]) for r in rows]
    again = sensitive.redact_content(once.drop("redactions"))
    assert again.where("redactions > 0").count() == 0


def test_sessions_count_equal_messages_once(spark):
    at = dt.datetime(2026, 1, 1, 12)
    rows = [("s", at, "a@x.org"), ("s", at, "a@x.org"), ("s", at + dt.timedelta(microseconds=1), "a@x.org"), ("s", at, None), ("t", at, "no")]
    found = sensitive.message_sensitive_scan(spark.createDataFrame(rows, "session_id string, sent_at timestamp, content string"))
    assert sorted(map(tuple, found.collect())) == [("s", 2, 2, ["email"]), ("t", 1, 0, [])]
