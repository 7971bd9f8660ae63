"""Results that involve timestamps do not depend on the session time zone."""

import pytest

from lakelens.plans import profiling, sessions


@pytest.mark.parametrize(
    "job",
    [
        lambda s, f: profiling.column_date_format(s, f, "raw_employers"),
        lambda s, f: profiling.column_sample_values(s, f, "raw_employers"),
        lambda s, f: profiling.sensitive_value_matches(s, f, ["registry_users"]),
        lambda s, f: sessions.session_status(s, f).select("session_id", "status", "message_count", "last_activity"),
    ],
)
def test_same_result_in_another_session_zone(spark, sf001, job):
    utc = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
